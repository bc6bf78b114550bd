"""Templates for license scanning: notices, SPDX tags, standard headers, short license texts, and riders."""

import re
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. ``license`` is its SPDX identifier, if it has one."""

    license: str
    category: str
    text: str
    marks: str = ""
    """The marker words, in order, that distinguish this license from related ones."""
    is_rider: bool = False
    """Whether this is a condition added to another license. A rider may directly follow that license's notice."""


# Category and name suffix for a license whose family is known but whose variant is not.
UNKNOWN = "unknown"

# Categories ordered from least to most restrictive.
CATEGORIES_BY_STRICTNESS = (
    "public domain",
    "permissive",
    "copyleft",
    UNKNOWN,
    "restricted",
)

# The usual ending of a copyright line. It applies only if the text states no license.
RIGHTS_RESERVED = "All-Rights-Reserved"

# Maps words that notices use interchangeably to their canonical form.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "a": "the",
    "v": "version",
    "gplv": "gpl version",
    "lgplv": "lgpl version",
    "agplv": "agpl version",
    "sharealike": "share alike",
    "noncommercial": "non commercial",
    "noderivatives": "no derivative works",
    "noderivs": "no derivative works",
    "derivatives": "derivative works",
    "https": "http",
}

_GNU_FAMILIES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = {"GPL": ("2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",)}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {"BY": "permissive", "BY-SA": "copyleft"}
_CC_CATEGORIES |= dict.fromkeys(
    ["BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"], "restricted"
)


def _gnu_names(family: str, version: str = "") -> tuple[str, ...]:
    names = (
        f"GNU {_GNU_FAMILIES[family]} Public License",
        f"GNU {family}",
        family if version else f"{family} License",
    )
    return "copyleft", *[f"the {name}{version}" for name in names]


def _cc_names(terms: str, version: str) -> tuple[str, ...]:
    expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    return (
        _CC_CATEGORIES[terms],
        f"CC {terms} {version}",
        f"the Creative Commons {expanded_terms} {version}",
    )


# Maps each license to its category and the names that follow "Licensed under" in a notice.
_LICENSE_NAMES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-1.1": (
        "permissive",
        "the Apache License, Version 1.1",
        "the Apache Software License, Version 1.1",
    ),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-1.1": ("copyleft", "the Mozilla Public License, version 1.1"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "CC0-1.0": ("public domain", "CC0 1.0"),
    **{family: _gnu_names(family) for family in _GNU_FAMILIES},
    **{
        f"{family}-{float(v)}": _gnu_names(family, f" version {v}")
        for family, versions in _GNU_VERSIONS.items()
        for v in versions
    },
    **{
        f"CC-{terms}-{version}": _cc_names(terms, version)
        for terms in _CC_CATEGORIES
        for version in _CC_VERSIONS
    },
}

# Published license texts and headers.
_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_TEXT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_TEXT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.

You should have received a copy of the GNU {kind} Public License along with this program.
"""
_MOZILLA_TEXT = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "MIT": _MIT_TEXT,
    "ISC": _ISC_TEXT,
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_TEXT,
    "MPL-2.0": _MOZILLA_TEXT,
    **{
        f"{family}-{float(version)}": _GNU_TEXT.format(
            kind=_GNU_FAMILIES[family], version=version
        )
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
    },
}

# Conditions added to a license that revoke part of its grant. Each published text or common phrase maps to the
# marker words that make it a restriction.
_RIDERS = {
    "Commons-Clause": {
        "Commons Clause": "Commons Clause",
        "Commons Clause License": "Commons Clause",
        "Commons Clause License Condition v1.0": "Commons Clause",
        "the grant of rights under the License will not include, and the License does not grant to you, the right to "
        "Sell the Software": "does not grant",
    },
    "JSON": {"The Software shall be used for Good, not Evil": "not Evil"},
    "NoNuclear": {
        "this software is not designed, licensed or intended for use in the design, construction, operation or "
        "maintenance of any nuclear facility": "nuclear facility",
    },
    "NonCommercial": {
        "for non-commercial use only": "non-commercial",
        "for non-commercial purposes only": "non-commercial",
        "is not for commercial use": "not for commercial",
    },
}


def _extract_markers(license_id: str, name: str) -> str:
    return (
        name.removesuffix(" License")
        if license_id in _GNU_FAMILIES
        else name.removeprefix("the ")
    )


def _extract_version(text: str) -> str:
    match = re.search(r"\w+,? (version|v\.) [\d.]+( of)?", text, re.I)
    return match[0] if match else ""


_TAG = "SPDX-License-Identifier:"

STANDARD_TEMPLATES = (
    *[
        LicenseTemplate(
            license_id,
            category,
            f"Licensed under {name}",
            _extract_markers(license_id, name),
        )
        for license_id, (category, *names) in _LICENSE_NAMES.items()
        for name in names
    ],
    *[
        LicenseTemplate(
            license_id, category, f"{_TAG} {license_id}", f"{_TAG} {license_id}"
        )
        for license_id, (category, *_) in _LICENSE_NAMES.items()
    ],
    LicenseTemplate(f"SPDX-{UNKNOWN}", UNKNOWN, _TAG),
    *[
        LicenseTemplate(
            license_id, _LICENSE_NAMES[license_id][0], text, _extract_version(text)
        )
        for license_id, text in FULL_TEXTS.items()
    ],
    *[
        LicenseTemplate(license_id, "restricted", text, markers, is_rider=True)
        for license_id, markers_by_text in _RIDERS.items()
        for text, markers in markers_by_text.items()
    ],
    *[
        LicenseTemplate(
            license_id, "restricted", f"{_TAG} {license_id}", f"{_TAG} {license_id}"
        )
        for license_id in ("Commons-Clause", "JSON")
    ],
    LicenseTemplate(RIGHTS_RESERVED, "restricted", "All rights reserved"),
)
