import random
import re

import pytest

from tallyworks.llm.license_templates import FULL_TEXTS, LicenseTemplate
from tallyworks.llm.licenses import PASSAGE_MAX_GAPS, scan_licenses
from tests.llm.corpus import documents, prose, with_clashing_columns, words
from tests.support import executed_plan, rows, table

STATEMENTS = [
    ("Released under the MIT Licence.", ["MIT"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
    ),
    ("licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    (
        "(c) 2020. ALL RIGHTS RESERVED. Licensed under the Apache License, v2.0",
        ["All-Rights-Reserved", "Apache-2.0"],
    ),
    (FULL_TEXTS["MIT"].replace("\n", "\n# "), ["MIT"]),
    (
        FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Example Works Ltd"),
        ["BSD-3-Clause"],
    ),
    *[(text, [name]) for name, text in FULL_TEXTS.items()],
    (
        "The bar is licensed under the rules of the town, and all tables are reserved.",
        [],
    ),
    ("Licensed under the Example License.", []),
    (
        "Licensed under a Creative Commons Attribution-NoDerivs 3.0 License",
        ["CC-BY-ND-3.0"],
    ),
    (
        "Licensed under a Creative Commons Attribution-Share Alike 3.0 License",
        ["CC-BY-SA-3.0"],
    ),
    (
        "Licensed under a Creative Commons Attribution-Noncommercial-No Derivative Works 2.5",
        ["CC-BY-NC-ND-2.5"],
    ),
    ("Licensed under CC BY-NC-ND 4.0", ["CC-BY-NC-ND-4.0"]),
    ("This is not licensed under the MIT License.", []),
    (
        "It isn't released under the GNU GPL v2 but licensed under the MIT License",
        ["MIT"],
    ),
    ("Licensed under the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
    ("Licensed under the Apache License, Version 1.1", ["Apache-1.1"]),
    ("SPDX-License-Identifier: GPL-3.0-only", ["GPL-3.0"]),
    ("Licensed under the GPLv3", ["GPL-3.0"]),
    (
        "Licensed under a Creative Commons Attribution-NoResale 4.0 License",
        ["CC-unknown"],
    ),
    ("Licensed under the Apache License, Version 7.3", ["Apache-unknown"]),
    (FULL_TEXTS["GPL-3.0"].replace("version 3", "version 9"), ["GPL-unknown"]),
    ("SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-Warranty", ["BSD-unknown"]),
    ("SPDX-License-Identifier: Elastic-2.0", ["SPDX-unknown"]),
]
TAG = "SPDX-License-Identifier:"
# Texts with multiple license terms, as (text, effective category, licenses with the effective one first).
COMBINATIONS = [
    (f"{TAG} MIT AND CC-BY-NC-4.0", "restricted", ["CC-BY-NC-4.0", "MIT"]),
    (
        f"{TAG} (MIT OR Apache-2.0) AND GPL-2.0-or-later",
        "copyleft",
        ["GPL-2.0", "Apache-2.0", "MIT"],
    ),
    (
        f"/* {TAG} (GPL-2.0+ or BSD-3-Clause) */",
        "copyleft",
        ["GPL-2.0", "BSD-3-Clause"],
    ),
    (f"{TAG} MIT AND LicenseRef-Example", "unknown", ["SPDX-unknown", "MIT"]),
    (f"{TAG} Apache-2.0 WITH LLVM-exception", "permissive", ["Apache-2.0"]),
    (
        f"{TAG} GPL-2.0-only WITH Classpath-exception-2.0 OR MIT",
        "copyleft",
        ["GPL-2.0", "MIT"],
    ),
    (
        f"{TAG} Apache-2.0 WITH Commons-Clause",
        "restricted",
        ["Commons-Clause", "Apache-2.0"],
    ),
    (f"{TAG} MIT and nothing else. Salt AND Pepper", "permissive", ["MIT"]),
    (
        "Licensed under the MIT License with the Commons Clause.",
        "restricted",
        ["Commons-Clause", "MIT"],
    ),
    (
        f'"Commons Clause" License Condition v1.0 {FULL_TEXTS["MIT"]}',
        "restricted",
        ["Commons-Clause", "MIT"],
    ),
    (
        f"{FULL_TEXTS['MIT']} The Software shall be used for Good, not Evil.",
        "restricted",
        ["JSON", "MIT"],
    ),
    (
        "Released under the ISC License, for noncommercial use only.",
        "restricted",
        ["NonCommercial", "ISC"],
    ),
    (
        "Licensed under the MIT License for non-commercial purposes only",
        "restricted",
        ["NonCommercial", "MIT"],
    ),
    (
        "Licensed under the MIT License. Not for commercial use.",
        "restricted",
        ["NonCommercial", "MIT"],
    ),
    ("Licensed under the MIT License. Free for commercial use.", "permissive", ["MIT"]),
    (
        "Licensed under the MIT License, for commercial and non-commercial use.",
        "permissive",
        ["MIT"],
    ),
    (
        f"All rights reserved. {FULL_TEXTS['BSD-2-Clause']}",
        "permissive",
        ["BSD-2-Clause", "All-Rights-Reserved"],
    ),
    (
        f"{FULL_TEXTS['MIT']} Pictures are licensed under CC BY-ND 4.0",
        "restricted",
        ["CC-BY-ND-4.0", "MIT"],
    ),
]


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(zip(words(text), words(text)[1:]))


def brute_force(
    text: str, templates: list[LicenseTemplate], threshold: float
) -> float | None:
    ref_sets = [set(bigrams(template.text)) for template in templates]
    pairs = bigrams(text)
    mask = "".join(
        "x" if any(pair in ref for ref in ref_sets) else "-" for pair in pairs
    )
    passages = [pairs, *map(bigrams, text.split("\n"))]
    passages += [
        pairs[slice(*run.span())]
        for gap in PASSAGE_MAX_GAPS
        for run in re.finditer(f"x(-{{0,{gap}}}x)*", mask)
    ]
    best_dice = max(
        2 * len(ref & set(part)) / (len(ref) + len(set(part)))
        for part in passages
        for ref in ref_sets
    )
    return best_dice if best_dice >= threshold else None


def test_detects_embedded_notices_and_full_license_texts(spark):
    texts = [
        (n, f"{prose(n, 300)} {text} {prose(-n, 300)}")
        for n, (text, _) in enumerate(STATEMENTS)
    ]
    actual = scan_licenses(documents(spark, texts)).collect()
    assert {row.doc_id: row.licenses for row in actual} == {
        n: expected for n, (_, expected) in enumerate(STATEMENTS)
    }
    permissive = {row.license for row in actual if row.category == "permissive"}
    assert permissive == {
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-1.1",
        "Apache-2.0",
    }


def test_most_restrictive_license_takes_precedence(spark):
    texts = [
        (n, f"{prose(n, 50)} {text} {prose(-n, 50)}")
        for n, (text, *_) in enumerate(COMBINATIONS)
    ]
    actual = rows(
        scan_licenses(documents(spark, texts)).orderBy("doc_id"),
        "category",
        "license",
        "licenses",
    )
    assert actual == [
        (category, names[0], sorted(names)) for _, category, names in COMBINATIONS
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{n}", "any", prose(n, 3 + 4 * n, 40).replace("w", ""))
        for n in range(8)
    ]
    texts = []
    for n in range(200):
        mutated = [
            word if rng.random() > 0.1 else str(rng.randrange(60))
            for word in templates[n % 8].text.split()
        ]
        texts.append(
            prose(-n, n % 7, 60).replace("w", "")
            + rng.choice(" \n")
            + " ".join(mutated[n % 3 :])
        )
    result = scan_licenses(
        documents(spark, enumerate(texts)), "text", templates, threshold
    )
    actual = dict(rows(result, "doc_id", "dice"))
    assert actual == {
        n: brute_force(text, templates, threshold) for n, text in enumerate(texts)
    }


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    texts = [
        (1, None),
        (2, ""),
        (3, "reserved"),
        (None, notice),
        *[(4, f"{prose(4, 100_000)} {notice}")] * 2,
    ]
    result = scan_licenses(with_clashing_columns(documents(spark, texts))).orderBy(
        "doc_id"
    )
    hit = ("All-Rights-Reserved", "restricted", 1.0, ["All-Rights-Reserved"])
    miss = (None, None, None, [])
    assert rows(result, "license", "category", "dice", "licenses") == [
        hit,
        miss,
        miss,
        miss,
        hit,
        hit,
    ]


def test_handles_empty_inputs(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert rows(
        scan_licenses(documents(spark, [(1, "All rights reserved")]), templates=[]),
        "licenses",
    ) == [([],)]


def test_scan_uses_no_python_udfs_or_shuffles(spark, tmp_path):
    table(spark, "text string", [("All rights reserved",)]).write.parquet(
        str(tmp_path / "texts")
    )
    plan = executed_plan(scan_licenses(spark.read.parquet(str(tmp_path / "texts"))))
    assert not re.search("Exchange|Python|Arrow", plan)
