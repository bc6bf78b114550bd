"""License scanning using the Dice coefficient over word bigrams, in native Spark expressions and without a shuffle.

A notice is a small part of its document, so templates are compared with *passages*: the whole text, each line or
sentence, and each span of bigrams that occur in any template. Sets of sizes ``a <= b`` have a coefficient of at
most ``2a / (a + b)``, so a passage is only intersected with templates of similar size.

Related licenses differ by a word or two, which barely changes the coefficient, so a passage must also contain all of
a template's *markers* (``marks``). A passage that is similar to some templates but fails all of their marker checks
is reported as an unknown variant.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.llm.frames import unwrap_rows, wrap_rows
from tallyworks.llm.license_templates import (
    EQUIVALENT_WORDS,
    RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    CATEGORIES_BY_STRICTNESS,
    UNKNOWN,
    LicenseTemplate,
)

# Extract spans both without gaps, to separate a notice from the surrounding text, and with gaps wide enough for a
# name inserted into a license.
PASSAGE_MAX_GAPS = (0, 8)

_SENTENCE_BREAK_PATTERN = r"[\r\n]+|(?<=[.!?])\s+"
_RAW_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, text: string, marks: string, is_rider: boolean>>"
_HASHED_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, bigrams: array<long>, marks: array<long>>>"
# Matches a negation such as "not licensed under", up to the end of its clause.
_NEGATION_PATTERN = (
    r"(?i)(?:\bnot|n['’]t|\bnever|\bno longer)\s+(?:(?:licen[cs]ed|released|distributed|available)\s+)?under\b"
    r"(?:(?!\bbut\b)[^.;!?\r\n]|\.(?=\s?\d))*+"
)
# Matches one identifier in an SPDX expression, after either the tag or an operator that directly follows the previous
# identifier. A trailing exception only grants additional rights, so it is skipped.
_SPDX_OPERATOR_PATTERN = r"(?-i:(?:AND|OR|WITH)\b|(?:and|or|with)(?=[ \t(]++[A-Z\d]))"
_SPDX_IDENTIFIER_PATTERN = (
    rf"(?i)(?:SPDX-License-Identifier:|\G(?!\A)[ \t)]++{_SPDX_OPERATOR_PATTERN})[ \t(]*+"
    r"([\w.-]*?\w)(?:-only|-or-later)?(?![.-]*+\w)\+?"
    r"(?:[ \t]++WITH[ \t]++[\w.-]*-(?:exception|note)\b(?:[.-]\w++)*+)?"
)
# Rewrite each identifier as a tag on its own line, with a sentinel word so that it cannot match a shorter identifier.
_SPDX_TAG_REPLACEMENT = "\nSPDX-License-Identifier: $1 endoftag\n"
_STOP_WORDS = frozenset("the of and or in to is by no any this that with".split())
_EPSILON = 1e-9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), body)[0]


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+|\p{N}+"), 0)


def _normalize_words(words: Column) -> Column:
    equivalents_json = json.dumps(
        {word: canonical.split() for word, canonical in EQUIVALENT_WORDS.items()}
    )
    equivalents = from_json(lit(equivalents_json), "map<string, array<string>>")
    return flatten(
        transform(
            words, lambda word: coalesce(try_element_at(equivalents, word), array(word))
        )
    )


def _preprocess_license_text(text: Column | str) -> Column:
    """Remove negated license mentions and split SPDX expressions into one tag per identifier."""
    return regexp_replace(
        regexp_replace(text, _NEGATION_PATTERN, "denied "),
        _SPDX_IDENTIFIER_PATTERN,
        _SPDX_TAG_REPLACEMENT,
    )


def _hash_bigrams(words: Column) -> Column:
    """Normalize the words and return the hash of each bigram, in order."""

    def hash_pairs(normalized: Column) -> Column:
        count = greatest(size(normalized) - 1, lit(0))
        return zip_with(
            F.slice(normalized, 1, count),
            F.slice(normalized, 2, count),
            lambda a, b: xxhash64(a, b),
        )

    return _let(_normalize_words(words), hash_pairs)


def _extract_passages(bigrams: Column, positions: Column, max_gap: int) -> Column:
    """Slice ``bigrams`` into spans in which consecutive ``positions`` have at most ``max_gap`` bigrams between them."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            positions,
            lambda pos, i: ~(
                F.abs(get(positions, i + offset) - pos) <= max_gap + 1
            ).eqNullSafe(True),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda start, end: F.slice(bigrams, start, end - start + 1),
    )


def _known_bigram_predicate(templates: Iterable[Row]) -> str:
    """Build a SQL predicate testing whether bigram ``b`` occurs in any template. Spark evaluates it with a hash set."""
    literals = sorted(
        {f"{bigram}L" for template in templates for bigram in template.bigrams}
    )
    return f"b IN ({', '.join(['NULL', *literals])})"


def _candidate_passages(templates: Iterable[Row]) -> Column:
    """Extract the spans of template bigrams from the ``bigrams`` column, for each maximum gap."""
    known_positions = expr(
        f"array_compact(transform(bigrams, (b, n) -> IF({_known_bigram_predicate(templates)}, n + 1, NULL)))"
    )
    return _let(
        known_positions,
        lambda positions: concat(
            *[
                _extract_passages(col("bigrams"), positions, gap)
                for gap in PASSAGE_MAX_GAPS
            ]
        ),
    )


def _select_prefilter_words(templates: Sequence[Row], threshold: float) -> list[str]:
    """Select words such that every matching text contains at least one.

    A text with none of them shares too few bigrams with any template to reach ``threshold``.
    """
    selected = set()
    for template in templates:
        remaining = set(zip(template.words, template.words[1:]))
        min_overlap = (threshold / (2 - threshold) - _EPSILON) * len(remaining)
        for word in sorted(
            set(template.words),
            key=lambda word: (word in _STOP_WORDS, -len(word), word),
        ):
            if len(remaining) >= min_overlap:
                selected.add(word)
                remaining = {bigram for bigram in remaining if word not in bigram}
    return sorted(
        selected
        | {
            word
            for word, canonical in EQUIVALENT_WORDS.items()
            if selected & set(canonical.split())
        }
    )


def _best_match(passage: Column, templates: Column, threshold: float) -> Column:
    """Return the best template match for a set of bigrams, or null if none reaches ``threshold``.

    Matches that contain all markers rank first, then by Dice coefficient, with template length breaking ties.
    """

    def compute_dice(overlap: Column, template: Column) -> Column:
        return 2 * overlap / (size(passage) + size(template["bigrams"]))

    def score_template(template: Column) -> Column:
        overlap = size(array_intersect(passage, template["bigrams"]))
        fields = [
            size(template["bigrams"]).alias("size"),
            *[template[n].alias(n) for n in ("license", "category")],
        ]
        has_markers = size(array_except(template["marks"], passage)) == 0
        return struct(
            has_markers.alias("marked"),
            compute_dice(overlap, template).alias("dice"),
            *fields,
        )

    def passes_size_filter(template: Column) -> Column:
        return (
            compute_dice(least(size(passage), size(template["bigrams"])), template)
            >= threshold
        )

    scored = transform(F.filter(templates, passes_size_filter), score_template)
    return array_max(F.filter(scored, lambda match: match["dice"] >= threshold))


def _resolve_matches(matches: Column) -> Column:
    """Keep matches that contain their markers and relabel the rest as unknown variants.

    A match without its markers is dropped if another match in the same license family has its own.
    """

    def get_family(match: Column) -> Column:
        return substring_index(match["license"], "-", 1)

    def resolve_match(match: Column) -> Column:
        has_known_variant = exists(
            matches,
            lambda other: other["marked"] & (get_family(other) == get_family(match)),
        )
        renamed = match.withField(
            "license", concat(get_family(match), lit(f"-{UNKNOWN}"))
        )
        return when(match["marked"], match).when(
            ~has_known_variant, renamed.withField("category", lit(UNKNOWN))
        )

    return array_compact(transform(matches, resolve_match))


def _strictest_match(matches: Column) -> Column:
    """Return the best match in the strictest category found."""
    categories = array(*map(lit, CATEGORIES_BY_STRICTNESS))

    def rank_match(match: Column) -> Column:
        strictness = array_position(categories, match["category"])
        rank = when(match["license"] == RIGHTS_RESERVED, -1).otherwise(strictness)
        return struct(rank.alias("rank"), match.alias("finding"))

    return array_max(transform(matches, rank_match))["finding"]


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the ``licenses`` detected in each text, and the ``license``, ``category`` and ``dice`` of the strictest one.

    A passage is assigned the license of its closest template if their Dice coefficient reaches ``threshold``. Ties go
    to the longer template, then to the name that sorts last. Case, punctuation, comment delimiters and line wrapping
    are ignored. Templates with fewer than two words never match. A variant without a template gets a name such as
    ``CC-unknown`` and the category ``unknown``. Negated mentions ("not licensed under") are not reported.

    Every identifier in an SPDX expression is reported, including ``OR`` alternatives, as are riders such as the
    Commons Clause. A text is therefore permissive only if all of its matches are. The exception is "All rights
    reserved", which ranks below any license in the same text.

    Each row is scanned independently and in full, so IDs and duplicates do not affect the result. A text without a
    license, including a null or empty one, gets an empty list and nulls. Empty input returns an empty DataFrame.
    Other columns pass through, except that the four output columns overwrite input columns with the same names.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    bigrams = col("bigrams")
    templates_json = json.dumps([template._asdict() for template in templates])
    raw_templates = from_json(lit(templates_json), _RAW_TEMPLATES_SCHEMA)
    words, markers = (
        _tokenize(_preprocess_license_text(name)) for name in ("text", "marks")
    )
    token_cols = {
        "words": _normalize_words(words),
        "bigrams": array_distinct(_hash_bigrams(words)),
        "marks": _hash_bigrams(markers),
    }
    templates_df = docs.sparkSession.range(1, numPartitions=1).select(
        inline(raw_templates)
    )
    template_rows = (
        templates_df.withColumns(token_cols).filter(size(bigrams) > 0).collect()
    )
    template_dicts = [
        {name: row[name] for name in ("license", "category", "bigrams", "marks")}
        for row in template_rows
    ]
    hashed_templates = from_json(
        lit(json.dumps(template_dicts)), _HASHED_TEMPLATES_SCHEMA
    )
    prefilter_words = from_json(
        lit(json.dumps(_select_prefilter_words(template_rows, threshold))),
        "array<string>",
    )

    # Texts without a prefilter word become null, so all later steps short-circuit to null.
    candidate_text = when(
        arrays_overlap(_tokenize(text_col), prefilter_words),
        _preprocess_license_text(text_col),
    )
    bigrams_df = wrap_rows(docs, text=candidate_text).withColumn(
        "bigrams", _hash_bigrams(_tokenize("text"))
    )
    passages = concat(
        array(bigrams),
        transform(
            split("text", _SENTENCE_BREAK_PATTERN),
            lambda sentence: _hash_bigrams(_tokenize(sentence)),
        ),
        # Extract rider spans separately: a span covering both a rider and a notice would match neither template.
        _candidate_passages(
            template for template in template_rows if not template.is_rider
        ),
        _candidate_passages(
            template for template in template_rows if template.is_rider
        ),
    )
    # The size bound also applies to the subset of a passage's bigrams that occur in any template.
    min_known_ratio = threshold / (2 - threshold) - _EPSILON
    candidates = expr(
        f"filter(sets, s -> size(filter(s, b -> {_known_bigram_predicate(template_rows)})) > {min_known_ratio}D * size(s))"
    )
    best_matches = array_compact(
        transform(
            candidates,
            lambda passage: _best_match(passage, hashed_templates, threshold),
        )
    )
    passages_df = bigrams_df.withColumn(
        "sets", transform(passages, lambda passage: array_distinct(passage))
    )
    matched_df = passages_df.withColumn(
        "matches", _let(array_distinct(best_matches), _resolve_matches)
    )
    strictest_cols = {
        name: _strictest_match(col("matches"))[name]
        for name in ("license", "category", "dice")
    }
    return unwrap_rows(
        matched_df,
        **strictest_cols,
        licenses=coalesce(sort_array(array_distinct("matches.license")), array()),
    )
