"""Fuzzy record linkage of contacts by name and address similarity.

Each match rule defines a blocking key, such as phonetic name, street and town. Confidence in each rule is
estimated from the data without labels: a good rule links rows that often also share an email address, phone or
account. Confidence is estimated separately by block size, since a name shared by two rows in a town is stronger
evidence than one shared by two hundred, and by whether the pair is close or far in edit distance.

The name cell is not labelled, so every cell that looks like a name is a candidate. If two rows match on one
candidate and differ on all their others, the match may be a boilerplate comment, and the link is *contested*.

Each row in a block is linked only to the block's first row, rather than pairwise, so the number of links grows
linearly with the row count regardless of block size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    soundex,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from tallyworks.operators.joins import salted_join
from tallyworks.operators.records import latest_per_key
from tallyworks.plans.contacts.duplicates import contact_keys
from tallyworks.scratch import stage

SAME_SPELLING = "name, street, town"

# The name and address features in each rule's blocking key. Each rule tolerates different data entry errors.
MATCH_RULES = {
    SAME_SPELLING: ("name", "street", "town"),
    "name, street": ("name", "street"),
    "name, house number, town": ("name", "house_number", "town"),
    "name, postal code": ("name", "postal_code"),
    "name, town": ("name", "town"),
    "sound of name, street, town": ("name_sound", "street", "town"),
    "sound of name, house number, postal code": (
        "name_sound",
        "house_number",
        "postal_code",
    ),
    "given name and initial, street, town": (
        "given_name",
        "surname_initial",
        "street",
        "town",
    ),
    "initial and surname, street, town": ("given_initial", "surname", "street", "town"),
    "surname, street, town": ("surname", "street", "town"),
    "initials, house number, town": (
        "given_initial",
        "surname_initial",
        "house_number",
        "town",
    ),
    "initials, house number, postal code": (
        "given_initial",
        "surname_initial",
        "house_number",
        "postal_code",
    ),
}

# Two to six alphabetic words, case-insensitive.
_NAME_PATTERN = r"(?U)^\s*+\p{L}[\p{L}\p{M}'.-]{0,40}+([,\s]++\p{L}[\p{L}\p{M}'.-]{0,40}+){1,5}+\s*+$"

# Maximum normalized edit distance over name, street and town for a link to count as close.
CLOSE_DISTANCE = 0.1

# Prior confidence for close links and for all other links, and the prior's weight as a pseudo-count of links.
CLOSE_PRIOR = 0.75
OTHER_PRIOR = 0.1
PRIOR_LINKS = 2

_IDENTIFIERS = ("mail_key", "phone_key", "account_id")
_LINK_TYPE_COLUMNS = ["rule", "commonness", "likeness"]


def _normalize_text(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric words separated by single spaces, or null if there are none."""
    return nullif(
        trim(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), lit("")
    )


def _extract_match_features(contacts: DataFrame) -> DataFrame:
    """Return one entry per candidate name, with its row's identifiers and the name and address features."""
    names = array_distinct(
        transform(
            F.filter("cells", lambda cell: cell.rlike(_NAME_PATTERN)), _normalize_text
        )
    )
    # Free-text comments can also contain a semicolon, but only an address has two.
    address = try_element_at(
        F.filter("cells", lambda cell: cell.like("%;%;%")), lit(-1)
    )
    candidates = contacts.withColumns(
        {"names": names, "lines": split(address, ";")}
    ).dropna(subset="lines")
    exploded = candidates.select(
        "*", posexplode("names").alias("name_no", "typed")
    ).withColumns(
        {
            "entry": struct("row_id", "name_no"),
            "words": split("typed", " "),
            "other_names": array_remove("names", col("typed")),
        }
    )

    given_name = get("words", 0)
    surname = try_element_at("words", lit(-1))
    features = {
        "name": array_join(sort_array("words"), " "),
        "name_sound": array_join(
            sort_array(transform("words", lambda word: soundex(word))), " "
        ),
        "given_name": given_name,
        "given_initial": F.left(given_name, lit(1)),
        "surname": surname,
        "surname_initial": F.left(surname, lit(1)),
        "street": _normalize_text(get("lines", 0)),
        "house_number": regexp_substr(get("lines", 0), lit("[0-9]+")),
        "town": _normalize_text(get("lines", 1)),
        "postal_code": _normalize_text(try_element_at("lines", lit(-1))),
    }
    return exploded.withColumns(contact_keys() | features).select(
        "entry", *_IDENTIFIERS, "other_names", *features
    )


def _links_for_rules(entries: DataFrame, rules: list[str]) -> DataFrame:
    """Link each entry to the first entry in its block, for each of ``rules``."""

    def build_blocking_key(rule: str) -> Column:
        text = concat(
            *[concat(col(feature), lit("|")) for feature in MATCH_RULES[rule]]
        )
        # Replace the key text with a 96-bit hash to reduce shuffle size.
        fields = (
            lit(rules.index(rule)).alias("rule_no"),
            xxhash64(text).alias("high"),
            F.hash(text).alias("low"),
        )
        return when(text.isNotNull(), struct(*fields))

    block_keys = ["rule_no", "high", "low"]
    keyed = entries.select(
        "entry", inline(array(*map(build_blocking_key, rules)))
    ).dropna(subset="rule_no")
    blocks = keyed.groupBy(*block_keys).agg(
        F.min("entry").alias("matched_entry"), count("*").alias("rows")
    )
    linked = salted_join(keyed, blocks.filter(col("rows") > 1), block_keys)
    return linked.filter(col("entry.row_id") != col("matched_entry.row_id")).select(
        "entry",
        "matched_entry",
        get(lit(rules), col("rule_no")).alias("rule"),
        ceil(log2("rows") / 2).cast("int").alias("commonness"),
    )


def _classify_similarity(left: Column, right: Column) -> Column:
    other_names = left["other_names"], right["other_names"]
    is_contested = (least(*map(size, other_names)) > 0) & ~arrays_overlap(*other_names)
    texts = left["text"], right["text"]
    is_close = levenshtein(*texts) <= CLOSE_DISTANCE * greatest(*map(length, texts))
    return when(is_contested, "contested").when(is_close, "close").otherwise("far")


def candidate_links(contacts: DataFrame) -> DataFrame:
    """Generate candidate links from a ``row_id`` to an earlier ``matched_row_id`` that matches under a ``rule``.

    ``commonness`` buckets the block size: 1 for up to 4 rows, 2 for up to 16, and so on. ``likeness`` is close, far
    or contested. ``confirmed`` indicates whether the two rows share an identifier, and is null if no identifier
    column is populated in both.
    """
    entries = stage(_extract_match_features(contacts))
    exact = stage(_links_for_rules(entries, [SAME_SPELLING]))
    # Deduplicate by spelling before applying the looser rules, or exact duplicates would inflate their confidence.
    deduplicated = entries.join(exact, "entry", "left_anti")
    links = exact.unionByName(
        _links_for_rules(
            deduplicated, [rule for rule in MATCH_RULES if rule != SAME_SPELLING]
        )
    )

    features = struct(
        *_IDENTIFIERS,
        "other_names",
        concat_ws(" ", *MATCH_RULES[SAME_SPELLING]).alias("text")
    )
    for join_key, side in (("entry", "one"), ("matched_entry", "other")):
        links = salted_join(
            links,
            entries.select(col("entry").alias(join_key), features.alias(side)),
            [join_key],
        )
    left, right = col("one"), col("other")
    return stage(
        links.select(
            "entry.row_id",
            col("matched_entry.row_id").alias("matched_row_id"),
            "rule",
            "commonness",
            _classify_similarity(left, right).alias("likeness"),
            greatest(*[left[name] == right[name] for name in _IDENTIFIERS]).alias(
                "confirmed"
            ),
        )
    )


def estimate_rule_confidence(links: DataFrame) -> DataFrame:
    """Estimate the ``confidence`` that a link is a true match, per ``rule``, ``commonness`` and ``likeness``.

    Even true matches do not always share an identifier. The baseline rate is estimated from exact-spelling matches
    in small blocks, and each rule's confirmation rate is measured against it. Confidence is always below 1.
    """
    link_counts = links.groupBy(*_LINK_TYPE_COLUMNS).agg(
        count("*").alias("links"),
        count("confirmed").alias("checked_links"),
        count_if("confirmed").alias("confirmed_links"),
    )
    is_close = col("likeness") == "close"
    baseline_links = links.filter(
        is_close & (col("rule") == SAME_SPELLING) & (col("commonness") == 1)
    )
    baseline_rate = baseline_links.agg(
        (count_if("confirmed") + 1) / (count("confirmed") + 1)
    ).scalar()
    estimated_true_links = least(
        col("confirmed_links") / baseline_rate, "checked_links"
    )
    prior = when(is_close, CLOSE_PRIOR).otherwise(OTHER_PRIOR)
    confidence = (estimated_true_links + prior * PRIOR_LINKS) / (
        col("checked_links") + PRIOR_LINKS
    )
    return link_counts.withColumn("confidence", confidence)


def filter_confident_links(
    links: DataFrame, rules: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return the row pairs that meet ``min_confidence``, keeping the highest-confidence rule for each pair."""
    confident_rules = rules.filter(col("confidence") >= min_confidence).select(
        *_LINK_TYPE_COLUMNS, "confidence"
    )
    # Small enough to broadcast: at most 32 commonness buckets and three likeness values per rule.
    scored = links.join(broadcast(confident_rules), _LINK_TYPE_COLUMNS).drop(
        "commonness", "likeness"
    )
    return latest_per_key(scored, ["row_id", "matched_row_id"], ["confidence"])


def find_fuzzy_matches(contacts: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Find row pairs that probably refer to the same person but share no identifier."""
    links = candidate_links(contacts)
    unconfirmed = links.filter(~col("confirmed").eqNullSafe(True))
    matches = filter_confident_links(
        unconfirmed, estimate_rule_confidence(links), min_confidence
    )
    return matches.select("row_id", "matched_row_id", "rule", "confidence")
