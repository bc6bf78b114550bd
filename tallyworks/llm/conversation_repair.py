"""Repair conversation structure so that user and assistant turns alternate and every user turn has a response.

Turns are grouped into bounded-size *segments*; nearly all conversations need only one segment and one shuffle.
Spark detects the defects, the search in :mod:`audits` runs on one symbol per turn, and Spark applies the edits.

Longer conversations are still optimized as a whole, but across multiple tasks. Each segment reports the cost of its
possible state transitions, and a pass over these small summaries selects each segment's entry and exit state.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
    zip_with,
)

from tallyworks.llm import arrays, audits
from tallyworks.llm.conversations import (
    clean_turns,
    hash_concatenated_texts,
    turn_digest,
)
from tallyworks.llm.frames import text_workspace
from tallyworks.operators.joins import add_row_salt, salted_join
from tallyworks.operators.ordering import running_total
from tallyworks.scratch import stage
from tallyworks.session import get_shuffle_partitions

DEFECT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")

_COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
_SEGMENT_PLAN_SCHEMA = "conv_id long, stretch long, segment long, n_segments long, entry long, exit long, first_turn long"


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's turns into a sorted ``turns`` array, with their digests in ``said``."""
    # Repartition first; otherwise the map-side aggregation would sort and copy all the text before the shuffle.
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    grouped = turns.repartition(*keys).groupBy(*keys).agg(sorted_turns)
    return grouped.withColumn(
        "said", transform("turns", lambda turn: turn_digest(turn["role"], turn["text"]))
    )


def _with_defects(segments: DataFrame) -> DataFrame:
    """Add each turn's first defect and the search input, ``shape``. ``seen`` holds digests from earlier segments."""

    def detect_defect(turn: Column, index: Column) -> Column:
        last_char = right(rtrim(turn["text"], lit(WHITESPACE)), lit(1))
        digest = get("said", index)
        is_duplicate = (array_position("said", digest) <= index) | array_contains(
            "seen", digest
        )
        return (
            when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
        )

    def encode_turn(role: Column, defect: Column) -> Column:
        initial = when(
            role.substr(1, 1).isin("s", "u", "a"), role.substr(1, 1)
        ).otherwise("x")
        return (
            when(defect.isNull(), initial)
            .when(defect == "truncated", upper(initial))
            .otherwise("-")
        )

    flagged = segments.withColumn("faults", transform("turns", detect_defect)).drop(
        "said", "seen"
    )
    return flagged.withColumn(
        "shape", array_join(zip_with("turns.role", "faults", encode_turn), "")
    )


def _build_single_segments(turns: DataFrame) -> DataFrame:
    plan = {
        "segment": 0,
        "n_segments": 1,
        "entry": audits.START,
        "exit": audits.CLOSED,
        "first_turn": 0,
    }
    segments = _collect_turns(turns, "conv_id").withColumns(
        {name: lit(n).cast("long") for name, n in plan.items()}
    )
    empty_context = {
        "seen": array().cast("array<string>"),
        "before": lit(None).cast("struct<turn: long, role: string>"),
    }
    return _with_defects(segments.withColumns(empty_context))


def _plan_segments(stretches: pa.Table) -> pa.Table:
    stretches = stretches.sort_by("stretch")
    indices = audits.select_segment_transitions(
        transitions.as_py() for transitions in stretches["ways"]
    )
    transitions = stretches["ways"].combine_chunks()
    selected = transitions.values.take(
        transitions.offsets.to_numpy()[:-1] + np.frombuffer(indices, np.uint8)
    )
    return pa.table(
        {
            **{name: stretches[name] for name in ("conv_id", "stretch")},
            "segment": np.arange(len(selected)),
            "n_segments": np.full(len(selected), len(selected)),
            **{name: selected.field(name) for name in ("entry", "exit")},
            "first_turn": arrays.sizes_to_offsets(selected.field("turns").to_numpy())[
                :-1
            ],
        }
    )


def _split_conversations(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Split long conversations into segments, each with the context needed to repair it independently."""

    @arrow_udf("array<struct<entry: long, exit: long, cost: long, turns: long>>")
    def compute_transitions(shapes: pa.Array, is_last: pa.Array) -> pa.Array:
        transitions = list(
            map(audits.crossings, shapes.to_pylist(), is_last.to_pylist())
        )
        return pa.array(
            transitions,
            pa.list_(pa.struct([(name, pa.int64()) for name in transitions[0][0]])),
        )

    keys = ["conv_id", "stretch"]
    # Salt the rows so that even duplicates of a single row can be split across slices.
    salted = add_row_salt(turns, lit(1 << 30), "hand")
    cumulative = running_total(
        salted, ["conv_id"], ["turn", "role", "text", "hand"], "weight"
    )
    segments = stage(
        _collect_turns(
            cumulative.withColumn("stretch", expr(f"running div {segment_bytes}")),
            *keys,
        )
    )

    digests = segments.select(*keys, explode(array_distinct("said")).alias("said"))
    is_duplicate = col("stretch") > F.min("stretch").over(
        Window.partitionBy("conv_id", "said")
    )
    seen = (
        digests.withColumn("repeat", is_duplicate)
        .filter("repeat")
        .groupBy(*keys)
        .agg(collect_list("said").alias("seen"))
    )
    segments = stage(_with_defects(segments.join(seen, keys, "left")))

    segment_window = Window.partitionBy("conv_id").orderBy("stretch")
    last_turn = element_at("turns", -1)
    boundaries = segments.select(
        *keys, struct(last_turn["turn"], last_turn["role"].substr(1, 1)).alias("last")
    ).select(
        *keys,
        lag("last")
        .over(segment_window)
        .cast("struct<turn: long, role: string>")
        .alias("before"),
        lead("stretch").over(segment_window).isNull().alias("closing"),
    )
    # Shapes are small but expensive to search. Set the partition count explicitly so AQE does not coalesce them.
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    search_input = (
        segments.select(*keys, "shape")
        .join(boundaries, keys)
        .repartition(num_partitions, *keys)
    )
    transitions = search_input.select(
        *keys, compute_transitions("shape", "closing").alias("ways")
    )
    plans = (
        transitions.groupBy("conv_id")
        .applyInArrow(_plan_segments, _SEGMENT_PLAN_SCHEMA)
        .join(boundaries, keys)
    )
    return segments.join(plans, keys).drop("stretch", "closing")


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Find and apply the minimum-cost edits for each segment."""
    result_ddl = "cost long, audit string, steps array<struct<row: int, role: string>>"
    result_type = pa.struct(arrays.arrow_schema(result_ddl))

    @arrow_udf(result_ddl)
    def find_edits(shapes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        # Most conversations share a few shapes, so search each distinct input only once.
        input_to_index, results = {}, []
        inputs = zip(shapes.to_pylist(), entries.to_pylist(), exits.to_pylist())
        indices = [
            input_to_index.setdefault(key, len(input_to_index)) for key in inputs
        ]
        for shape, entry, state in input_to_index:
            path = audits.find_min_cost_paths(shape, entry)[state]
            results.append(
                (
                    path.cost,
                    path.letters(),
                    audits.replay_edits(path.letters(), shape, entry),
                )
            )
        return pa.array(results, result_type).take(indices)

    def apply_edit(step: Column) -> Column:
        turn = get("turns", step["row"])
        role = coalesce(step["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        prev_role = when(index == 0, col("before.role")).otherwise(
            get("turns", index - 1)["role"]
        )
        return ~concat(prev_role.substr(1, 1), turn["role"].substr(1, 1)).isin(
            *VALID_ROLE_TRANSITIONS
        )

    turn_numbers = array_distinct(
        array_compact(array_prepend("turns.turn", col("before.turn")))
    )
    missing_count = try_subtract(
        array_max(turn_numbers) - (size(turn_numbers) - 1), array_min(turn_numbers)
    )
    return segments.withColumn("found", find_edits("shape", "entry", "exit")).select(
        "conv_id",
        "segment",
        "n_segments",
        "faults",
        when(size(turn_numbers) > 0, missing_count).otherwise(0).alias("gaps"),
        size(F.filter("turns", is_illegal_transition)).cast("long").alias("illegal"),
        "found.cost",
        "found.audit",
        "first_turn",
        # Keep this last: in any later lambda, Spark would resolve "turns" to this alias instead of the input column.
        transform("found.steps", apply_edit).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, segment_bytes: int = 1 << 20, segment_turns: int = 512
) -> DataFrame:
    """Apply minimum-cost edits so each conversation is an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Roles are matched by initial.
    A turn's defect is the first that applies: *blank*, *duplicate* (same role and text as an earlier turn) or
    *truncated* (not ending in ``.``, ``!`` or ``?``). Edit costs are Keep 0, Rerole (change the role) 2, Delete 3 and
    Insert (an empty turn) 2. Blanks and duplicates must be deleted, and retaining a truncated turn costs 1 extra.
    Ties go to the edit script that comes first in ASCII order.

    Returns one row per ``conv_id`` and ``segment`` (out of ``n_segments``) with the repaired ``turns``, the new number
    of the ``first_turn``, the ``audit`` (edit script, one initial per edit) and its ``cost``. Each row also has input
    diagnostics: per-turn defects (``faults``), ``gaps`` in the turn numbers and ``illegal`` role transitions. Segments
    are capped at roughly ``segment_bytes`` or ``segment_turns``, which bounds task memory without affecting the edits.

    Turns are ordered by number (nulls first), then by role and text; repeated rows count as duplicates. Null roles and
    text are treated as empty, text is never truncated, and rows with a null ``conv_id`` are dropped. Empty input
    produces empty output.
    """
    with text_workspace(turns.sparkSession) as persist_result:
        weight = octet_length(concat("role", "text")).cast("long") + max(
            1, segment_bytes // segment_turns
        )
        weighted_turns = clean_turns(turns).withColumn("weight", weight)
        sizes = weighted_turns.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
        oversized_ids = stage(
            sizes.filter(col("weight") > segment_bytes).drop("weight")
        )
        if oversized_ids.isEmpty():
            return persist_result(
                _repair_segments(_build_single_segments(weighted_turns))
            )
        unsplit = _build_single_segments(
            salted_join(weighted_turns, oversized_ids, ["conv_id"], "left_anti")
        )
        split = _split_conversations(
            salted_join(weighted_turns, oversized_ids, ["conv_id"], "left_semi"),
            segment_bytes,
        )
        return persist_result(_repair_segments(unsplit.unionByName(split)))


def extract_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output back to its input schema, numbering turns consecutively from 0."""
    exploded = segments.select("conv_id", "first_turn", posexplode("turns"))
    return exploded.select(
        "conv_id",
        (col("first_turn") + col("pos")).alias("turn"),
        "col.role",
        "col.text",
    )


def build_repair_report(
    segments: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with defect counts, the full edit script and a digest of its ``role:text`` lines.

    If ``conversations`` is given, its ``conv_id`` values with no turns are included with zero counts and no edits.
    """
    defect_counts = {
        name: size(F.filter("faults", lambda defect: defect == name)).cast("long")
        for name in DEFECT_TYPES
    }
    text = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    unsplit, split = (
        segments.filter(condition).withColumns(defect_counts)
        for condition in ("n_segments = 1", "n_segments > 1")
    )

    audit = array_join(
        sort_array(collect_list(struct("segment", "audit")))["audit"], ""
    ).alias("audit")
    totals = split.groupBy("conv_id").agg(
        *[try_sum(name).alias(name) for name in _COUNT_COLUMNS], audit
    )
    digests = hash_concatenated_texts(
        split.filter(size("turns") > 0), ["conv_id"], col("segment"), text, "\n"
    )
    report = unsplit.select(
        "conv_id", *_COUNT_COLUMNS, "audit", sha2(text, 256).alias("sha256")
    )
    report = report.unionByName(totals.join(digests, "conv_id", "left"))
    if conversations is not None:
        report = report.join(
            conversations.select("conv_id").dropna().distinct(), "conv_id", "full"
        )
    sha256 = coalesce("sha256", sha2(lit(""), 256)).alias("repaired_sha256")
    return report.fillna({**dict.fromkeys(_COUNT_COLUMNS, 0), "audit": ""}).select(
        "conv_id", *_COUNT_COLUMNS, "audit", sha256
    )
