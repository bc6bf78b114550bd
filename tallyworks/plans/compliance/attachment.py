"""Join each client's selected documents to their enrolments, with one column per slot.

All tied documents of a kind are kept, so each enrolment fans out to the Cartesian product of its client's ties.
"""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyworks.operators.joins import salted_join
from tallyworks.plans.compliance.policy import StatusScheme, Policy
from tallyworks.scratch import stage
from tallyworks.session import get_shuffle_partitions

# A client whose ties fan out to more rows than this is treated as skewed and expanded across many tasks.
MOST_ROWS_IN_PLACE = 1024
# Approximate number of rows per tile on each side of the join for skewed clients.
TILE_ROWS = 32

_CLIENT = "client_people_id"


def _document_in_slot(slot: str) -> Column:
    return when(col("slot") == slot, col("document"))


def _attach_by_pivot(
    enrolments: DataFrame,
    docs: DataFrame,
    single_slots: Sequence[str],
    tied_slots: Sequence[str],
) -> DataFrame:
    """Pivot each client's documents in one aggregation, join once, then explode the tied slots."""
    agg_exprs = [F.max(_document_in_slot(slot)).alias(slot) for slot in single_slots]
    agg_exprs += [
        collect_list(_document_in_slot(slot)).alias(slot) for slot in tied_slots
    ]
    joined = (
        salted_join(
            enrolments, docs.groupBy(_CLIENT).agg(*agg_exprs), [_CLIENT], "left"
        )
        if agg_exprs
        else enrolments
    )
    return reduce(
        lambda df, slot: df.withColumn(slot, explode_outer(slot)), tied_slots, joined
    )


def _replicate_across_tiles(
    df: DataFrame, tile_counts: dict[str, Column], hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash each row to one tile along ``hash_axis`` and replicate it to every tile along ``replicate_axis``."""
    hashed = df.withColumn(
        hash_axis, pmod(xxhash64(*df.columns), tile_counts[hash_axis])
    )
    replicated = hashed.withColumn(
        replicate_axis, explode(sequence(lit(0), tile_counts[replicate_axis] - 1))
    )
    # Tiles are tiny before the join, so AQE would coalesce them without an explicit partition count.
    return replicated.repartition(
        get_shuffle_partitions(df.sparkSession), _CLIENT, *tile_counts
    )


def _attach_by_tiled_join(
    df: DataFrame, docs: DataFrame, tied_slots: Sequence[str]
) -> DataFrame:
    """Join one slot at a time, repartitioning before each join. Both inputs must have the client's ``ties`` column."""
    max_tiles = lit(32 * get_shuffle_partitions(df.sparkSession))
    fanout = lit(1.0)
    for slot in tied_slots:
        tie_count = greatest(col("ties")[slot], lit(1))
        axis_sizes = {"down": fanout, "across": tie_count}
        tile_counts = {
            axis: least(ceil(size / TILE_ROWS), max_tiles)
            for axis, size in axis_sizes.items()
        }
        slot_docs = _replicate_across_tiles(
            docs.filter(col("slot") == slot), tile_counts, "across", "down"
        )
        slot_docs = slot_docs.select(_CLIENT, *tile_counts, col("document").alias(slot))
        df = (
            _replicate_across_tiles(df, tile_counts, "down", "across")
            .join(slot_docs, [_CLIENT, *tile_counts], "left")
            .drop(*tile_counts)
        )
        df = df.filter(col(slot).isNotNull() | (col("ties")[slot] == 0))
        fanout = fanout * tie_count
    return df.drop("ties")


def attach_documents(
    enrolments: DataFrame, docs: DataFrame, policy: Policy
) -> DataFrame:
    """Add a struct column per slot to each enrolment, with a row for every combination of tied documents."""
    document = struct(*docs.drop("people_id", "slot").columns).alias("document")
    docs = docs.select(col("people_id").alias(_CLIENT), "slot", document)
    single_slots = [
        rule.slots[0] for rule in policy.rules if rule.ladder is StatusScheme.GRADED
    ]
    tied_slots = [
        slot
        for rule in policy.rules
        if rule.ladder is not StatusScheme.GRADED
        for slot in rule.slots
    ]
    if not tied_slots:
        return _attach_by_pivot(enrolments, docs, single_slots, tied_slots)
    if not single_slots and len(tied_slots) == 1:
        return salted_join(
            enrolments,
            docs.select(_CLIENT, col("document").alias(tied_slots[0])),
            [_CLIENT],
            "left",
        )

    docs = stage(docs)
    tie_counts = struct(
        *[count_if(col("slot") == slot).alias(slot) for slot in tied_slots]
    ).alias("ties")
    fanout = reduce(mul, [greatest(col("ties")[slot], lit(1.0)) for slot in tied_slots])
    skewed_clients = (
        docs.groupBy(_CLIENT).agg(tie_counts).filter(fanout > MOST_ROWS_IN_PLACE)
    )
    if skewed_clients.isEmpty():
        return _attach_by_pivot(enrolments, docs, single_slots, tied_slots)

    skewed_clients = stage(skewed_clients)
    non_skewed_inputs = [
        salted_join(df, skewed_clients, [_CLIENT], "left_anti")
        for df in (enrolments, docs)
    ]
    skewed_enrolments, skewed_docs = (
        stage(salted_join(df, skewed_clients, [_CLIENT])) for df in (enrolments, docs)
    )
    expanded = _attach_by_tiled_join(
        _attach_by_pivot(skewed_enrolments, skewed_docs, single_slots, []),
        skewed_docs,
        tied_slots,
    )
    return _attach_by_pivot(*non_skewed_inputs, single_slots, tied_slots).unionByName(
        expanded
    )
