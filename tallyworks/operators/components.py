"""Group rows that are linked by shared keys, directly or transitively.

Connected components are found by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). In each iteration every node merges into the neighbour with the lowest hash, which
removes a constant fraction of the nodes regardless of graph shape. A chain of any length therefore takes a
logarithmic number of iterations, each over a smaller table than the one before.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyworks.operators.joins import SkewedValues, detect_skewed_values, salted_join
from tallyworks.scratch import stage


def _relabel(
    df: DataFrame, col: str, leaders: DataFrame, hot: SkewedValues | None = None
) -> DataFrame:
    """Replace each node in ``col`` with its leader; nodes without a leader are unchanged."""
    joined = salted_join(df, leaders.toDF(col, "_leader"), [col], "left", hot)
    return joined.withColumn(col, coalesce("_leader", col)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return stage(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("id"))
        for col in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another node in a two-column edge table.

    Each component is identified by one of its nodes. The iterations run eagerly.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        edges = _normalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))

    # Compose the mappings in reverse, smallest first, to minimise the size of each join.
    components = leader_mappings.pop()
    while leader_mappings:
        components = _relabel(leader_mappings.pop(), "component", components)
    return components


def label_groups(members: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest id in a member's group, and ``group_size``.

    ``members`` has an ``id_col`` and a ``node`` column. ``components`` maps linked nodes to their group.
    """
    assigned = stage(
        _relabel(members, "node", components, detect_skewed_values(members, ["node"]))
    )
    groups = assigned.groupBy("node").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    multi_member_groups = groups.filter(F.col("group_size") > 1)
    labelled = salted_join(
        assigned,
        multi_member_groups,
        ["node"],
        "left",
        detect_skewed_values(assigned, ["node"]),
    )
    singleton_defaults = {
        "group_id": coalesce("group_id", id_col),
        "group_size": coalesce("group_size", lit(1)),
    }
    return labelled.withColumns(singleton_defaults).drop("node")


def link_by_keys(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Group rows that match on any of the ``keys`` columns and return the id, ``group_id`` and ``group_size``.

    ``id_col`` must be unique. Each key is compared within its own column, and nulls never match. Rows are
    linked to an anchor (the smallest id sharing the key value) rather than pairwise, so a value shared by a
    million rows produces at most a million edges.
    """
    rows = anchored = stage(df.select(id_col, *keys))
    hot = detect_skewed_values(rows, keys)
    for key in keys:
        anchors = (
            rows.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(id_col).alias("_anchor"), count("*").alias("_rows"))
            .filter(F.col("_rows") > 1)
            .drop("_rows")
        )
        anchored = (
            salted_join(anchored, anchors, [key], "left", hot)
            .drop(key)
            .withColumnRenamed("_anchor", key)
        )

    # Assign each row to its smallest anchor. Only rows with multiple distinct anchors contribute edges.
    anchored = stage(anchored.withColumn("node", least(id_col, *keys)))
    edges = anchored.select("node", explode(array(*keys)))
    return label_groups(
        anchored.select(id_col, "node"), id_col, connected_components(edges)
    )
