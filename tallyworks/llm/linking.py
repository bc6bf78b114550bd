"""Connected components of the graph of duplicate pairs.

Edges are hash-partitioned into chunks of bounded size, and a task contracts each component within a chunk to its
minimum node. A node with different roots in different chunks adds edges between those roots, and this much smaller
graph is contracted recursively. Each contraction pass takes two shuffles and no join, and a node emits at most one
root per chunk regardless of its degree.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.scratch import stage


def _local_components(links: pa.Table) -> pa.Table:
    """Map each node in ``links`` to the minimum node in its component, using hooking and pointer jumping."""
    nodes = pa.chunked_array(links["a"].chunks + links["b"].chunks).unique().sort()
    edges = np.array(
        [pc.index_in(links[name], nodes).to_numpy() for name in ("a", "b")]
    )
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        edges = root[edges[:, root[edges[0]] != root[edges[1]]]]
    return pa.table({"node": nodes, "root": nodes.take(root)})


def find_connected_components(
    links: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` and its ``component`` (the minimum connected node) for a staged two-column edge list."""
    links = links.toDF("a", "b")
    num_chunks = max(1, math.ceil(links.count() / edges_per_chunk))
    chunked = links.withColumn(
        "chunk", pmod(xxhash64("a", "b"), lit(num_chunks))
    ).groupBy("chunk")
    roots_df = (
        chunked.applyInArrow(_local_components, "node string, root string")
        .groupBy("node")
        .agg(collect_set("root"))
    )
    roots_df = stage(
        roots_df.toDF("node", "roots").withColumn("component", array_min("roots"))
    )
    root_edges_df = roots_df.select(
        "component", explode(array_remove("roots", col("component")))
    )
    if root_edges_df.isEmpty():
        return roots_df.drop("roots")

    merged_df = find_connected_components(
        stage(root_edges_df.distinct()), edges_per_chunk
    ).toDF("component", "merged")
    joined_df = salted_join(
        roots_df,
        merged_df,
        ["component"],
        "left",
        detect_skewed_values(roots_df, ["component"]),
        salt_by=["node"],
    )
    return joined_df.select("node", coalesce("merged", "component").alias("component"))
