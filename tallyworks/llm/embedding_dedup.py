"""Near-duplicate detection for embeddings, using the cells of a spherical k-means index.

Exact duplicates are collapsed first. Each distinct vector is assigned to a few nearest cells, and pairwise similarity
within a cell is computed by matrix multiplication. Oversized cells of near duplicates that clustering cannot split
are tiled across tasks. Each task returns a link count and a local component per vector instead of emitting pairs.
To avoid double counting, a pair is counted only in the lowest-numbered cell that contains both vectors.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    first,
    forall,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.frames import tile_pairs
from tallyworks.llm.linking import find_connected_components
from tallyworks.llm.vector_cells import CellIndexConfig, assign_cells, to_scaled_matrix
from tallyworks.operators.components import label_groups
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.scratch import stage, workspace


def plan_tile_assignments(
    vectors: DataFrame, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Return each ``node`` with its ``cells`` and its ``visits``, the tile pairs its vector is replicated to."""
    members = assign_cells(vectors, threshold, index).withColumnRenamed("cell", "group")
    tile_pairs_df = tile_pairs(
        members.withColumns({"cost": lit(1), "probe": lit(True)}), index.tile_size
    )
    assignment = struct(col("group").alias("cell"), "tile", "low", "high")
    return tile_pairs_df.groupBy("node").agg(
        collect_set("group").alias("cells"), collect_list(assignment).alias("visits")
    )


def _compare_tiles(members: pa.Table, threshold: float) -> pa.Table:
    """Compare one tile pair, returning each matched vector's count of linked rows and local component ``root``."""
    vectors = to_scaled_matrix(members["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    copy_counts = members["copies"].to_numpy()
    tile = members["tile"].to_numpy()
    low, high, cell = (members[name][0].as_py() for name in ("low", "high", "cell"))
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)

    adjacency = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if low == high:
        adjacency = np.triu(adjacency, 1)
    left = left[adjacency.any(axis=1)]
    adjacency = adjacency[adjacency.any(axis=1)]
    flat_cells, offsets = arrays.flatten_lists(members["cells"])
    # Pad shorter cell lists by repeating their last cell.
    cells = flat_cells[
        np.minimum(
            offsets[:-1, None] + np.arange(np.diff(offsets).max()),
            offsets[1:, None] - 1,
        )
    ]
    for left_cells in cells[left].T:
        for right_cells in cells[right].T:
            adjacency[left_cells < cell] &= (
                left_cells[left_cells < cell, None] != right_cells
            )

    link_counts = np.zeros(len(members), np.int64)
    root = np.arange(len(members))
    link_counts[left] += adjacency @ copy_counts[right]
    link_counts[right] += copy_counts[left] @ adjacency
    for node_idx, neighbor_mask in zip(left, adjacency):
        neighbor_roots = root[right[neighbor_mask]]
        if (neighbor_roots != root[node_idx]).any():
            root[np.isin(root, neighbor_roots)] = root[node_idx]
    return pa.table(
        {
            "node": members["node"],
            "root": members["node"].take(root),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _find_similarity_edges(
    vectors_df: DataFrame, threshold: float, index: CellIndexConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`_compare_tiles` results for all cells, and the ``copies`` count of each distinct vector."""
    with workspace(vectors_df.sparkSession) as persist_result:
        distinct_df = vectors_df.groupBy("node").agg(
            first("vector").alias("vector"), count("*").alias("copies")
        )
        distinct_df = stage(distinct_df.filter("node IS NOT NULL"))
        n_batches = (
            index.probes_for(n_vectors)
            if (n_vectors := distinct_df.count()) > index.tile_size
            else 1
        )
        assigned_df = persist_result(
            distinct_df.join(
                plan_tile_assignments(distinct_df, threshold, index), "node"
            )
        )
        copy_counts = persist_result(distinct_df.drop("vector"))

    # Process cells in batches so that only about one copy of each vector is shuffled at a time.
    exploded_df = assigned_df.select("*", inline("visits")).drop("visits")
    batch_results = []
    for batch_idx in range(n_batches):
        tile_groups = exploded_df.filter(
            pmod("cell", lit(n_batches)) == batch_idx
        ).groupBy("cell", "low", "high")
        schema = "node string, root string, links long"
        batch_results.append(
            stage(
                tile_groups.applyInArrow(
                    lambda members: _compare_tiles(members, threshold), schema
                )
            )
        )
    return reduce(DataFrame.union, batch_results), copy_counts


def find_similar_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and mark one per connected component to keep.

    Similarity is computed in double precision. Returns each row's ``vec_id``, ``n_links`` (number of other rows
    directly linked to it), ``component_id`` (smallest id in its component) and ``kept`` (whether the two ids match).

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of different
    lengths are not linked to each other. Null ids sort last, and all rows sharing a component's smallest id are kept.
    Duplicate rows are linked to each other. Empty input produces an empty result, and other columns are ignored.
    """
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    vector_hash = concat_ws(
        ":", *[F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2)]
    )
    vectors_df = df.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    )
    vectors_df = vectors_df.withColumn(
        "node", when(is_finite & exists(vector, lambda value: value != 0), vector_hash)
    )

    with workspace(df.sparkSession) as persist_result:
        edges, copy_counts = _find_similarity_edges(vectors_df, threshold, index)
        duplicate_links = copy_counts.select("node", (col("copies") - 1).alias("links"))
        link_counts = (
            edges.select("node", "links")
            .union(duplicate_links)
            .groupBy("node")
            .agg(F.sum("links").alias("n_links"))
        )
        nodes_df = stage(vectors_df.drop("vector"))
        joined_df = salted_join(
            nodes_df,
            link_counts,
            ["node"],
            hot=detect_skewed_values(nodes_df, ["node"]),
        )
        labeled_df = label_groups(
            stage(joined_df),
            "vec_id",
            find_connected_components(edges.select("node", "root")),
        )
        invalid_df = nodes_df.filter("node IS NULL").select("vec_id", lit(0), "vec_id")
        result = labeled_df.select(
            "vec_id", "n_links", col("group_id").alias("component_id")
        ).union(invalid_df)
        return persist_result(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )
