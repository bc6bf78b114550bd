"""Partitioning of vectors into bounded-size cells using hierarchical spherical k-means.

All vectors of the same dimension start in one cell. For each oversized cell, a single task fits centroids on a bounded
sample, and each vector then keeps the nearest few of its candidate cells. As a result, cell size does not grow with
the table, and centroids are never collected or broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.scratch import stage

_SCORES_PER_BATCH = 1 << 22
_VECTORS_PER_TASK = 16_384


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for partitioning vectors into cells. They trade compute for recall and never cause false matches."""

    probes: int = 6
    """Number of nearest cells that each vector is assigned to."""
    tile_size: int = 1024
    """Approximate vectors per tile; a task multiplies two tiles. Larger cells are split to a third of this size."""
    fan_out: int = 2048
    """Maximum number of child cells per split. With the defaults, two levels cover 238 million vectors."""
    sample_per_cell: int = 8
    """Number of vectors sampled per centroid for fitting. All vectors are assigned afterwards."""
    iterations: int = 8

    def probes_for(self, num_vectors: int) -> int:
        """Return the probe count, adding ``probes`` per level beyond the second, as each level loses some recall."""
        levels = math.ceil(
            math.log(
                max(1, 3 * num_vectors * self.probes / self.tile_size), self.fan_out
            )
        )
        return self.probes * max(1, levels - 1)


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so products cannot overflow."""
    matrix = arrays.flatten_lists(vectors)[0].astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize every vector component to int8, which is precise enough for cell assignment."""
    values, offsets = arrays.flatten_lists(vectors)
    max_abs = np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), np.diff(offsets)
    )
    return arrays.to_binary_array(
        np.rint(values / max_abs * 127).astype(np.int8), offsets
    ).cast(pa.binary())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)
    ).astype(np.float32)


def _dequantize_vectors(members: pa.Table) -> np.ndarray:
    return _l2_normalize(
        arrays.flatten_bytes(members["direction"])[0]
        .view(np.int8)
        .astype(np.float32)
        .reshape(len(members), -1)
    )


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each point's ``k`` nearest centroids, in no particular order."""
    nearest, cosines = [], []
    for batch in np.array_split(
        points, 1 + len(points) * len(centroids) // _SCORES_PER_BATCH
    ):
        scores = batch @ centroids.T
        nearest.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
        cosines.append(np.take_along_axis(scores, nearest[-1], axis=1))
    return np.vstack(nearest), np.vstack(cosines)


def spherical_kmeans(points: np.ndarray, num_cells: int, iterations: int) -> np.ndarray:
    """Fit unit centroids to randomly ordered unit vectors, initializing from the first ``num_cells`` points."""
    centroids = points[:num_cells]
    for _ in range(iterations):
        # Start from a small fraction of the previous centroid so that empty cells keep their position.
        sums = 1e-6 * centroids
        np.add.at(sums, find_nearest_cells(points, centroids, 1)[0][:, 0], points)
        centroids = _l2_normalize(sums)
    return centroids


def _select_unlinked_points(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier points, as centroids inside a duplicate cluster would split matching pairs."""
    step = max(1, _SCORES_PER_BATCH // len(points))
    duplicate_masks = [
        np.tril(
            points[start : start + step] @ points[: start + step].T >= threshold,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(points), step)
    ]
    return points[~np.concatenate(duplicate_masks)]


def _split_cells(
    members_df: DataFrame, threshold: float, probes: int, config: CellIndexConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the cells of ``members_df`` that can be split, and the nearest child cells for each of their members."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = _select_unlinked_points(
            _dequantize_vectors(sample.sort_by("node")), threshold
        )
        num_cells = min(sample["parts"][0].as_py(), len(points) // 2)
        centroids = (
            spherical_kmeans(points, num_cells, config.iterations).tobytes()
            if num_cells > 2 * probes
            else None
        )
        return sample.select(["cell", "tasks"])[:1].append_column(
            "centroids", pa.array([centroids], pa.binary())
        )

    def assign_members(members: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(members) or not len(centroid_table):
            return schema.empty_table()
        points = _dequantize_vectors(members)
        centroids = np.frombuffer(
            centroid_table["centroids"][0].as_buffer(), np.float32
        ).reshape(-1, points.shape[1])
        columns = (
            members.select(["node", "cell", "size"])
            .take(np.repeat(np.arange(len(members)), probes))
            .columns
        )
        return pa.table(
            columns
            + [
                values.ravel()
                for values in find_nearest_cells(points, centroids, probes)
            ],
            schema=schema,
        )

    is_sampled = (
        pmod(xxhash64("node", "cell"), "size") < col("parts") * config.sample_per_cell
    )
    centroids_df = (
        members_df.filter(is_sampled)
        .groupBy("cell")
        .applyInArrow(fit_centroids, "cell long, tasks long, centroids binary")
    )
    centroids_df = stage(centroids_df.filter("centroids IS NOT NULL"))

    candidate_ddl = "node string, cell long, parent_size long, part long, cosine float"
    schema = arrays.arrow_schema(candidate_ddl)
    keys = ["cell", "task"]
    salted_members = members_df.withColumn(
        "task", pmod(xxhash64("node"), "tasks")
    ).groupBy(*keys)
    replicated_centroids = centroids_df.withColumn(
        "task", explode(sequence(lit(0), col("tasks") - 1))
    ).groupBy(*keys)
    candidates_df = salted_members.cogroup(replicated_centroids).applyInArrow(
        assign_members, candidate_ddl
    )
    return centroids_df.select("cell"), candidates_df.withColumn(
        "cell", xxhash64("cell", "part")
    ).drop("part")


def assign_cells(
    vectors: DataFrame, threshold: float, config: CellIndexConfig = CellIndexConfig()
) -> DataFrame:
    """Return a (``node``, ``cell``) row per assignment, given a staged table of unique ``node`` and valid ``vector``.

    A cell only stays larger than a tile if splitting failed to halve it, as with a large cluster of near-duplicates.
    """
    probes = config.probes_for(vectors.count())
    assignments_df = vectors.select("node", F.size("vector").cast("long").alias("cell"))
    assignments_df = assignments_df.withColumns(
        {"parent_size": lit(2**63 - 1), "cosine": lit(0).cast("float")}
    )
    quantized_df = vectors.select(
        "node", arrow_udf(_quantize_vectors, "binary")("vector").alias("direction")
    )
    size = col("size")
    nearest_first = Window.partitionBy("node").orderBy(desc("cosine"), "cell")
    # Only the first split multiplies the row count; later splits replace existing assignments one for one.
    replication_factor = probes
    while True:
        sizes_df = assignments_df.groupBy("cell", "parent_size").agg(
            count("*").alias("size")
        )
        required_cells = ceil(3 * replication_factor * size / config.tile_size)
        num_cells = least(
            greatest(required_cells, lit(3 * probes)), lit(config.fan_out)
        )
        oversized_df = sizes_df.filter(
            (size > config.tile_size) & (2 * size < col("parent_size"))
        )
        oversized_df = stage(
            oversized_df.select(
                "cell",
                size,
                num_cells.alias("parts"),
                ceil(size / _VECTORS_PER_TASK).alias("tasks"),
            )
        )
        if oversized_df.isEmpty():
            return assignments_df.select("node", "cell")

        hot_keys = detect_skewed_values(assignments_df, ["cell"])
        members_df = salted_join(
            assignments_df.select("node", "cell"),
            oversized_df,
            ["cell"],
            hot=hot_keys,
            salt_by=["node"],
        )
        split_cells_df, children_df = _split_cells(
            stage(members_df.join(quantized_df, "node")), threshold, probes, config
        )
        # Cells that were not split in this iteration are not retried.
        unsplit_df = salted_join(
            assignments_df, split_cells_df, ["cell"], "left_anti"
        ).withColumn("parent_size", lit(0))
        candidates_df = unsplit_df.unionByName(children_df)
        ranked_df = candidates_df.withColumn("choice", row_number().over(nearest_first))
        assignments_df = stage(ranked_df.filter(col("choice") <= probes).drop("choice"))
        replication_factor = 1
