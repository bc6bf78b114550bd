import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, randn, size, xxhash64

from tallyworks.llm.embedding_dedup import find_similar_vectors, plan_tile_assignments
from tallyworks.llm.vector_cells import CellIndexConfig
from tallyworks.scratch import stage
from tests.llm.corpus import with_clashing_columns
from tests.support import row_multiset, table


def embeddings(spark, rows, element_type="float"):
    return with_clashing_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows).repartition(
            3
        )
    )


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = normalize(vectors.astype(float))
    adjacency, components = unit_vectors @ unit_vectors.T >= 0.95, np.arange(
        len(unit_vectors)
    )
    while not np.array_equal(
        components, updated := np.array([components[row].min() for row in adjacency])
    ):
        components = updated
    return adjacency.sum(axis=1) - 1, components


def pairs_around_the_threshold(count: int, dim: int, varying_dims: int) -> np.ndarray:
    """Generate vector pairs with a cosine similarity of 0.951, or 0.949 for every sixth pair.

    Apart from scaling, the vectors in a pair differ only in their first ``varying_dims`` dimensions.
    """
    rng = np.random.default_rng(dim)
    is_varying = np.arange(dim) < varying_dims
    base = normalize(rng.normal(size=(count, dim)))
    noise = rng.normal(size=(count, dim)) * is_varying
    masked_base = normalize(base * is_varying)
    orthogonal = normalize(
        noise - masked_base * (noise * masked_base).sum(axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(count) % 6 > 0, 0.951, 0.949)[:, None]
    return np.vstack(
        [base, 3 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    ).astype(np.float32)


@pytest.mark.parametrize(
    "index", [CellIndexConfig(), CellIndexConfig(tile_size=64, fan_out=48)]
)
def test_high_recall_without_false_positives_across_dimensions_and_index_depths(
    spark, index
):
    datasets = [
        pairs_around_the_threshold(3000, 64, 64),
        pairs_around_the_threshold(700, 512, 16),
    ]
    vectors = embeddings(
        spark, enumerate(vector for dataset in datasets for vector in dataset.tolist())
    )
    result = find_similar_vectors(vectors, index=index).toArrow().sort_by("vec_id")
    for dataset, actual in zip(
        datasets, np.split(result["n_links"].to_numpy(), [len(datasets[0])])
    ):
        expected, _ = brute_force(dataset)
        assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


def test_replication_factor_is_constant_at_100x_scale(spark):
    def measure_replication(count: int) -> float:
        vector = array(*[randn(100 * seed) for seed in range(24)]).alias("vector")
        vectors = stage(
            spark.range(0, count, numPartitions=4).select(
                F.hex(xxhash64("id")).alias("node"), vector
            )
        )
        assignments = plan_tile_assignments(
            vectors, 0.95, CellIndexConfig(tile_size=128, fan_out=128)
        )
        return assignments.agg(F.sum(size("visits"))).first()[0] / count

    assert [measure_replication(800), measure_replication(80_000)] == pytest.approx(
        [6, 6], abs=0.05
    )


def test_skewed_cell_split_across_tiles_matches_brute_force(spark, many_tasks):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.2 * rng.normal(size=(120, 16))
    vectors = np.vstack(
        [rng.normal(size=(60, 16)), cluster, cluster[:30], cluster[:5]]
    ).astype(np.float32)
    degrees, components = brute_force(vectors)
    # Each vector is assigned to nearly half of the cells, so most similar pairs co-occur in many of them.
    index = CellIndexConfig(fan_out=13, tile_size=25)
    result = find_similar_vectors(
        embeddings(spark, enumerate(vectors.tolist())), index=index
    )
    assert row_multiset(result) == Counter(
        (n, degrees[n], components[n], components[n] == n) for n in range(len(vectors))
    )


def test_large_near_duplicate_cluster_stays_connected(spark):
    rng = np.random.default_rng(2)
    cluster = normalize(rng.normal(size=(1, 64))) + 0.2 * normalize(
        rng.normal(size=(1500, 64))
    )
    vectors = np.vstack([cluster, rng.normal(size=(3000, 64))]).astype(np.float32)
    degrees, components = brute_force(vectors)
    result = find_similar_vectors(
        embeddings(spark, enumerate(vectors.tolist())),
        index=CellIndexConfig(tile_size=256),
    )
    result = result.toArrow().sort_by("vec_id")
    assert result["component_id"].to_pylist() == list(components)
    assert 0.99 * degrees.sum() <= result["n_links"].to_numpy().sum() <= degrees.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (None, [1.0, 0.01]),
        (3, [1.0, 0.0, 0.0]),
    ]
    expected = [(n, 0, n, True) for n in (3, *range(100, 112))]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert row_multiset(
        find_similar_vectors(embeddings(spark, rows, "double"))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert find_similar_vectors(embeddings(spark, [])).collect() == []
