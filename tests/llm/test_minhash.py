import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from tallyworks.llm.arrays import mix64
from tallyworks.llm.frames import tile_pairs
from tallyworks.llm.minhash import (
    MinHashConfig,
    WeightedSampler,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import documents, prose, with_clashing_columns, words
from tests.support import row_multiset, rows


def apply_edits(text: str, seed: int, num_edits: int) -> str:
    tokens = text.split()
    for i in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed % 7}"
    return " ".join(tokens)


def brute_force(texts: dict[int, str], idf_floor: float) -> dict[int, int]:
    counts = {
        text: Counter(zip(*[words(text)[i:] for i in range(5)]))
        for text in texts.values()
    }
    doc_freq = Counter(itertools.chain(*counts.values()))
    n = len(counts)
    idf = {
        key: idf_floor + (1 - idf_floor) * math.log((n + 1) / df) / math.log(n + 1)
        for key, df in doc_freq.items()
    }
    vectors = {
        doc_id: Counter(
            {key: (1 + math.log(tf)) * idf[key] for key, tf in counts[text].items()}
        )
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total():
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@pytest.mark.parametrize("size", [3, 3000])
def test_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(4000)
    shingles = mix64(np.arange(size) + 1)
    a, b = rng.uniform(0.2, 5, (2, size)).astype(np.float32)
    collision_rate = (sampler.sample(shingles, a) == sampler.sample(shingles, b)).mean()
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


def test_tile_pairs_covers_each_probe_pair_once_with_bounded_task_size(spark):
    members = spark.range(90).select(
        lit(1).alias("group"),
        col("id").alias("node"),
        lit(1).alias("cost"),
        (col("id") < 30).alias("probe"),
    )
    tasks = (
        tile_pairs(members, 10)
        .groupBy("low", "high")
        .agg(collect_list(struct("node", "tile")))
        .collect()
    )
    pair_counts = Counter(
        (a.node, b.node)
        for low, high, task_members in tasks
        for a, b in itertools.combinations(sorted(task_members), 2)
        if low == high or a.tile != b.tile
    )
    assert pair_counts == Counter(
        pair for pair in itertools.combinations(range(90), 2) if pair[0] < 30
    )
    assert max(len(task_members) for *_, task_members in tasks) < 40


@pytest.mark.parametrize(
    "rule", [MinHashConfig(), MinHashConfig(tile_entries=700, idf_floor=0.0)]
)
def test_clusters_match_brute_force(spark, many_tasks, rule):
    variants = [apply_edits(prose("family", 150), seed, seed % 5) for seed in range(50)]
    chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: apply_edits(text, seed, 1),
            initial=prose("chain", 150),
        )
    )
    boilerplate = [
        f"{prose('header', 100)} {prose(seed, 10 + 3 * seed)}" for seed in range(20)
    ]
    pairs = [
        apply_edits(prose(f"pair {seed // 2}", 200), seed, seed // 8)
        for seed in range(40)
    ]
    texts = dict(enumerate(variants + chain + boilerplate + pairs))
    expected = brute_force(texts, rule.idf_floor)
    assert 20 < len(set(expected.values())) < 100

    result = find_near_duplicates(documents(spark, texts.items()), rule=rule)
    sizes = Counter(expected.values())
    assert sorted(rows(result, "doc_id", "cluster_id", "cluster_size", "kept")) == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_task_size_is_bounded_for_large_cluster_of_short_near_duplicates(
    spark, monkeypatch
):
    max_task_sizes = []

    def tile_pairs_spy(members, limit):
        paired = tile_pairs(members, limit)
        max_task_sizes.append(
            paired.groupBy("group", "low", "high")
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        return paired

    monkeypatch.setattr("tallyworks.llm.minhash.tile_pairs", tile_pairs_spy)
    base_text = prose("page", 20)
    result = find_near_duplicates(
        documents(
            spark, [(doc_id, f"{base_text} v{doc_id}") for doc_id in range(10_000)]
        )
    )
    assert (
        row_multiset(result, "cluster_id") == {(0,): 10_000}
        and 0 < max(max_task_sizes) < 1000
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = prose("long", 60_000)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "Über alles"),
        (6, prose(6, 50)),
        (6, prose("other", 50)),
        (8, long_text),
    ]
    expected += [
        (None, prose("nameless", 50)),
        (10, f"{long_text[:100_000]} {prose(10, 40_000)}"),
    ]
    duplicates = [
        (2, ""),
        (5, "über, ALLES!"),
        (6, prose(6, 50)),
        (None, prose(6, 50)),
        (9, apply_edits(long_text, 1, 100)),
    ]
    docs = with_clashing_columns(documents(spark, expected + duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and row_multiset(
        deduplicated, "doc_id", "text"
    ) == Counter(expected)


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
