import json
import math
import struct
from collections import Counter
from functools import partial

import pytest
import xxhash

from tallyworks.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import row_multiset, rows

TREE = ShardTree.regular(regions=3, racks=2, shards=2)
KEYS = 120_000


def moves(spark, before: ShardTree, after: ShardTree) -> dict[tuple[int, int], int]:
    assignments = (
        spark.range(KEYS)
        .select(before.shard_of("id"), after.shard_of("id"))
        .toDF("old", "new")
    )
    return {
        (old, new): count
        for old, new, count in assignments.groupBy("old", "new").count().collect()
    }


def test_shard_assignment_matches_reference_tree_traversal(spark):
    tree = TREE.reweighted({0: 4, 5: 0.5, 7: 0}).grown(Shard(12, "region-1", "rack-0"))
    leaves = {
        ((shard.region, shard.generation), shard.rack, shard.number): shard.weight
        for shard in tree.shards
    }

    def compute_rendezvous_score(key: int, path: tuple) -> float:
        salt = xxhash.xxh3_64_intdigest(json.dumps(path).encode()) >> 1
        hash_value = xxhash.xxh64_intdigest(
            struct.pack("<q", salt), xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        )
        weight = sum(
            weight for leaf, weight in leaves.items() if leaf[: len(path)] == path
        )
        return (
            -math.log(((hash_value >> 12) + 0.5) / 2**52) / weight
            if weight
            else math.inf
        )

    def find_shard(key: int) -> int:
        path = ()
        for depth in range(3):
            path = min(
                {leaf[: depth + 1] for leaf in leaves if leaf[:depth] == path},
                key=partial(compute_rendezvous_score, key),
            )
        return path[-1]

    assert rows(spark.range(-500, 500).select(tree.shard_of("id"))) == [
        (find_shard(key),) for key in range(-500, 500)
    ]


def test_assignment_is_proportional_to_weight_and_independent_of_shard_order(spark):
    tree = TREE.reweighted({0: 4, 5: 0.5, 7: 0})
    total_weight = sum(shard.weight for shard in tree.shards)
    expected = {
        (shard.number,) * 2: KEYS * shard.weight / total_weight
        for shard in tree.shards
        if shard.weight
    }
    assert moves(spark, tree, ShardTree(tree.shards[::-1])) == pytest.approx(
        expected, rel=0.05
    )


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    for old, new in moves(spark, TREE, TREE.reweighted({0: 3})):
        if old != new:
            same_region, same_rack = old < 4, old < 2
            assert new < (1 if same_rack else 2 if same_region else 4)


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    tree = TREE
    for new_shard in (
        Shard(12, "region-0", "rack-1"),
        Shard(13, "region-0", "rack-1"),
        Shard(14, "north", "rack-0"),
    ):
        before, tree = tree, tree.grown(new_shard)
        moved = {
            pair: count
            for pair, count in moves(spark, before, tree).items()
            if pair[0] != pair[1]
        }
        assert {new for _, new in moved} == {new_shard.number}
        assert sum(moved.values()) == pytest.approx(KEYS / len(tree.shards), rel=0.05)


def test_write_shards_preserves_edge_case_rows_and_assigns_contiguous_slots(
    spark, many_tasks, tmp_path
):
    texts = [(n, prose(n, 3)) for n in range(200)] + [(7, "copy")] * 100
    texts += [(None, None), (None, ""), (9, prose(9, 90_000))]
    write_shards(
        with_clashing_columns(documents(spark, texts)), TREE, str(tmp_path / "shards")
    )
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(stored, "doc_id", "text") == Counter(texts)
    assert stored.filter(TREE.shard_of("doc_id") != stored.shard).isEmpty()
    assignments = rows(stored.orderBy("doc_id", "slot"), "shard", "slot")
    for shard_number in range(12):
        slots = [slot for shard, slot in assignments if shard == shard_number]
        assert slots == list(range(len(slots)))


def test_handles_empty_table(spark):
    assert assign_shards(documents(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "b", -1),), (Shard(0, "a", "b"), Shard(0, "a", "c"))]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
