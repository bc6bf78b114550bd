"""Sharding with a weighted hash tree of regions, racks and shards (based on Weil et al., CRUSH, 2006).

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score from the hash of
the row key and the child's name, divided by its weight, and the row goes to the child with the lowest score.
Children therefore receive rows in proportion to their weights. Because a child's score is independent of its
siblings, changing a weight only moves rows into or out of that subtree.

Rows that move to a region whose weight has increased could still be assigned to its existing shards. To avoid this,
new capacity is added as a *generation*, scored separately at every level, so rows move only to the new shards.
"""

import json
import math
from collections import Counter
from dataclasses import dataclass, replace

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tallyworks.llm.frames import unwrap_rows, wrap_rows
from tallyworks.operators.ordering import sort_and_rank

_CHILDREN_SCHEMA = "array<array<struct<node: int, salt: long, weight: double>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """An unordered collection of shards. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Every shard needs a number of its own")
        if not (all(0 <= weight < math.inf for weight in weights) and any(weights)):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build a tree of equal-weight shards numbered from 0, with ``racks`` per region and ``shards`` per rack."""
        numbers = range(regions * racks * shards)
        return cls(
            tuple(
                Shard(
                    n, f"region-{n // (racks * shards)}", f"rack-{n // shards % racks}"
                )
                for n in numbers
            )
        )

    def grown(self, *new_shards: Shard) -> "ShardTree":
        """Return a copy with shards added to new or existing racks. Rows move only to the new shards."""
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            self.shards
            + tuple(replace(shard, generation=generation) for shard in new_shards)
        )

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a copy with the given weight overrides, keyed by shard number."""
        return ShardTree(
            tuple(
                replace(shard, weight=weights.get(shard.number, shard.weight))
                for shard in self.shards
            )
        )

    def _levels(self) -> list[list[list[dict]]]:
        """Return each level's nodes grouped by parent. Shards are identified by number, other nodes by position."""
        paths = {
            ((s.region, s.generation), s.rack, s.number): s.weight
            for s in self.shards
            if s.weight
        }
        levels, parents = [], {(): 0}
        for depth in (1, 2, 3):
            weights, children = Counter(), [[] for _ in parents]
            for path in sorted(paths):
                weights[path[:depth]] += paths[path]
            nodes = {
                path: path[-1] if depth == 3 else position
                for position, path in enumerate(weights)
            }
            for path, weight in weights.items():
                salt = xxhash.xxh3_64_intdigest(json.dumps(path).encode()) >> 1
                children[parents[path[:-1]]].append(
                    {"node": nodes[path], "salt": salt, "weight": weight}
                )
            levels.append(children)
            parents = nodes
        return levels

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for each key using three levels of rendezvous hashing. Requires no shuffle."""

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key, child["salt"]), 12) + 0.5
            ) / 2**52
            return struct(
                (-log(uniform) / child["weight"]).alias("wait"),
                child["node"].alias("node"),
            )

        node = lit(0)
        for level in self._levels():
            node = array_min(
                transform(
                    from_json(lit(json.dumps(level)), _CHILDREN_SCHEMA)[node],
                    score_child,
                )
            )["node"]
        return node


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, determined only by its key and the tree, and its key-ordered ``slot`` in that shard.

    Slots are consecutive from 0 and are computed over range partitions, so no task holds a whole shard. Rows with
    equal or null keys share a shard and get distinct slots; nulls sort first. Text content is ignored, empty input
    gives an empty result, and existing ``shard`` or ``slot`` columns are replaced.
    """
    sharded = wrap_rows(
        df, shard=tree.shard_of(key_col), key=col(key_col), origin=spark_partition_id()
    )
    # Break ties by source partition so that a hot key can span range partitions.
    ranked = sort_and_rank(sharded, ["key", "origin"], ["shard"])
    return unwrap_rows(ranked, shard=col("shard"), slot=col("rank") - 1)


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key_col: str = "doc_id"
) -> None:
    """Write :func:`assign_shards` output to a new Parquet folder partitioned by shard, each file sorted by slot."""
    assign_shards(df, tree, key_col).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
