"""A prefix trie over conversation turns, measuring the savings from storing or computing each shared prefix once.

Each conversation is encoded as a *path* of turn digests, so its text is read once and never shuffled. Paths are sorted
and split into shards of bounded size. Each shard encodes its local trie as balanced parentheses: a node's closing
parenthesis delimits its subtree, rank queries count its nodes and leaves, and prefix sums give its conversation count
and savings. Only nodes on a shard's first and last paths, its *spines*, can span shards, so only they are merged. This
avoids skew: a first turn shared by a third of all conversations is spread across a third of all shards.

Long conversations are split into *tiers*, each a separate path that starts with a digest of all preceding turns.
Statistics for the deeper tiers are computed first, then propagated upwards as weights on the ends of the paths.
"""

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm import arrays
from tallyworks.llm.conversations import (
    clean_turns,
    hash_concatenated_texts,
    turn_digest,
)
from tallyworks.llm.frames import digest, text_workspace
from tallyworks.llm.parentheses import BalancedParentheses
from tallyworks.operators.ordering import rank_rows
from tallyworks.scratch import stage

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_STAT_COLUMNS = ("parent_conv_id", *_SUM_COLUMNS)
_NUMERIC_COLUMNS = (
    "shard",
    "node",
    "tier",
    "level",
    "tokens",
    "conv_id",
    *_STAT_COLUMNS,
    "spine_parent",
)
_SHARD_NODES_SCHEMA = ", ".join(
    [*[f"{name} long" for name in _NUMERIC_COLUMNS], "spine binary", "ends array<long>"]
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the minimum conversation id with that prefix."""

    nodes: DataFrame
    """One row per node: ``parent_conv_id``, ``n_convs`` sharing the prefix, ``n_children``, ``n_leaves`` in its
    subtree, and ``saved_tokens`` from storing each turn in that subtree once instead of once per conversation."""
    endings: DataFrame
    """Ids of the conversations that end at each node, as ascending ``ends`` arrays. Long lists span multiple rows."""


def _common_prefix_lengths(labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of each path's longest common prefix with the previous path."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    label_idx = arrays.concat_ranges(offsets[:-1], lcp)
    path_idx = np.repeat(np.arange(len(lcp)), lcp)
    is_mismatch = (labels[label_idx] != labels[label_idx - lengths[path_idx - 1]]).any(
        axis=1
    )
    np.minimum.at(
        lcp, path_idx[is_mismatch], (label_idx - offsets[path_idx])[is_mismatch]
    )
    return lcp


def _build_shard_nodes(shard_id: int, paths: pa.RecordBatch) -> pa.RecordBatch:
    """Build trie nodes in depth-first order from one shard's sorted paths, with shard-local statistics."""
    data, offsets = arrays.flatten_bytes(paths["path"])
    labels = data.view(np.uint64).reshape(-1, 2)
    offsets = offsets // 16
    lengths = np.diff(offsets)
    lcp = _common_prefix_lengths(labels, offsets)

    # Each path opens the nodes not shared with the previous path and closes those not shared with the next.
    n_opened = lengths - lcp
    n_closed = lengths - np.append(lcp[1:], 0)
    bits = np.repeat(
        np.tile([True, False], len(paths)),
        np.column_stack([n_opened, n_closed]).ravel(),
    )
    tree = BalancedParentheses(bits)
    open_pos = np.flatnonzero(bits)
    close_pos = tree.find_close(open_pos)
    node_ids = np.arange(len(open_pos))
    level = tree.excess(open_pos)
    subtree_end = tree.opens.rank(close_pos)

    # The paths through a node are those that end in its subtree, and they form a contiguous range.
    ending_offsets = np.searchsorted(
        np.cumsum(n_opened) - 1, np.arange(len(node_ids) + 1)
    )
    start = ending_offsets[:-1]
    stop = ending_offsets[subtree_end]
    conv_ids = paths["conv_id"].to_numpy()
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([start, stop]).ravel()
    )[::2]
    label_idx = arrays.concat_ranges(offsets[:-1] + lcp, n_opened)
    tokens = arrays.flatten_lists(paths["tokens"])[0][label_idx]
    saved_cumsum = arrays.sizes_to_offsets((stop - start - 1) * tokens)
    leaves_below, saved_below = (
        arrays.sizes_to_offsets(paths[name].to_numpy())
        for name in ("leaves_below", "saved_below")
    )

    # In depth-first order, a node's parent is the closest preceding node one level up.
    level_keys = np.sort(level * len(node_ids) + node_ids)
    parent = level_keys[
        np.searchsorted(level_keys, (level - 1) * len(node_ids) + node_ids) - 1
    ] % len(node_ids)
    on_spine = (start == 0) | (stop == len(paths))
    spine_hashes = np.full(len(node_ids), None)
    for node in node_ids[on_spine]:
        spine_hashes[node] = hashlib.sha256(
            labels[label_idx[node] - level[node] : label_idx[node] + 1]
        ).digest()

    return pa.record_batch(
        {
            "shard": np.full(len(node_ids), shard_id),
            "node": node_ids,
            "tier": paths["tier"].take(start),
            "level": level,
            "tokens": tokens,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parent], mask=level == 0),
            "n_convs": stop - start,
            "n_children": np.bincount(parent[level > 0], minlength=len(node_ids)),
            "n_leaves": tree.leaves.rank(close_pos)
            - tree.leaves.rank(open_pos)
            + leaves_below[stop]
            - leaves_below[start],
            "saved_tokens": saved_cumsum[subtree_end]
            - saved_cumsum[node_ids]
            + saved_below[stop]
            - saved_below[start],
            "spine_parent": pa.array(parent, mask=(level == 0) | ~on_spine[parent]),
            "spine": pa.array(spine_hashes, pa.binary()),
            "ends": arrays.lists(conv_ids, ending_offsets),
        }
    )


def _with_merged_id(
    df: DataFrame, spines: DataFrame, spine_node: Column, id_col: str
) -> DataFrame:
    """Set ``id_col`` to the minimum ``conv_id`` of ``spine_node`` across shards, where ``spine_node`` is not null."""
    merged_ids = spines.select(
        "shard", col("node").alias("at"), col("conv_id").alias(id_col)
    )
    updated = (
        df.withColumn("at", spine_node)
        .drop(id_col)
        .join(merged_ids, ["shard", "at"])
        .drop("at")
    )
    return df.filter(spine_node.isNull()).unionByName(updated)


def _build_forest(paths: DataFrame, shard_paths: int) -> PrefixTrie:
    """Build nodes and endings from a staged table of paths, using ``tier`` and ``level`` instead of ``depth``."""

    def build_partition_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = (
            batch.slice(start, shard_paths)
            for batch in batches
            for start in range(0, len(batch), shard_paths)
        )
        return (
            _build_shard_nodes(shard_id, shard)
            for shard_id, shard in arrays.enumerate_blocks(shards)
        )

    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = stage(
        sorted_paths.mapInArrow(build_partition_nodes, _SHARD_NODES_SCHEMA)
    )
    on_spine = col("spine").isNotNull()

    spine_window = Window.partitionBy("spine")
    merged_cols = {
        "conv_id": F.min("conv_id").over(spine_window),
        "continues": col("shard") < F.max("shard").over(spine_window),
    }
    spines = stage(shard_nodes.filter(on_spine).drop("ends").withColumns(merged_cols))

    # Nodes that continue into the next shard form a chain. Count them as children and leaves only in that shard, and
    # count even their first conversation in this shard as a saving. This makes the per-shard statistics additive.
    bottom_up_window = Window.partitionBy("shard", "continues").orderBy(desc("level"))
    corrections = {
        "n_children": -(row_number().over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -count_if(col("n_children") == 0).over(bottom_up_window),
        "saved_tokens": F.sum("tokens").over(bottom_up_window),
    }
    partial_stats = {
        name: col(name) + when(col("continues"), delta).otherwise(0)
        for name, delta in corrections.items()
    }
    merged_nodes = _with_merged_id(
        spines.withColumns(partial_stats), spines, col("spine_parent"), "parent_conv_id"
    )
    key_cols = ["conv_id", "tier", "level"]
    merged_nodes = merged_nodes.groupBy(*key_cols, "parent_conv_id").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )

    non_spine_nodes = _with_merged_id(
        shard_nodes.filter(~on_spine), spines, col("spine_parent"), "parent_conv_id"
    )
    endings = _with_merged_id(
        shard_nodes.filter(size("ends") > 0),
        spines,
        when(on_spine, col("node")),
        "conv_id",
    )
    return PrefixTrie(
        non_spine_nodes.select(*key_cols, *_STAT_COLUMNS).unionByName(merged_nodes),
        endings.select(*key_cols, "ends"),
    )


def _split_into_tiers(
    turns: DataFrame, conversations: DataFrame | None, tier_turns: int
) -> DataFrame:
    """Collect ``labels`` and ``tokens`` per conversation tier. A full tier always has a successor, possibly empty."""
    label = turn_digest(col("role"), col("text")).alias("label")
    labelled = stage(
        turns.select(
            "conv_id",
            "turn",
            label,
            "tokens",
            monotonically_increasing_id().alias("copy"),
        )
    )
    ranked = rank_rows(labelled, ["turn", "label", "copy"], ["conv_id"], "depth")

    tier = expr(f"(depth - 1) div {tier_turns}")
    steps = ranked.withColumn(
        "tier", explode(sequence(tier, expr(f"depth div {tier_turns}")))
    ).select(
        "conv_id",
        "tier",
        when(col("tier") == tier, struct("depth", "label", "tokens")).alias("step"),
    )
    if conversations is not None:
        root_tiers = conversations.select(
            col("conv_id").cast("long"), lit(0).cast("long").alias("tier")
        ).dropna()
        steps = steps.unionByName(root_tiers, allowMissingColumns=True)
    grouped = steps.groupBy("conv_id", "tier").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return grouped.select(
        "conv_id",
        "tier",
        unhex(array_join("steps.label", "")).alias("labels"),
        "steps.tokens",
    )


def _build_paths(tiers: DataFrame, *prefix_hashes: Column) -> DataFrame:
    """Prepend a root label derived from ``prefix_hashes`` to each tier. The root's tokens count in the parent tier."""
    zero = lit(0).cast("long")
    return tiers.select(
        "conv_id",
        "tier",
        concat(unhex(digest(concat_ws(":", "tier", *prefix_hashes))), "labels").alias(
            "path"
        ),
        array_prepend("tokens", zero).alias("tokens"),
        zero.alias("leaves_below"),
        zero.alias("saved_below"),
    )


def _build_weighted_paths(tiers: DataFrame, shard_paths: int) -> DataFrame:
    """Build paths for multi-tier conversations, weighted by the leaf counts and savings of their deeper tiers.

    Each tree in a deeper tier is attributed only to its minimum ``conv_id``, whose path passes through every ancestor.
    """
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("tier").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bottom_up_window = conv_window.orderBy(desc("tier"))
    paths = stage(
        _build_paths(
            tiers,
            *[
                bit_xor(xxhash64(lit(seed), "tier", "labels")).over(preceding_window)
                for seed in (1, 2)
            ],
        )
    )

    roots = _build_forest(paths.filter("tier > 0"), shard_paths).nodes.filter(
        "level = 0"
    )
    paths_with_stats = paths.join(roots, ["conv_id", "tier"], "left")
    # Subtract one because the parent tier already counts each root as a leaf.
    deltas = {
        "leaves_below": zeroifnull(col("n_leaves") - 1),
        "saved_below": zeroifnull("saved_tokens"),
    }
    descendant_totals = {
        name: F.sum(delta).over(bottom_up_window) - delta
        for name, delta in deltas.items()
    }
    return stage(paths_with_stats.withColumns(descendant_totals).select(*paths.columns))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_paths: int = 8192,
    tier_turns: int = 512,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) turns, rooted at the empty prefix.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``tokens`` is the size of a
    turn and defaults to its text length in code points. If ``conversations`` is given, its ``conv_id`` values without
    turns are included and end at the root. ``shard_paths`` and ``tier_turns`` bound task memory and do not affect
    the result.

    Turns are ordered by number, nulls first, with ties broken by digest; duplicate rows count as separate turns.
    A null role or text is treated as empty, a null size as 0, and long texts are compared in full. Rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie is empty and has no root.
    """
    token_count = coalesce(length("text") if tokens is None else tokens, lit(0)).cast(
        "long"
    )
    with text_workspace(turns.sparkSession) as stage_result:
        tiers = stage(
            _split_into_tiers(
                clean_turns(turns, tokens=token_count), conversations, tier_turns
            )
        )
        is_multi_tier = (col("tier") > 0) | (size("tokens") == tier_turns)
        paths = _build_paths(tiers.filter(~is_multi_tier))
        if not tiers.filter("tier > 0").isEmpty():
            paths = paths.unionByName(
                _build_weighted_paths(tiers.filter(is_multi_tier), shard_paths)
            )

        depth = (col("tier") * tier_turns + col("level")).alias("depth")
        nodes, endings = _build_forest(paths, shard_paths)
        # A node on a tier boundary takes its child count from the deeper tier and all other stats from the parent tier.
        is_boundary = (depth > 0) & col("level").isin(0, tier_turns)
        boundary_nodes = (
            nodes.filter(is_boundary)
            .groupBy("conv_id", depth)
            .agg(*[F.max(name).alias(name) for name in _STAT_COLUMNS])
        )
        return PrefixTrie(
            stage_result(
                nodes.filter(~is_boundary)
                .select("conv_id", depth, *_STAT_COLUMNS)
                .unionByName(boundary_nodes)
            ),
            stage_result(
                endings.filter(col("level") < tier_turns).select(
                    "conv_id", depth, "ends"
                )
            ),
        )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the ascending, comma-separated ids that end at each node."""
    key_cols = ["conv_id", "depth"]
    ids_csv = array_join(col("ends").cast("array<string>"), ",")
    digests = hash_concatenated_texts(
        trie.endings, key_cols, get("ends", 0), ids_csv, ","
    )
    sha256 = coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, key_cols, "left").select(
        *trie.nodes.columns, sha256
    )
