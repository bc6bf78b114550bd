"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

For each node, the model predicts the log odds that its subtree contains main text. Decoding then selects the
highest-scoring set of nodes in which no kept node has a dropped ancestor. A high-scoring paragraph is thus dropped
with its enclosing comment section, while a low-scoring wrapper is kept if it contains the article. Extraction runs
in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyworks.llm.arrays import iter_column_blocks
from tallyworks.llm.boosting import BoostedTrees, fit_trees
from tallyworks.llm.dom import parse_pages
from tallyworks.llm.dom_features import NodeStats, build_node_features
from tallyworks.llm.frames import bounded_sample, unwrap_rows, sanitize_text, wrap_rows
from tallyworks.llm.page_layouts import generate_layout_examples

NUM_LAYOUT_EXAMPLES = 600

_HTML_BATCH_SIZE = 1 << 20


def decode(parent_indices: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the sum of logits, subject to keeping the parent of every kept node.

    Parents must precede their children, and a root is its own parent.
    """
    parents = parent_indices.tolist()
    gain = logits.tolist()
    for node in reversed(range(len(gain))):
        if gain[node] > 0 and parents[node] != node:
            gain[parents[node]] += gain[node]
    keep_mask = [value > 0 for value in gain]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return np.array(keep_mask)


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page: the selected text runs, joined by blank lines."""
    forest = parse_pages(pages)
    keep_mask = decode(
        forest.parent, model.logits(build_node_features(NodeStats(forest)))
    )
    runs = np.flatnonzero(keep_mask & (forest.chars > 0))
    runs_by_page = np.split(runs, np.searchsorted(runs, forest.roots[1:]))
    return [
        "\n\n".join(filter(None, (forest.text_of(run, keep_mask) for run in page_runs)))
        for page_runs in runs_by_page
    ]


def _annotated_examples(pages: Sequence[tuple[str, str]]) -> np.ndarray:
    """Build node features for annotated pages, with a last row labeling whether each node contains main text."""
    stats = NodeStats(forest := parse_pages(html for html, _ in pages))
    target_blocks = {
        root: set(text.split("\n\n")) - {""}
        for root, (_, text) in zip(forest.roots, pages)
    }
    is_main = stats.is_kind["text"] & [
        text in target_blocks[root] for root, text in zip(stats.root, forest.texts)
    ]
    for run in forest.pieces:
        is_main[run + 1 : forest.end[run]] = is_main[run]
        is_main[run] |= (
            forest.text_of(run, stats.is_kind["text"]) in target_blocks[stats.root[run]]
        )
    return np.vstack([build_node_features(stats), stats.below(is_main) > 0])


def _self_labelled_examples(html: str) -> np.ndarray:
    """Build features and a last row of labels for the nodes that the page's markup labels unambiguously.

    Only pages with exactly one ``article`` element produce examples.
    """
    stats = NodeStats(parse_pages([html]))
    is_article = stats.is_kind["article"] & stats.clear
    in_article = stats.above(is_article) > 0
    is_prose = (
        stats.clear
        & (stats.above(stats.anchor) == 0)
        & (stats.prose > stats.forest.link_chars)
    )
    contains_prose = stats.below(in_article & is_prose) > 0
    return np.vstack([build_node_features(stats), contains_prose])[
        :, (is_article.sum() == 1) & (contains_prose | ~in_article)
    ]


def _sampled_examples(
    pages: DataFrame, max_pages: int, max_nodes_per_page: int
) -> list[np.ndarray]:
    """Collect one flattened array of examples per sampled page. Executors parse the pages, so they can be any size."""

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            html, text = page["html"], page.get("text")
            nodes = (
                _self_labelled_examples(html)
                if text is None
                else _annotated_examples([(html, text)])
            ).T
            yield pa.record_batch(
                {
                    "nodes": [
                        np.random.default_rng(0)
                        .permutation(nodes)[:max_nodes_per_page]
                        .tobytes()
                    ]
                }
            )

    sample_df = bounded_sample(pages, max_pages, *pages.columns).mapInArrow(
        build_examples, "nodes binary"
    )
    return [np.frombuffer(nodes, np.float32) for (nodes,) in sample_df.collect()]


def fit_extractor(
    pages: DataFrame,
    html_col: str = "html",
    annotated: DataFrame | None = None,
    max_pages: int = 200,
    max_nodes_per_page: int = 500,
) -> BoostedTrees:
    """Train the extractor on the built-in layouts, ``pages`` with an ``article`` element, and ``annotated`` pages.

    ``annotated`` holds each page's ``html`` and expected ``text``. The labeled sample is limited to ``max_pages`` from
    each DataFrame and ``max_nodes_per_page`` random nodes from each page. Either DataFrame may be empty.
    """
    source_dfs = [
        pages.select(sanitize_text(html_col).alias("html")).filter(
            col("html").rlike("<(?i)article")
        )
    ]
    if annotated is not None:
        source_dfs.append(
            annotated.select(
                *[sanitize_text(name).alias(name) for name in ("html", "text")]
            )
        )
    built_in = _annotated_examples(list(generate_layout_examples(NUM_LAYOUT_EXAMPLES)))
    sampled = [
        nodes
        for df in source_dfs
        for nodes in _sampled_examples(df, max_pages, max_nodes_per_page)
    ]
    examples = np.ascontiguousarray(
        np.hstack(
            [built_in, *[nodes.reshape(-1, len(built_in)).T for nodes in sampled]]
        )
    )
    return fit_trees(examples[:-1], examples[-1])


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add each page's article as ``text``, excluding menus, sidebars, notices, ads, forms, scripts and comments.

    Blocks are joined by blank lines in document order, with their whitespace collapsed to single spaces. Each row is
    processed independently and in full, so IDs, duplicates and other columns do not affect the result. An existing
    ``text`` column is overwritten. A null or empty page, or one without an article, yields an empty string. A node
    with exactly even odds is dropped. Empty input returns an empty DataFrame.
    """

    def extract(column: pa.Array) -> pa.Array:
        blocks = iter_column_blocks(column, _HTML_BATCH_SIZE)
        return pa.concat_arrays(
            [pa.array(predict_main_texts(block.to_pylist(), model)) for block in blocks]
        )

    return unwrap_rows(
        wrap_rows(pages, html=sanitize_text(html_col)),
        text=arrow_udf(extract, "string")("html"),
    )
