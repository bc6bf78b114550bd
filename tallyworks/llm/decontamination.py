"""Benchmark decontamination: detect training documents that contain benchmark text using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.llm.frames import (
    sparse_left_join,
    merge_spans,
    text_workspace,
    unwrap_rows,
    wrap_rows,
)
from tallyworks.llm.phrase_index import (
    build_index,
    get_indexed_documents,
    compute_phrase_coverage,
)
from tallyworks.llm.words import split_words_expr
from tallyworks.scratch import stage

_DOCUMENT_KEYS = ["segment", "ordinal"]


def build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Split each benchmark item into n-grams of ``width`` words. A shorter item yields a single n-gram."""
    items = benchmark.select(
        col("item_id").alias("label"), split_words_expr("text").alias("words")
    )
    start_positions = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    return items.withColumn("first", explode(start_positions)).select(
        "label", F.slice("words", "first", width).alias("terms")
    )


def find_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 0,
    one_word_in: int = 20,
) -> DataFrame:
    """Run :func:`find_contamination` against a prebuilt index, so the index can be reused across benchmarks."""
    matched_spans, matched_labels = compute_phrase_coverage(
        index, build_benchmark_ngrams(benchmark, width), slop
    )
    doc_spans = (
        merge_spans(matched_spans, _DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sum(col("stop") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
        )
    )
    doc_items = matched_labels.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("label")).alias("item_ids")
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        get_indexed_documents(index)
        .join(doc_spans.join(doc_items, _DOCUMENT_KEYS), _DOCUMENT_KEYS, "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (n_hit * one_word_in >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **rule: int
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``rule`` accepts ``width`` (n-gram size, default 13),
    ``slop`` (extra words allowed within a match, default 0) and ``one_word_in`` (a document is flagged when at least
    one in this many words is matched, default 20). Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the
    matched ``spans`` as word offsets, the sorted ``item_ids`` as strings, and the ``contaminated`` flag.

    Null and empty texts have no words and are never flagged. Long texts are not truncated. Each row is evaluated
    independently, including duplicates and rows with a null id. Duplicate items count once; an item with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark matches nothing, empty ``docs`` produce an
    empty result, and other columns are ignored.
    """
    with text_workspace(docs.sparkSession) as persist_result:
        return persist_result(
            find_contamination_in_index(
                stage(build_index(docs, id_col, text_col)), benchmark, **rule
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **rule: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated_df = find_contamination(
        docs, benchmark, id_col, text_col, **rule
    ).filter("contaminated")
    # A struct join key is null-safe, so rows with a null id still match.
    join_key = struct(
        col(id_col).cast("long").alias("doc_id"), xxhash64(text_col).alias("text_hash")
    )
    contaminated_keys = contaminated_df.select(
        struct("doc_id", "text_hash").alias("key"), "contaminated"
    ).distinct()
    return unwrap_rows(
        sparse_left_join(
            wrap_rows(docs, key=join_key), stage(contaminated_keys), ["key"]
        ).filter("contaminated IS NULL")
    )
