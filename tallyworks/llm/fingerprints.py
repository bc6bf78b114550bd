"""Document fingerprinting with FracMinHash sketches (Irber et al., 2022).

A sketch is the set of distinct shingle hashes below a fixed fraction of the hash range. All texts therefore sample
the same shingles, and sketch size grows with text length. Unlike a fixed-size sketch, it can estimate containment
between texts of very different sizes, and the union of sketches is exactly the sketch of the combined texts.

A short text may have no hash below the threshold. Its minimum hash is then used as a fallback, so that short texts do
not all share one fingerprint. The fallback hash is excluded from containment estimates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    substring_index,
    transform,
    try_divide,
    when,
)

from tallyworks.llm import arrays
from tallyworks.llm.frames import text_workspace, unwrap_rows, sanitize_text, wrap_rows
from tallyworks.llm.words import fold, shingle_hashes, split_words
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.scratch import stage


@dataclass(frozen=True)
class SketchConfig:
    """Shingle sampling settings. Sketches are sorted arrays of longs, comparable only if built with the same config."""

    fraction: float = 1 / 8
    """An estimate from ``n`` shingles has a standard error of at most ``0.5 * sqrt((1 / fraction - 1) / n)``."""
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"{self} needs a fraction above 0 and up to 1, and shingles of a word or more"
            )

    @property
    def highest(self) -> int:
        """The maximum sampled hash value. Hashes are 63-bit so that Spark and NumPy sort them identically."""
        return int(self.fraction * 2**63) - 1

    def sketch(self, text: Column | str) -> Column:
        """Sketch the full text, ignoring case and punctuation. The sketch is empty if the text is null or has no words."""

        @arrow_udf("array<long>")
        def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        self._sketch_block(block)
                        for block in arrays.iter_column_blocks(texts)
                    ]
                )

        return sketch_udf(sanitize_text(text))

    def _sketch_block(self, texts: pa.Array) -> pa.Array:
        words = split_words(fold(texts))
        hashes, offsets = shingle_hashes(
            words.term_hashes()[words.codes], words.offsets, self.shingle_words
        )
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        doc_idx = arrays.offsets_to_run_ids(offsets)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, doc_idx, hashes)
        retained = np.flatnonzero(
            hashes <= np.maximum(min_hashes, self.highest)[doc_idx]
        )
        retained = retained[np.lexsort((hashes[retained], doc_idx[retained]))]
        retained = retained[
            arrays.run_offsets(doc_idx[retained], hashes[retained])[:-1]
        ]
        return arrays.lists(
            hashes[retained],
            np.searchsorted(doc_idx[retained], np.arange(len(texts) + 1)),
        )

    def sampled(self, sketch: Column | str) -> Column:
        """Remove the fallback hash, if any, from a sketch."""
        return F.filter(sketch, lambda value: value <= self.highest)

    def merge(self, *sketches: Column | str) -> Column:
        """Merge sketches into one, downsampling any that were built with a larger fraction."""
        hashes = array_distinct(concat(*sketches))
        is_sampled = array_min(hashes) <= self.highest
        return when(is_sampled, sort_array(self.sampled(hashes))).otherwise(
            F.slice(sort_array(hashes), 1, 1)
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` shingles found in ``reference``; null if ``query`` has no sampled hashes."""
        return try_divide(
            size(array_intersect(self.sampled(query), reference)),
            size(self.sampled(query)),
        )

    def encode(self, sketch: Column | str) -> Column:
        """Serialize a sketch to a *fingerprint* string: a config prefix followed by the hex-encoded hashes."""
        return concat(lit(self._label), array_join(transform(sketch, F.hex), ","))

    def decode(self, fingerprint: Column) -> Column:
        """Parse a fingerprint into a sketch. A config mismatch fails the job, since estimates would be wrong."""
        hex_hashes = regexp_extract_all(
            substring_index(fingerprint, ":", -1), lit("[0-9A-F]+"), 0
        )
        hashes = transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))
        mismatch_error = raise_error(f"A fingerprint does not begin with {self._label}")
        return when(~fingerprint.startswith(self._label), mismatch_error).otherwise(
            hashes
        )

    @property
    def _label(self) -> str:
        return f"w{self.shingle_words}f{self.fraction:g}:"


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches. Identical sketches score 1."""
    union_size = size(array_union(left, right))
    return coalesce(try_divide(size(left) + size(right), union_size) - 1, lit(1.0))


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Add ``sketch`` and ``fingerprint`` columns without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints. Null is treated as empty, a text shorter
    than the shingle size forms one shingle, and long texts are not truncated. Empty input produces an empty result.
    Existing ``sketch`` and ``fingerprint`` columns are replaced, and all other columns pass through.
    """
    sketches_df = wrap_rows(docs, sketch=config.sketch(text_col))
    return unwrap_rows(
        sketches_df, sketch=col("sketch"), fingerprint=config.encode("sketch")
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Fingerprint several text columns, such as page revisions, and compare ``text_col`` with each of ``other_cols``.

    Adds ``fingerprint`` and, for each other column ``X``, ``X_fingerprint``, ``near_X`` (Jaccard similarity) and
    ``within_X`` (containment of ``text_col`` in ``X``). Edge cases are handled as in :func:`fingerprint_documents`.
    """
    sketches = {
        f"sketch_{i}": config.sketch(name)
        for i, name in enumerate([text_col, *other_cols])
    }
    (base_sketch, *other_sketches), output_cols = sketches, {
        "fingerprint": config.encode("sketch_0")
    }
    for name, sketch in zip(other_cols, other_sketches):
        output_cols[f"{name}_fingerprint"] = config.encode(sketch)
        output_cols[f"near_{name}"] = estimate_jaccard(base_sketch, sketch)
        output_cols[f"within_{name}"] = config.containment(base_sketch, sketch)
    return unwrap_rows(wrap_rows(df, **sketches), **output_cols)


def merge_sketches(
    sketches_df: DataFrame,
    keys: Sequence[str] = (),
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Merge the ``sketch`` column by ``keys``, or across the whole DataFrame if no keys are given.

    The result has one row per key and ``hash``, so even large sources are distributed across tasks. Combine two
    results with ``union``.
    """
    return sketches_df.select(
        *keys, explode(config.sampled("sketch")).alias("hash")
    ).distinct()


def estimate_containment(
    sketches_df: DataFrame,
    corpus_sketch: DataFrame,
    id_col: str = "doc_id",
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Estimate each document's containment in a corpus, given a ``corpus_sketch`` from :func:`merge_sketches`.

    Returns each row's ``doc_id``, ``sampled`` (number of sampled hashes), ``found`` (how many are in the corpus) and
    ``containment`` (``found / sampled``, or null if nothing was sampled). Ids may be null or duplicated.
    """
    with text_workspace(sketches_df.sparkSession) as persist_result:
        sampled_df = sketches_df.select(
            monotonically_increasing_id(), id_col, config.sampled("sketch")
        )
        doc_hashes = stage(sampled_df.toDF("row", "doc_id", "hash")).withColumn(
            "hash", explode_outer("hash")
        )
        corpus_hashes = (
            corpus_sketch.select("hash").distinct().withColumn("known", lit(True))
        )
        joined_df = salted_join(
            doc_hashes,
            corpus_hashes,
            ["hash"],
            "left",
            detect_skewed_values(doc_hashes, ["hash"]),
            salt_by=["row"],
        )
        counts = joined_df.groupBy("row", "doc_id").agg(
            count("hash").alias("sampled"), count("known").alias("found")
        )
        return persist_result(
            counts.drop("row").withColumn("containment", try_divide("found", "sampled"))
        )
