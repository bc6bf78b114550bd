"""Parse delimited files into records and fields in a single scan, regardless of input split boundaries.

Spark's CSV parser accepts blank lines and stray quotes, and reads each file in a single task in multiline mode.
These readers start from plain text lines, which can be read in parallel.

A line break ends a record unless an odd number of quotes precede it in the file. Each task counts the quotes in its
own split. Totals from the preceding splits then determine whether the split starts inside a quoted field and how many
records precede it. Only the lines of multiline records are shuffled, in order to reassemble them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.scratch import stage

ROW_INDEX = "row_index"


def malformed_record_error(reason: str, text: Column) -> Column:
    """Return an expression that fails the job, reporting the row's ``file`` and Spark's parsing error class."""
    return raise_error(
        concat(
            lit(f"[MALFORMED_RECORD_IN_PARSING] {reason} in "), "file", lit(": "), text
        )
    )


def _field_pattern(sep: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"|(?:(?!\Q{sep}\E)[^"])*+)'


def _is_well_quoted(text: Column, sep: str) -> Column:
    return text.rlike(rf"\A{_field_pattern(sep)}(?:\Q{sep}\E{_field_pattern(sep)})*+\z")


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def with_fields(records: DataFrame, sep: str) -> DataFrame:
    """Parse each record's ``text`` into a ``fields`` array. Blank or misquoted records fail the job when evaluated."""
    text = col("text")
    quoted_fields = regexp_extract_all(
        concat(text, lit(sep)), lit(rf"\G({_field_pattern(sep)})\Q{sep}\E")
    )
    # Splitting on a single character that needs no escaping bypasses the regex engine.
    plain_fields = split(text, sep if sep in (",", ";", "\t") else rf"\Q{sep}\E")
    fields = (
        when(
            text.rlike(r"\A[\x00-\x20]*\z"), malformed_record_error("Blank line", text)
        )
        .when(~text.contains('"'), plain_fields)
        .when(_is_well_quoted(text, sep), transform(quoted_fields, _unquote))
        .otherwise(malformed_record_error("Misquoted record", text))
    )
    # A generator is evaluated once per row, whereas a plain column would be recomputed for every use or pruned.
    return records.withColumn("fields", explode(array(fields)))


def _preceding_line_stats(split_id: Column, has_odd_quotes: Column) -> Column:
    """Return running statistics over the preceding lines in the same split.

    ``lines`` is the line count, ``odd`` is whether the cumulative quote count is odd, and ``even`` is the number of
    lines that ended with an even cumulative quote count.
    """

    @arrow_udf("lines long, odd boolean, even long")
    def compute_line_stats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split = None
        totals = np.zeros(3, np.int64)
        for split_ids, odd_flags in batches:
            split_ids = split_ids.to_numpy()
            odd_flags = odd_flags.to_numpy(zero_copy_only=False)
            stats = np.empty((3, len(split_ids)), np.int64)
            for indices in np.split(
                np.arange(len(split_ids)),
                np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
            ):
                if split_ids[indices[0]] != current_split:
                    current_split = split_ids[indices[0]]
                    totals = np.zeros(3, np.int64)
                deltas = np.stack(
                    [
                        np.ones_like(indices),
                        odd_flags[indices],
                        (totals[1] + np.cumsum(odd_flags[indices])) % 2 == 0,
                    ]
                )
                running_totals = totals[:, None] + np.cumsum(deltas, axis=1)
                stats[:, indices], totals = (
                    running_totals - deltas,
                    running_totals[:, -1],
                )
            yield pa.StructArray.from_arrays(
                [stats[0], stats[1] % 2 == 1, stats[2]], ["lines", "odd", "even"]
            )

    return compute_line_stats.asNondeterministic()(split_id, has_odd_quotes)


def _read_lines(spark: SparkSession, path: str, line_sep: str | None) -> DataFrame:
    """Read lines with their split and preceding-line statistics. Quotes are counted only if ``line_sep`` is set."""
    text = col("value")
    file = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    has_odd_quotes = quote_count % 2 == 1 if line_sep else lit(False)
    lines = spark.read.text(path, lineSep=line_sep)
    return lines.select(
        text,
        file,
        start,
        has_odd_quotes,
        _preceding_line_stats(xxhash64(file, start), has_odd_quotes),
    ).toDF("text", "file", "start", "odd", "before")


def read_line_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Lazily read single-line records into ``text`` and ``file`` columns."""
    lines = _read_lines(spark, path, None)
    return (lines.filter("start > 0 OR before.lines > 0") if header else lines).select(
        "text", "file"
    )


def _natural_sort_key(file: Column) -> Column:
    """Return a natural sort key for a path by zero-padding its digit sequences."""
    return regexp_replace(
        regexp_replace(file, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the first record index of each split (``offset``) and of its file (``file_offset``).

    ``resumes`` is true if the split starts inside a quoted field.
    """
    splits = lines.groupBy("file", "start").agg(
        count("*").alias("lines"),
        count_if("odd").alias("odd"),
        count_if(col("before.odd") == col("odd")).alias("even"),
    )
    file_window = Window.partitionBy("file")
    starts_in_quotes = (
        F.sum("odd").over(file_window.orderBy("start")) - col("odd")
    ) % 2 == 1
    unclosed_check = when(
        F.sum("odd").over(file_window) % 2 == 1,
        malformed_record_error("Unclosed quote", lit("the file ends in a field")),
    )
    record_count = when(col("resumes"), col("lines") - col("even")).otherwise(
        col("even")
    )
    global_window = Window.orderBy(_natural_sort_key(col("file")), "file", "start")
    return (
        splits.withColumn("resumes", unclosed_check.otherwise(starts_in_quotes))
        .withColumn("offset", F.sum(record_count).over(global_window) - record_count)
        .select(
            "file",
            "start",
            "resumes",
            "offset",
            F.min("offset").over(file_window).alias("file_offset"),
        )
    )


def read_indexed_records(
    spark: SparkSession, path: str, sep: str, header: bool, line_sep: str | None
) -> DataFrame:
    """Read records into ``text``, ``file`` and ``row_index`` columns. Set ``line_sep`` to allow multiline records.

    The index is zero-based and counts header rows. Files are in natural sort order, so ``part-9`` comes before
    ``part-10``. Lines are read eagerly and staged, because Spark may split the files differently on a later scan.
    """
    lines = stage(_read_lines(spark, path, line_sep))
    text = col("text")
    split_starts_in_quotes = col("resumes")
    even_count = col("before.even")
    row_index = col("offset") + when(
        split_starts_in_quotes, col("before.lines") - even_count
    ).otherwise(even_count)
    # The offsets have one row per split, so they are small enough to broadcast.
    indexed_df = lines.join(
        broadcast(_compute_split_offsets(lines)), ["file", "start"]
    ).withColumn(ROW_INDEX, row_index)
    if header:
        indexed_df = indexed_df.filter(col(ROW_INDEX) > col("file_offset"))

    starts_in_quotes = col("before.odd") != split_starts_in_quotes
    is_single_line = ~starts_in_quotes & ~col("odd")
    single_line_df = indexed_df.filter(is_single_line).select(text, "file", ROW_INDEX)
    if not line_sep:
        return single_line_df

    # Validate each line before aggregating, or a stray quote would pull all lines up to the next one into one record.
    balanced_text = concat_ws(
        "", when(starts_in_quotes, '"'), text, when(starts_in_quotes != col("odd"), '"')
    )
    validated_text = when(_is_well_quoted(balanced_text, sep), text).otherwise(
        malformed_record_error("Misquoted line", text)
    )
    sorted_lines = sort_array(
        collect_list(struct("start", "before.lines", validated_text.alias("text")))
    )["text"]
    multiline_df = (
        indexed_df.filter(~is_single_line)
        .groupBy("file", ROW_INDEX)
        .agg(array_join(sorted_lines, line_sep).alias("text"))
    )
    return single_line_df.unionByName(multiline_df)
