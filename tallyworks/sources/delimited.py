"""Readers and writers for delimited text files.

Fields are quoted as in RFC 4180, an empty field is null, and spaces are never stripped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    posexplode,
    size,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from tallyworks.operators.ordering import rank_rows
from tallyworks.sources.files import require_empty
from tallyworks.sources.records import (
    ROW_INDEX,
    read_line_records,
    read_indexed_records,
    malformed_record_error,
    with_fields,
)

RECORD_END = "\n"

# The description that marks an attribute as numeric in a data dictionary.
NUMERIC_DESCRIPTION = "continuous"

_DIALECT = {
    "escape": '"',
    "lineSep": RECORD_END,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Validation patterns for each type. A cast alone would accept "2021" as a timestamp and "yes" as true.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
_TYPE_PATTERNS = {
    **dict.fromkeys(["byte", "short", "integer", "long"], "[+-]?[0-9]+"),
    **dict.fromkeys(["float", "double"], f"{_NUMBER}|NaN|-?Infinity"),
    "decimal": _NUMBER,
    "boolean": "(?i)true|false|t|f",
    "date": _DATE,
    "timestamp_ntz": _TIME,
    "timestamp": _TIME + "(Z|[+-][0-9]{2}:[0-9]{2})?",
}

# Most tools cannot split files with multiline fields, so keep output files small.
_ROWS_PER_FILE = 2_000_000


def _cast_fields(
    records: DataFrame,
    schema: StructType | str,
    sep: str,
    overflow_column: str | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Cast record fields to ``schema``, validating them in a filter so that column pruning cannot skip any check."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields, num_columns = col("fields"), len(schema)
    has_wrong_field_count = (
        size(fields) < num_columns if overflow_column else size(fields) != num_columns
    )
    errors = [
        when(
            has_wrong_field_count,
            malformed_record_error("Wrong number of fields", col("text")),
        )
    ]
    values = []
    for position, field in enumerate(schema):
        # Codegen inlines every use of ``raw_value`` into one method, which the JVM will not JIT-compile above 8,000
        # bytes. Keep it a plain field lookup, and test for empty once in the validation and once in the output.
        raw_value = get(fields, position)
        value = raw_value.try_cast(field.dataType)
        pattern = _TYPE_PATTERNS.get(field.dataType.typeName(), "(?s).*")
        if field.dataType != StringType():
            is_valid = raw_value.rlike(rf"\A(?:{pattern})\z") & value.isNotNull()
            errors.append(
                when(
                    (raw_value != "") & ~is_valid,
                    malformed_record_error(f"Unreadable {field.name}", raw_value),
                )
            )
        values.append(when(raw_value != "", value).alias(field.name))
    if overflow_column:
        extra_fields = F.slice(fields, num_columns + 1, size(fields))
        values.append(
            transform(extra_fields, lambda x: when(x != "", x)).alias(overflow_column)
        )
    return (
        with_fields(records, sep)
        .filter(coalesce(*errors).isNull())
        .select(*kept, *values)
    )


def _read_records(
    spark: SparkSession, path: str, sep: str, header: bool, record_end: str | None
) -> DataFrame:
    return (
        read_indexed_records(spark, path, sep, header, record_end)
        if record_end
        else read_line_records(spark, path, header)
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    header: bool = True,
    record_end: str | None = None,
) -> DataFrame:
    """Read typed rows in one scan, mapping fields to the schema by position and skipping each file's header.

    Regardless of which columns are selected, the job fails on blank records, malformed quoting, incorrect field
    counts and values that do not strictly match their type.

    If quoted fields can contain line breaks, pass the record terminator as ``record_end``. Large files are still
    read in parallel, but the read is eager and the result is staged.
    """
    return _cast_fields(
        _read_records(spark, path, sep, header, record_end), schema, sep
    )


def load_ragged_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    overflow_column: str,
    sep: str = ",",
    header: bool = False,
    record_end: str | None = None,
) -> DataFrame:
    """Read like :func:`load_csv`, collecting fields beyond the schema into the string array ``overflow_column``."""
    return _cast_fields(
        _read_records(spark, path, sep, header, record_end),
        schema,
        sep,
        overflow_column,
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write delimited files to a new or empty folder. They round-trip through :func:`load_csv` to the microsecond."""
    require_empty(df.sparkSession, path)
    df.write.mode("append").options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, sep=sep, header=header
    )


def export_csv(
    df: DataFrame,
    path: str,
    index_by: str | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Write CSV files with headers to a new or empty folder and return a DataFrame that reads them lazily.

    The ``index_by`` column is replaced by a leading, zero-based ``row_index`` that follows its sort order. That
    column is scanned first, from the staged ``outline`` if provided. Full rows are shuffled and written only once.
    """
    if index_by:
        ranked = rank_rows(df, [index_by], name=ROW_INDEX, outline=outline)
        df = ranked.select(
            (col(ROW_INDEX) - 1).alias(ROW_INDEX), *df.drop(index_by).columns
        )
    write_csv(df, path)
    # These files are small and well formed, so they need no splitting or validation.
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_DIALECT)
        .csv(path, header=True, multiLine=True)
    )


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of ``name: description`` lines as ``position``, ``column`` and ``description``."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(
        posexplode(split("value", r"\r\n?|\n")).alias("position", "line")
    )
    parts = split("line", ":", 2)
    return lines.filter(trim("line") != "").select(
        "position",
        trim(get(parts, 0)).alias("column"),
        trim(get(parts, 1)).alias("description"),
    )


def schema_from_dictionary(
    dictionary: DataFrame, numeric_type: DataType = DoubleType()
) -> StructType:
    """Build a schema from a data dictionary: continuous attributes are numeric and all others are strings."""
    fields = []
    for entry in sorted(dictionary.collect(), key=lambda row: row.position):
        is_numeric = (entry.description or "").rstrip(
            "."
        ).lower() == NUMERIC_DESCRIPTION
        fields.append(
            StructField(entry.column, numeric_type if is_numeric else StringType())
        )
    return StructType(fields)


def load_with_dictionary(
    spark: SparkSession,
    path: str,
    dictionary: DataFrame,
    numeric_type: DataType = DoubleType(),
    record_end: str | None = None,
) -> DataFrame:
    """Load headerless files using the column names and types from a :func:`read_data_dictionary` table.

    A leading ``row_index`` holds each row's zero-based position. Files are read in natural sort order by name, so
    ``part-9`` comes before ``part-10``. The index is derived from the record counts of the file splits, so it needs
    no sort or shuffle and does not depend on split boundaries.
    """
    records = read_indexed_records(spark, path, ",", False, record_end)
    return _cast_fields(
        records, schema_from_dictionary(dictionary, numeric_type), ",", kept=[ROW_INDEX]
    )
