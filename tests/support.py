"""Shared test helpers for building small DataFrames and comparing results with reference SQL."""

import inspect
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import takewhile
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyworks.scratch import get_checkpoint_folder
from tallyworks.session import session_settings
from tallyworks.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""

    @classmethod
    def now(cls, *_args, **_kwargs):
        """Raise immediately. Patch this over the step at which the job should crash."""
        raise cls("stopped for the test")


def table(
    spark: SparkSession, schema: str, records: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from tuples. Dates, timestamps and decimals may be passed as strings."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, map(_typed, record, struct), strict=True))
        for record in records
    ]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _typed(value: object, field: StructField) -> object:
    type_name = field.dataType.typeName()
    if type_name == "decimal" and value is not None:
        return Decimal(str(value))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        type_name
    )
    return parse(value) if parse and isinstance(value, str) else value


def source_table(
    spark: SparkSession, name: str, columns: str, records: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a source table from tuples for the space-separated ``columns``, leaving other columns null."""
    schema_cols = StructType.fromDDL(SCHEMAS[name]).names
    input_cols = columns.split()
    assert set(input_cols) <= set(schema_cols)
    record_dicts = [dict(zip(input_cols, record, strict=True)) for record in records]
    return table(
        spark,
        SCHEMAS[name],
        [[record.get(column) for column in schema_cols] for record in record_dicts],
    )


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in result order."""
    return [value for (value,) in rows(df, name)]


def data_files(folder: str | Path) -> set[Path]:
    """Return the data files under ``folder``. Every write generates new file names."""
    return set(Path(folder).rglob("part-*"))


def scratch_files(spark: SparkSession) -> set[Path]:
    """Return the data files in the session's checkpoint folder."""
    return data_files(get_checkpoint_folder(spark).removeprefix("file:"))


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().rsplit("== Initial Plan ==", 1)[0]


def capture_plans(
    spark: SparkSession, action: Callable[[], object], mode: str = "simple"
) -> list[str]:
    """Return the plans of all queries run by ``action``, including intermediate sampling and staging queries."""

    def get_plans_by_id() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(runs.apply, range(runs.size()))
        }

    plans_before = get_plans_by_id()
    with session_settings(
        spark,
        {"spark.sql.ui.explainMode": mode, "spark.sql.maxMetadataStringLength": "2000"},
    ):
        action()
    plans = [
        plan
        for execution_id, plan in get_plans_by_id().items()
        if execution_id not in plans_before
    ]
    return (
        [plan.rsplit("== Initial Plan ==", 1)[0] for plan in plans]
        if mode == "simple"
        else plans
    )


class RowCounts(NamedTuple):
    read: int
    shuffled: int
    written: int


def measure_row_counts(spark: SparkSession, action: Callable[[], object]) -> RowCounts:
    """Run ``action`` and return its total input, shuffle write and output row counts across all tasks."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_latest_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = context.statusStore().stageList(
            None, False, False, no_quantiles, jvm.java.util.ArrayList()
        )
        return map(stages.apply, range(stages.size()))

    spark.range(1).collect()
    baseline_stage_id = next(iter_latest_stages()).stageId()
    action()
    stages = takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_latest_stages()
    )
    counts = [
        (stage.inputRecords(), stage.shuffleWriteRecords(), stage.outputRecords())
        for stage in stages
    ]
    return RowCounts(*map(sum, zip(*counts)))


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output, with exponential backoff."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    done = threading.Event()

    def drop_shuffle_output():
        interval = every_seconds
        while not done.wait(interval):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            interval *= 1.15

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as plain tuples in result order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return :func:`rows` as a multiset for order-independent comparison."""
    return Counter(rows(df, *columns))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return (
        non_float_key,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str | Path):
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def sql_file(query: Callable) -> Path:
    """Return the path to the reference SQL for ``query``. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run against the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower().replace(" ", ""))
        for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} != {expected.columns} {types}"
    assert_same_rows(rows(result), expected.fetchall())
