"""Edge-case variants of the sample tables. The data quality issues are synthetic and injected for testing."""

from pathlib import Path

from tallyworks.sources.tables import SCHEMAS
from tests.support import connect_duckdb

# Tables whose first column is a unique key, mapped to their other non-nullable columns.
KEYED = {
    "companies": (),
    "people": (),
    "invoices": (),
    "event_log": (),
    "census": (),
    "documents": (),
    "contacts": ("sheet_id", "area_no", "cells"),
}

_EDGE_CASE_TEXTS = "['', ' ', '\"', ',', ';', 'a\\b', 'ẚß', '😀', '￿', 'x' || chr(10) || 'y', '#', 'null']"


def _dirty_column_sql(column: str, data_type: str, nullable: bool, table: str) -> str:
    """Build a SQL expression that sets about a third of the rows to the column's mode and injects nulls and edge cases."""
    bucket = f"hash(serial, '{column}') % 60"
    cases = [
        f"WHEN {bucket} < 20 THEN (SELECT mode({column} ORDER BY {column}) FROM {table})"
    ]
    if nullable:
        cases.append(f"WHEN {bucket} < 24 THEN NULL")
    if data_type == "VARCHAR":
        cases.append(
            f"WHEN {bucket} = 24 THEN {_EDGE_CASE_TEXTS}[CAST(1 + hash(serial) % 12 AS INTEGER)]"
        )
        cases.append(f"WHEN {bucket} = 25 THEN upper({column}) || ' '")
    elif data_type in ("BIGINT", "INTEGER") or data_type.startswith("DECIMAL"):
        cases.append(f"WHEN {bucket} = 24 THEN -{column} WHEN {bucket} = 25 THEN 0")
    elif data_type in ("DATE", "TIMESTAMP"):
        cases.append(f"WHEN {bucket} = 24 THEN TIMESTAMP '2020-02-29 23:59:59.999999'")
        cases.append(
            f"WHEN {bucket} = 25 THEN TIMESTAMP '2021-06-15' WHEN {bucket} = 26 THEN TIMESTAMP '2020-06-15'"
        )
        cases.append(f"WHEN {bucket} = 27 THEN TIMESTAMP '2021-03-14 02:30:00'")
    return f"CAST(CASE {' '.join(cases)} ELSE {column} END AS {data_type}) AS {column}"


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, injecting skew, nulls, edge-case strings, boundary dates and, where allowed, duplicate rows."""
    conn = connect_duckdb(source_dir)
    for table in SCHEMAS:
        columns = [
            (name, data_type)
            for name, data_type, *_ in conn.sql(f"DESCRIBE {table}").fetchall()
        ]
        key_columns = [columns.pop(0)[0]] if table in KEYED else []
        dirty_exprs = [
            _dirty_column_sql(name, data_type, name not in KEYED.get(table, ()), table)
            for name, data_type in columns
        ]
        num_copies_expr = (
            "1" if table in KEYED else "if(serial = 7, 40, if(serial % 9 = 0, 2, 1))"
        )
        numbered_sql = f"SELECT *, row_number() OVER () AS serial FROM {table}"
        duplicated_sql = (
            f"SELECT *, unnest(range({num_copies_expr})) FROM ({numbered_sql})"
        )
        conn.execute(
            f"COPY (SELECT {', '.join(key_columns + dirty_exprs)} FROM ({duplicated_sql})) TO '{target_dir / table}.parquet'"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables without any rows."""
    conn = connect_duckdb(source_dir)
    for table in SCHEMAS:
        conn.execute(
            f"COPY (SELECT * FROM {table} WHERE false) TO '{target_dir / table}.parquet'"
        )
