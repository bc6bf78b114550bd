"""Swap a catalog table to a new version of its data files.

New rows are written to a staging table located in a new version folder. If the staging and target tables differ
only in their data, the swap is a single ``SET LOCATION``. Partitions have their own locations and the schema is part
of the table definition, so partitioned tables and schema changes are swapped by renaming instead. In that case the
table name briefly does not resolve between the two renames.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tallyworks.sources.versions import PREFIX, Versions

log = logging.getLogger(__name__)

# Metadata that must match for one table to point at another table's files.
_LAYOUT_KEYS = (
    "columns",
    "provider",
    "partition_columns",
    "bucket_columns",
    "num_buckets",
    "sort_columns",
)


def _describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    return json.loads(
        spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", [table]).first()[0]
    )


def _default_versions_folder(spark: SparkSession, table: str) -> str:
    """Return the default folder for a table's versions."""
    if not spark.catalog.tableExists(table):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}-versions"
    location = _describe_table(spark, table)["location"].rstrip("/")
    parent, _, name = location.rpartition("/")
    return parent if name.startswith(PREFIX) else f"{location}-versions"


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql("ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", [table, new_name])


def _drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table])


def _swap_table(
    spark: SparkSession, table: str, staging_table: str, folder: str
) -> None:
    if not spark.catalog.tableExists(table):
        _rename_table(spark, staging_table, table)
        return
    old_metadata = _describe_table(spark, table)
    new_metadata = _describe_table(spark, staging_table)
    if not old_metadata.get("partition_columns") and all(
        old_metadata.get(key) == new_metadata.get(key) for key in _LAYOUT_KEYS
    ):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, folder])
        return

    backup_table = f"{table}_retired_{uuid.uuid4().hex[:8]}"
    _rename_table(spark, table, backup_table)
    try:
        _rename_table(spark, staging_table, table)
    except BaseException:
        _rename_table(spark, backup_table, table)
        raise
    if old_metadata["type"] == "EXTERNAL":
        _drop_external_table(spark, backup_table)
    else:
        log.warning(
            "The earlier rows of %s are kept as %s, since dropping that would delete its files",
            table,
            backup_table,
        )


@contextmanager
def successor_of(
    spark: SparkSession, table: str, path: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield a name and folder for creating a staging table, which replaces ``table`` when the block succeeds."""
    staging_table = f"{table}_next_{uuid.uuid4().hex[:8]}"
    try:
        with Versions(
            spark, path or _default_versions_folder(spark, table)
        ).new() as folder:
            yield staging_table, folder
        _swap_table(spark, table, staging_table, folder)
    finally:
        _drop_external_table(spark, staging_table)
    spark.catalog.refreshTable(table)


def copy_table_definition(
    spark: SparkSession, table: str, new_table: str, folder: str
) -> None:
    """Create an empty table in ``folder`` with the schema, format, layout, comment and properties of ``table``."""
    spark.sql(
        "CREATE TABLE IDENTIFIER(?) LIKE IDENTIFIER(?) LOCATION ?",
        [new_table, table, folder],
    )
    metadata = _describe_table(spark, table)
    comment = {"comment": metadata["comment"]} if "comment" in metadata else {}
    for key, value in (metadata.get("table_properties", {}) | comment).items():
        spark.sql(
            "ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES (? = ?)",
            [new_table, key, value],
        )
