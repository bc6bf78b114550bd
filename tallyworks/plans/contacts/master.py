"""A persisted master record per account, upserted from batches of worksheet rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tallyworks.functions.text import last_match
from tallyworks.operators.records import latest_per_key
from tallyworks.plans.contacts.worksheets import MARKERS
from tallyworks.sources.keyed import KeyedTable
from tallyworks.sources.tables import SCHEMAS

# Store each value with its source row id, so that a late-arriving older row cannot overwrite it.
_SCHEMA = ", ".join(
    [
        "account_id bigint",
        *(f"{name} struct<row_id: bigint, value: string>" for name in MARKERS),
        "last_row_id bigint",
    ]
)


def _aggregate_latest_values(sightings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sightings.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in (*MARKERS, "last_row_id")]
    )


@dataclass(frozen=True)
class ContactMaster:
    """The latest known email address, phone and postal address of every account, stored in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def _accounts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/accounts",
            _SCHEMA,
            ["account_id"],
            _aggregate_latest_values,
        )

    @property
    def _unassigned(self) -> KeyedTable:
        deduplicate = partial(latest_per_key, order_by=[])
        return KeyedTable(
            self.spark,
            f"{self.folder}/unassigned",
            SCHEMAS["contacts"],
            ["row_id"],
            deduplicate,
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of worksheet rows. Merges are idempotent, and batches may arrive in any order."""
        has_account = col("account_id").isNotNull()
        matches = {
            name: last_match("cells", marker) for name, marker in MARKERS.items()
        }
        structs = {
            name: when(isnotnull(name), struct("row_id", col(name).alias("value")))
            for name in MARKERS
        }
        updates = batch.filter(has_account).withColumns(matches).withColumns(structs)
        self._accounts.merge(updates.withColumnRenamed("row_id", "last_row_id"))
        self._unassigned.merge(batch.filter(~has_account))

    def read(self) -> DataFrame:
        """Return one row per account, with empty strings for fields that were never populated."""
        values = [coalesce(col(name)["value"], lit("")).alias(name) for name in MARKERS]
        return self._accounts.read().select("account_id", *values, "last_row_id")

    def unassigned(self) -> DataFrame:
        """Return the ingested rows that have no account id."""
        return self._unassigned.read()
