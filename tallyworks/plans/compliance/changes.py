"""Status snapshots and change data capture between compliance runs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyworks.plans.compliance.matrix import ENROLMENT
from tallyworks.sources import files
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.tables import create_literal_table

_KEY = (*ENROLMENT, "kind")
_KEY_SCHEMA = "client_people_id string, program string, program_start date, program_end date, kind string"
_STATUSES_SCHEMA = f"{_KEY_SCHEMA}, status string, plan_date date, expiry date"
_CHANGES_SCHEMA = (
    f"{_KEY_SCHEMA}, old_status string, new_status string, change string, run_date date"
)


def status_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots with one status per enrolment and kind."""

    def select_keyed_status(snapshot: DataFrame, alias: str) -> DataFrame:
        # A struct join key makes the join null-safe, because null fields compare as equal.
        return snapshot.select(struct(*_KEY).alias("key"), col("status").alias(alias))

    old = col("old_status")
    new = col("new_status")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    joined = select_keyed_status(previous, "old_status").join(
        select_keyed_status(current, "new_status"), "key", "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "key.*", old, new, change_type.alias("change")
    )


@dataclass(frozen=True)
class StatusStore:
    """Store each run's status snapshot in ``<folder>/statuses`` and its change log in ``<folder>/changes``.

    Each run attempt writes to its own directories and is committed by a marker created once both writes are
    complete. Commit markers are never removed, so the table and the change log stay consistent even if a
    merge is interrupted.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return the statuses of the latest merged run, or an empty DataFrame if there is none."""
        return self._statuses(self._runs())

    def changes(self) -> DataFrame:
        """Return each change from all merged runs exactly once, with its ``run_date``."""
        paths = [self._path("changes", *run) for run in self._runs().items()]
        if not paths:
            return create_literal_table(self.spark, [], _CHANGES_SCHEMA)
        reader = self.spark.read.schema(_CHANGES_SCHEMA).option(
            "basePath", f"{self.folder}/changes"
        )
        return reader.parquet(*paths).drop("attempt")

    def merge(self, snapshot: DataFrame, run_date: date) -> DataFrame:
        """Replace the table with ``snapshot``; store and return the changes since the previous run date.

        Merging the latest run again is idempotent: the table and its change log stay the same.
        """
        runs = self._runs()
        if any(day > run_date for day in runs):
            raise ValueError(f"A run after {run_date} has been merged already")
        attempt = max([runs.pop(run_date, 0), *self._attempts(run_date)]) + 1
        statuses = snapshot.select(*_KEY, "status", "plan_date", "expiry")
        written = write_folder(statuses, self._path("statuses", run_date, attempt))
        changes = write_folder(
            status_changes(self._statuses(runs), written),
            self._path("changes", run_date, attempt),
        )
        files.set_marker(
            self.spark, f"{self.folder}/merged/{run_date.isoformat()}_{attempt}"
        )
        return changes

    def _runs(self) -> dict[date, int]:
        """Map each merged run date to its latest committed attempt, oldest date first."""
        markers = (
            name.split("_")
            for name in files.entries(self.spark, f"{self.folder}/merged")
            if name[0].isdigit()
        )
        return dict(
            sorted((date.fromisoformat(day), int(attempt)) for day, attempt in markers)
        )

    def _attempts(self, run_date: date) -> list[int]:
        """List a run's attempt numbers that have an output directory, whether committed or interrupted."""
        run_dirs = [
            f"{self.folder}/{dataset}/run_date={run_date.isoformat()}"
            for dataset in ("statuses", "changes")
        ]
        names = [
            name for run_dir in run_dirs for name in files.entries(self.spark, run_dir)
        ]
        return [
            int(name.removeprefix("attempt="))
            for name in names
            if name.startswith("attempt=")
        ]

    def _statuses(self, runs: dict[date, int]) -> DataFrame:
        if not runs:
            return create_literal_table(self.spark, [], _STATUSES_SCHEMA)
        return self.spark.read.schema(_STATUSES_SCHEMA).parquet(
            self._path("statuses", *max(runs.items()))
        )

    def _path(self, dataset: str, run_date: date, attempt: int) -> str:
        return (
            f"{self.folder}/{dataset}/run_date={run_date.isoformat()}/attempt={attempt}"
        )
