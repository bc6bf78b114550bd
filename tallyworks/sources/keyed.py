"""Upserts into a Parquet table by key."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources import files, segments
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.tables import create_literal_table
from tallyworks.sources.versions import Versions


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``<folder>/rows`` that supports upserts from one writer at a time.

    ``combine(df, keys)`` reduces a DataFrame to one row per key. If it selects rows by a maximum, upserts are
    idempotent and order-independent.

    Each merge writes only the incoming rows, as a new *part*, and parts are combined at read time. They are compacted
    when there are at least ``fewest_parts`` and the later parts together reach the size of the first, which keeps the
    amortized cost per row constant. Reaching ``most_parts`` triggers compaction regardless of size.

    Parts are versioned partitions (see :mod:`segments`), so each merge and compaction publishes a version, and
    restoring an earlier version rolls back a bad upsert. An instance deletes the parts it wrote once no recent version
    references them.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame, Sequence[str]], DataFrame]
    fewest_parts: int = 8
    most_parts: int = 512

    @cached_property
    def versions(self) -> Versions:
        """The table's version store, with one version per merge or compaction."""
        return Versions(self.spark, f"{self.folder}/rows")

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first merge. Interrupted merges are never partially visible."""
        if not (parts := self._parts()):
            return create_literal_table(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*parts.values())
        return self.combine(df, self.keys) if len(parts) > 1 else df

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key, dropping rows with a null in any key column."""
        valid_df = updates_df.select(*StructType.fromDDL(self.schema).names).dropna(
            subset=list(self.keys)
        )
        self._publish(self.combine(valid_df, self.keys), len(self._parts()))
        if self._is_due():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single part so that reads can skip the combine step."""
        if len(parts := self._parts()) > 1:
            self._publish(self.read(), 0, withdrawn=parts)

    def _publish(
        self, df: DataFrame, part_number: int, withdrawn: Collection[str] = ()
    ) -> None:
        with segments.delivery(self.versions, ["part"], withdrawn) as version_path:
            write_folder(df, f"{version_path}/part={part_number}")

    def _parts(self) -> dict[str, str]:
        return segments.get_partition_folders(self.spark, self.versions.path, ["part"])

    def _is_due(self) -> bool:
        if len(parts := self._parts()) < self.fewest_parts:
            return False
        sizes = {name: files.size(self.spark, path) for name, path in parts.items()}
        return (
            sum(sizes.values()) >= 2 * sizes["part=0"] or len(parts) >= self.most_parts
        )
