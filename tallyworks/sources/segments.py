"""Atomic partition overwrites: replace some partitions of a table, such as posting months, and keep the rest.

A version contains only the partitions written by its run, plus a manifest that maps every partition of the table to
the version that stores it. Write cost is therefore proportional to the new data, all partitions change in one atomic
commit, and no files are overwritten. The manifest has one entry per partition, regardless of row and file counts.

    ledger/version-5d0c…/month=1/
    ledger/version-5d0c…/month=2/
    ledger/version-91ab…/month=2/
    ledger/version-91ab…/_segments.json
        {"month=1": "version-5d0c…/month=1", "month=2": "version-91ab…/month=2"}
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyworks.sources import files
from tallyworks.sources.versions import MANIFEST, PREFIX, Versions


def _list_partitions(
    spark: SparkSession, folder: str, by: Sequence[str]
) -> dict[str, str]:
    """Map the partitions physically stored in ``folder`` to their paths. Raises if the layout does not match ``by``."""
    names = [
        name
        for name in files.entries(spark, folder)
        if not name.startswith(("_", ".", PREFIX))
    ]
    if not all(name.lower().startswith(f"{by[0].lower()}=") for name in names):
        raise ValueError(f"{folder} is not segmented by {', '.join(by)}")
    if len(by) == 1:
        return {name: f"{folder}/{name}" for name in names}
    subpartitions = {
        name: _list_partitions(spark, f"{folder}/{name}", by[1:]) for name in names
    }
    return {
        f"{name}/{child}": location
        for name in names
        for child, location in subpartitions[name].items()
    }


def get_partition_folders(
    spark: SparkSession, path: str, by: Sequence[str]
) -> dict[str, str]:
    """The folder of each current segment at ``path``, by names such as ``entry_year=2021/month_order=1``.

    A table that was published whole, or that Spark wrote with ``partitionBy``, has its segments where they are.
    """
    versions = Versions(spark, path)
    folder = (versions.history() or [path])[-1]
    manifest = versions.manifest(folder)
    partitions = _list_partitions(spark, folder, by) if manifest is None else manifest
    if partitions:
        name, location = min(partitions.items())
        levels = [
            *name.split("/"),
            *[entry for entry in files.entries(spark, location) if "=" in entry],
        ]
        if [level.partition("=")[0].lower() for level in levels] != [
            column.lower() for column in by
        ]:
            raise ValueError(f"{path} is not segmented by {', '.join(by)}")
    return partitions


@contextmanager
def delivery(
    versions: Versions, by: Sequence[str], withdrawn: Collection[str] = ()
) -> Iterator[str]:
    """Yield a directory for new partitions, which replace those of the same name if the ``with`` block succeeds.

    Partitions listed in ``withdrawn`` are dropped in the same commit unless they are rewritten.
    """
    if not by:
        raise ValueError("Segments need at least one column")
    spark, path = versions.spark, versions.path
    retained = {
        name: location
        for name, location in get_partition_folders(spark, path, by).items()
        if name not in withdrawn
    }
    with versions.new() as version_path:
        yield version_path
        partitions = retained | _list_partitions(spark, version_path, by)
        manifest = {
            name: location.removeprefix(f"{path}/")
            for name, location in partitions.items()
        }
        files.write_text(
            spark,
            f"{version_path}/{MANIFEST}",
            json.dumps(manifest, indent=0, sort_keys=True),
        )
