"""Versioned outputs that are committed atomically once all data has been written.

Each run writes to a new directory, a *version*, and then creates an empty commit marker named after it. Readers use
the marker with the highest sequence number. File creation is atomic on every file system and object store, so readers
see all tables from either the old version or the new one, and in-flight queries can still read their files.

    report/_published/000001.version-5d0c…
    report/_published/000002.version-91ab…
    report/version-5d0c…/
    report/version-91ab…/
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tallyworks.sources import files

PREFIX = "version-"
MANIFEST = "_segments.json"
_MARKERS = "_published"


@dataclass(frozen=True)
class Versions:
    """Manages the versions of the output at ``path``.

    An instance deletes only directories it created: failed writes, and published versions that the last ``kept``
    versions no longer reference (for example, after each micro-batch of a stream). Use :meth:`superseded` to list the
    remaining unreferenced directories.
    """

    spark: SparkSession
    path: str
    kept: int = 3
    _own: list[str] = field(default_factory=list, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.kept < 1:
            raise ValueError(
                f"At least the current version must be kept, not {self.kept}"
            )

    def history(self) -> list[str]:
        """Return the published version paths, oldest first. A version appears again each time it is restored."""
        return [f"{self.path}/{name}" for _, name in self._markers()]

    def current(self) -> str:
        """Return the path of the current version. Raises if nothing has been published."""
        if not (history := self.history()):
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return history[-1]

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a new version path to write to, and commit it as the current version if the ``with`` block succeeds."""
        files.require_replaceable(self.spark, self.path, expected=self._stored())
        version_path = f"{self.path}/{PREFIX}{uuid.uuid4().hex}"
        try:
            yield version_path
        except BaseException:
            files.remove(self.spark, version_path)
            raise
        self._own.append(self._switch_to(version_path))
        if len(self._own) > self.kept:
            self._retire_own()

    def restore(self, version_path: str) -> None:
        """Roll back to an earlier version, e.g. after publishing bad data. Raises if it or a partition is missing."""
        if version_path not in self.history() or not files.is_folder(
            self.spark, version_path
        ):
            raise FileNotFoundError(
                f"{version_path} is not a stored version of {self.path}"
            )
        for name, location in (self.manifest(version_path) or {}).items():
            if not files.is_folder(self.spark, location):
                raise FileNotFoundError(
                    f"{version_path} cannot be restored: its segment {name} has been cleared"
                )
        self._switch_to(version_path)

    def superseded(self) -> list[str]:
        """Return the version paths not referenced by the last ``kept`` versions.

        They are safe to delete unless they are still being written.
        """
        recent = self.history()[-self.kept :]
        locations = [
            *recent,
            *[
                location
                for version in recent
                for location in (self.manifest(version) or {}).values()
            ],
        ]
        referenced = {
            location.removeprefix(f"{self.path}/").partition("/")[0]
            for location in locations
        }
        return [
            f"{self.path}/{name}" for name in sorted(set(self._stored()) - referenced)
        ]

    def manifest(self, version_path: str) -> dict[str, str] | None:
        """Return a version's partition-to-path mapping (see :mod:`segments`), or None if it is a full snapshot."""
        if (
            manifest_json := files.read_text(self.spark, f"{version_path}/{MANIFEST}")
        ) is None:
            return None
        return {
            name: f"{self.path}/{relative_path}"
            for name, relative_path in json.loads(manifest_json).items()
        }

    def _stored(self) -> list[str]:
        return [
            name
            for name in files.entries(self.spark, self.path)
            if name.startswith(PREFIX)
        ]

    def _markers(self) -> list[tuple[int, str]]:
        marker_parts = (
            entry.partition(".")
            for entry in files.entries(self.spark, f"{self.path}/{_MARKERS}")
        )
        return sorted(
            (int(sequence), name)
            for sequence, _, name in marker_parts
            if sequence.isdigit()
        )

    def _switch_to(self, version_path: str) -> str:
        last_sequence, _ = max(self._markers(), default=(0, ""))
        marker = f"{last_sequence + 1:06}.{version_path.rpartition('/')[2]}"
        files.set_marker(self.spark, f"{self.path}/{_MARKERS}/{marker}")
        return marker

    def _retire_own(self) -> None:
        superseded = set(self.superseded())
        for marker in self._own[: -self.kept]:
            if (
                version_path := f"{self.path}/{marker.partition('.')[2]}"
            ) not in superseded:
                continue
            self._own.remove(marker)
            files.remove(self.spark, f"{self.path}/{_MARKERS}/{marker}")
            if version_path not in self.history():
                files.remove(self.spark, version_path)


def resolve_read_path(spark: SparkSession, path: str) -> str | None:
    """Return the current version path, ``path`` itself if it contains unversioned data, or None otherwise."""
    if history := Versions(spark, path).history():
        return history[-1]
    names = files.entries(spark, path)
    return (
        path if names and not any(name.startswith(PREFIX) for name in names) else None
    )
