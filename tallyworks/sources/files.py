"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Collection
from contextlib import closing

from pyspark.sql import SparkSession

# Prefixes of data files, output committer markers and staging directories, and their checksum files.
_OUTPUT_PREFIXES = ("part-", "_", ".spark-staging", ".part-", "._")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the file and directory names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_replaceable(
    spark: SparkSession, path: str, expected: Collection[str] = ()
) -> None:
    """Raise if ``path`` contains anything other than complete or partial Spark output and ``expected`` names.

    Publishing a version hides the directory's other contents from readers, so this guards against mistyped paths.
    """
    for name in entries(spark, path):
        is_partition = "=" in name
        if not (name.startswith(_OUTPUT_PREFIXES) or is_partition or name in expected):
            raise FileExistsError(
                f"Not replacing {path}: {name!r} in it is not the output of an earlier run"
            )


def require_empty(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists and is not an empty directory."""
    if entries(spark, path):
        raise FileExistsError(
            f"Not writing to {path}: it is in use. To replace an output, publish a new version"
        )


def set_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal that a preceding write is complete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Raises if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only on paths that the caller named and created during this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
