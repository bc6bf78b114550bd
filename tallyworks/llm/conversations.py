"""Shared helpers for conversation operators: turn normalization and hashing of text too large for a single row."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, octet_length

from tallyworks.llm.arrays import arrow_schema
from tallyworks.llm.frames import digest, sanitize_text


def clean_turns(turns: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role``, ``text`` and any ``extra_columns``.

    Rows with a null ``conv_id`` are dropped, and null text is treated as empty.
    """
    return turns.filter(col("conv_id").isNotNull()).select(
        *[col(name).cast("long") for name in ("conv_id", "turn")],
        *[sanitize_text(name).alias(name) for name in ("role", "text")],
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def turn_digest(role: Column, text: Column) -> Column:
    """Return a 128-bit digest that identifies a turn by its role and text."""
    return digest(concat_ws(":", octet_length(role), role, text))


def hash_concatenated_texts(
    df: DataFrame, keys: Sequence[str], order_by: Column, text: Column, separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each key's texts, sorted by ``order_by`` and joined with ``separator``.

    SHA-256 cannot be merged from partial hashes, so all rows for a key go through one task. They are hashed
    incrementally, so the concatenated text is never held in memory.
    """
    result_ddl = f"{df.select(*keys).schema.toDDL()}, sha256 string"
    schema = arrow_schema(result_ddl)
    separator_bytes = separator.encode()

    def hash_group(rows: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (*_, content) in enumerate(rows):
            hasher.update(separator_bytes + content if index else content)
        return hasher.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (*key, hash_group(group))
            for key, group in groupby(rows, lambda row: row[:-1])
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    projected = df.select(
        *keys, order_by.alias("_order"), text.cast("binary").alias("_text")
    )
    return (
        projected.repartition(*keys)
        .sortWithinPartitions(*keys, "_order")
        .drop("_order")
        .mapInArrow(hash_partition, result_ddl)
    )
