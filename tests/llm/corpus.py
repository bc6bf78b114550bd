"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.llm.words import WORD_PATTERN
from tests.support import table

# Output and intermediate column names used by the operators.
INTERNAL_COLUMN_NAMES = (
    "row key mark node group rank count cost tile place label spans start score kept shard slot _spread "
    "license category dice patterns known hash"
)


def prose(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words(text: str | None) -> list[str]:
    """Tokenize text with a plain regex, as a reference implementation."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with the given number of partitions."""
    return table(spark, "doc_id long, text string", rows).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that cause name collisions unless an operator isolates its internal columns."""
    names = [
        name
        for name in [*INTERNAL_COLUMN_NAMES.split(), "odd.name"]
        if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in names])
