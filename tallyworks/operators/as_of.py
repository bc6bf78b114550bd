"""As-of (point-in-time) joins between facts and historical records.

A join on ``record.time <= fact.time`` pairs every fact of a key with all of its earlier records. This module instead
unions facts and records into one timeline and forward-fills the record values. The timeline is split into
equal-sized partitions, so a key with a third of all facts is distributed over a third of all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tallyworks.operators.ordering import running_maxima
from tallyworks.scratch import stage


def join_as_of(
    facts: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    record_time: str,
    max_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add to each fact the maximum of each of ``max_exprs`` over records with equal ``keys`` at or before its time.

    To get the entire latest record, pass a struct whose first field is the record time.

    Facts are never dropped or duplicated. A null key or time matches nothing, and unmatched facts get
    nulls. Both inputs are evaluated once, eagerly.
    """
    key_cols = [col(key).alias(f"_key_{i}") for i, key in enumerate(keys)]
    output_names = {f"_value_{i}": name for i, name in enumerate(max_exprs)}
    record_rows = (
        records.dropna(subset=[*keys, record_time])
        .groupBy(*key_cols, col(record_time).alias("_time"))
        .agg(
            *[
                F.max(max_exprs[name]).alias(value_col)
                for value_col, name in output_names.items()
            ]
        )
    )
    # Records have a null row id, so they sort before same-time facts. The id lets even duplicate facts span partitions.
    row_id = monotonically_increasing_id().alias("_number")
    fact_rows = facts.select(
        *key_cols, col(fact_time).alias("_time"), row_id, struct("*").alias("_fact")
    )
    timeline = stage(fact_rows.unionByName(record_rows, allowMissingColumns=True))

    filled = running_maxima(
        timeline,
        timeline.columns[: len(keys)],
        ["_time", "_number"],
        list(output_names),
    )
    output_cols = [
        col(value_col).alias(name) for value_col, name in output_names.items()
    ]
    return filled.filter(col("_number").isNotNull()).select("_fact.*", *output_cols)
