"""Tests for the duplicate order ID audit: correctness, parallelism and skew handling."""

from datetime import datetime
from itertools import takewhile

import pytest
from pyspark.sql.functions import expr

from tallyworks.plans.commerce.orders import ORDER_COLUMNS, find_duplicate_orders
from tallyworks.session import session_settings
from tests.support import row_multiset, source_table


def generate_orders(spark, num_rows, order_id_expr, user_id_expr="id"):
    column_exprs = [
        "1L",
        order_id_expr,
        "CAST(1 AS DECIMAL(19, 4))",
        "TIMESTAMP_NTZ '2020-01-01'",
        user_id_expr,
    ]
    return (
        spark.range(num_rows, numPartitions=16)
        .select(*map(expr, column_exprs))
        .toDF(*ORDER_COLUMNS)
    )


def get_counts_and_max_shuffle_read(spark, audit_df):
    """Return the audit counts per order ID and the maximum number of shuffle records read by any task."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def get_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = context.statusStore().stageList(
            None, False, False, no_quantiles, jvm.java.util.ArrayList()
        )
        return map(stages.apply, range(stages.size()))

    spark.range(1).collect()
    baseline_stage_id = next(get_stages_newest_first()).stageId()
    counts = row_multiset(audit_df, "orderid", "occurrences", "versions")
    records_read = []
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, get_stages_newest_first()
    ):
        tasks = context.statusStore().taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        task_metrics = [tasks.apply(n).taskMetrics() for n in range(tasks.size())]
        records_read += [
            metrics.get().shuffleReadMetrics().recordsRead()
            for metrics in task_metrics
            if metrics.isDefined()
        ]
    return counts, max(records_read)


def test_version_count_is_null_safe_and_min_max_ignore_nulls(spark):
    order_rows = [
        (1, 1, 5, "2020-01-02", 1),
        (1, 1, 7, "2020-01-01", 1),
        (1, 1, None, None, 1),
        (1, 3, 5, None, 1),
    ]
    order_rows += [(None, 2, None, None, None), (1, None, 5, None, 1)] * 2
    audit_df = find_duplicate_orders(
        source_table(spark, "company_orders", " ".join(ORDER_COLUMNS), order_rows)
    )
    earliest = datetime(2020, 1, 1)
    latest = datetime(2020, 1, 2)
    assert row_multiset(audit_df) == {
        (1, 3, 3, 5, 7, earliest, latest): 1,
        (2, 2, 1, None, None, None, None): 1,
    }


def test_large_input_scales_beyond_configured_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        audit_df = find_duplicate_orders(
            generate_orders(spark, 2_000_000, "id % 1999999")
        )
        counts, max_shuffle_read = get_counts_and_max_shuffle_read(spark, audit_df)
    assert counts == {(0, 2, 2): 1}
    assert 0 < max_shuffle_read < 550_000


@pytest.mark.parametrize(("buyer", "versions"), [("id", 30_000), ("0L", 1)])
def test_skewed_order_id_is_distributed_across_tasks(spark, buyer, versions):
    audit_df = find_duplicate_orders(
        generate_orders(spark, 60_000, "id * (id % 2)", buyer), rows_per_task=3000
    )
    counts, max_shuffle_read = get_counts_and_max_shuffle_read(spark, audit_df)
    assert counts == {(0, 30_000, versions): 1}
    assert 0 < max_shuffle_read < 10_000
