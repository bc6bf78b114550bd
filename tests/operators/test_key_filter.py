import pytest
from pyspark.sql.functions import col, md5

from tallyworks.operators.key_filter import KeyFilter
from tallyworks.session import session_settings
from tests.support import row_multiset, column, executed_plan, table

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_keys(spark, start, stop):
    return spark.range(start, stop).select(
        md5(col("id").cast("string")).alias("key"), "id"
    )


def test_no_false_negatives_and_low_false_positive_rate(spark):
    retained_ids = set(
        column(
            KeyFilter(generate_keys(spark, 0, 20_000), ["key"]).prune(
                generate_keys(spark, 0, 220_000)
            ),
            "id",
        )
    )
    assert (
        retained_ids >= set(range(20_000))
        and len(retained_ids) < 20_000 + 200_000 * 0.005
    )


def test_prune_does_not_shuffle_probe_side(spark):
    plan = executed_plan(
        KeyFilter(generate_keys(spark, 0, 10), ["key"]).prune(
            generate_keys(spark, 0, 1000)
        )
    )
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("Exchange hashpartitioning(_grouping")
        == 1
    )


def test_prunes_only_tables_above_broadcast_threshold(spark):
    key_filter = KeyFilter(generate_keys(spark, 0, 10), ["key"])
    small_df = generate_keys(spark, 0, 100)
    large_df = generate_keys(spark, 0, 100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert (
            key_filter.prune(small_df) is small_df
            and key_filter.prune(large_df).count() < 100
        )


def test_composite_keys_with_nulls_and_duplicates(spark):
    build_df = table(spark, "a int, b string", [(1, "x"), (1, "x"), (None, "y")])
    probe_df = table(
        spark, "a int, b string", [(1, "x"), (1, "x"), (1, "y"), (None, "y"), (2, "x")]
    )
    assert row_multiset(KeyFilter(build_df, ["a", "b"]).prune(probe_df)) == {
        (1, "x"): 2,
        (None, "y"): 1,
    }
    assert KeyFilter(build_df.limit(0), ["a", "b"]).prune(probe_df).isEmpty()


def test_broadcast_size_is_capped_without_false_negatives(spark):
    capped, saturated = (
        KeyFilter(generate_keys(spark, 0, 5000), ["key"], most_bytes=size)
        for size in (4096, 1024)
    )
    assert (capped.blocks, saturated.blocks) == (4096 // 64, 0)
    for key_filter in (capped, saturated):
        assert key_filter.prune(generate_keys(spark, 0, 5000)).count() == 5000


def test_mismatched_key_types_raise_type_error(spark):
    with pytest.raises(TypeError):
        KeyFilter(spark.range(3), ["id"]).prune(table(spark, "id int", [(1,)]))
