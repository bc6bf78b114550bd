import random
from collections import Counter

from tallyworks.operators.components import connected_components, link_by_keys
from tests.support import assert_same_rows, column, rows, table


def brute_force_groups(records):
    """Compute connected components by propagating the minimum ID across shared keys until convergence."""
    labels = {record[0]: record[0] for record in records}
    while True:
        previous_labels = dict(labels)
        min_label_by_key = {}
        for row_id, *keys in sorted(records, key=lambda record: labels[record[0]]):
            for key in enumerate(keys):
                if key[1] is not None:
                    labels[row_id] = min(
                        labels[row_id], min_label_by_key.setdefault(key, labels[row_id])
                    )
        if labels == previous_labels:
            sizes = Counter(labels.values())
            return [(row_id, label, sizes[label]) for row_id, label in labels.items()]


def test_groups_match_brute_force_with_a_hot_key_and_nulls(spark, many_tasks):
    rng = random.Random(4)

    def random_key():
        return rng.choice([None, rng.randrange(700)])

    ids = rng.sample(range(-5000, 5000), 1200)
    records = [
        (
            (i, -1, None, None)
            if i % 3 == 0
            else (i, random_key(), random_key(), random_key())
        )
        for i in ids
    ]
    linked_df = link_by_keys(
        table(spark, "id long, a int, b int, c int", records), "id", ["a", "b", "c"]
    )
    assert_same_rows(rows(linked_df), brute_force_groups(records))


def test_equal_values_in_different_columns_do_not_link_records(spark):
    people = table(
        spark,
        "id string, a string, b string",
        [("p", "1", "2"), ("q", "2", "1"), ("r", None, None)],
    )
    assert sorted(rows(link_by_keys(people, "id", ["a", "b"]))) == [
        ("p", "p", 1),
        ("q", "q", 1),
        ("r", "r", 1),
    ]


def test_a_long_chain_in_id_order_becomes_one_component(spark):
    components = column(
        connected_components(spark.range(2000).selectExpr("id", "id + 1")), "component"
    )
    assert list(Counter(components).values()) == [2001]
