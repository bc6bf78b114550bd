"""All names, addresses and phone numbers in these tests are synthetic."""

import random
from itertools import combinations

import pytest

from tallyworks.plans.contacts import matching, queries
from tallyworks.plans.contacts.duplicates import contact_groups
from tallyworks.plans.contacts.master import ContactMaster
from tests.support import column, rows, source_table

ROW_COLUMNS = "row_id account_id cells"


@pytest.mark.parametrize("sequence", [(0, 1), (1, 0, 0)])
def test_contact_master_keeps_latest_non_empty_value_per_field(
    spark, tmp_path, sequence
):
    batches = [
        [(1, 7, ["old@x.example", "Tel 1"]), (4, 7, []), (5, None, ["lost@x.example"])],
        [(2, 7, [None, " new@x.example "]), (3, 8, ["1 Oak Lane; Ash;Z1"])],
    ]
    master = ContactMaster(spark, str(tmp_path))
    for batch_index in sequence:
        master.merge(source_table(spark, "contacts", ROW_COLUMNS, batches[batch_index]))
    assert sorted(rows(master.read())) == [
        (7, "new@x.example", "Tel 1", "", 4),
        (8, "", "", "1 Oak Lane; Ash;Z1", 3),
    ]
    assert column(master.unassigned(), "row_id") == [5]


def test_contacts_are_grouped_transitively_by_normalised_keys(spark):
    cells = [
        [" A@x.example "],
        ["a@x.example", "Tel +9 12"],
        ["Tel: 9-1-2"],
        ["TEL 912"],
        ["Telex only", "É@x.example"],
        ["Telex only", "é@x.example"],
    ]
    groups_df = contact_groups(
        source_table(spark, "contacts", "row_id cells", enumerate(cells))
    )
    assert sorted(rows(groups_df)) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
    ]


def generate_contact_variants():
    """Return contact rows and their ground-truth person IDs. A third of the near-duplicates have no account ID."""
    rng = random.Random(8)

    def make_word():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
        ).title()

    labelled_rows = []
    for person_id in range(480):
        first_name = make_word()
        surname = make_word()
        street = f"{person_id + 1} {make_word()} Lane"
        town = make_word()
        postal_code = f"Z{person_id}"
        name = f"{first_name} {surname}"
        address = f"{street}; {town};{postal_code}"
        variant = [
            [address.upper(), f"  {surname}, {first_name}\t"],
            [name, f"{street.replace('Lane', 'Ln')}; {town}; "],
            [f"{first_name[0]}. {surname}", None, address],
            [
                f"{first_name} {surname[:2]}{surname[3:]}",
                address,
                "call first; not Mondays",
            ],
            [name, f"{street}; {town}x;"],
            [name.lower(), address.lower()],
            ["Call Monday", name, address],
            [
                f"{first_name[:3]}{first_name[4:]} {surname}",
                address.replace("Lane", "Lame"),
            ],
        ][person_id % 8]
        labelled_rows += [
            (person_id, person_id, [name, address]),
            (person_id, None if person_id % 3 == 0 else person_id, variant),
        ]
        if person_id % 2 == 0:
            relative_id = 1000 + person_id
            labelled_rows.append(
                (
                    relative_id,
                    relative_id,
                    ["Call Monday", f"A{make_word().lower()} {surname}", address],
                )
            )
    labelled_rows += [
        (2000 + i, 2000 + i, ["Walk In", "1 Front Desk; Here;Z"]) for i in range(400)
    ]
    labelled_rows += [
        (3000, None, []),
        (3001, None, [None, "", ";;"]),
        (3002, None, ["Aa " * 5000 + "1", ";;"]),
    ]
    contact_rows = [
        (row_id, account_id, cells)
        for row_id, (_, account_id, cells) in enumerate(labelled_rows)
    ]
    return contact_rows, [person_id for person_id, _, _ in labelled_rows]


def test_fuzzy_matching_finds_near_duplicates_but_not_relatives_or_placeholders(
    spark, many_tasks
):
    contact_rows, person_ids = generate_contact_variants()
    matched_pairs = set(
        rows(
            matching.find_fuzzy_matches(
                source_table(spark, "contacts", ROW_COLUMNS, contact_rows)
            ),
            "matched_row_id",
            "row_id",
        )
    )
    all_pairs = combinations(range(len(contact_rows)), 2)
    expected_pairs = {
        (a, b)
        for a, b in all_pairs
        if person_ids[a] == person_ids[b] and contact_rows[b][1] is None
    }
    assert len(expected_pairs) == 160
    assert len(matched_pairs & expected_pairs) >= 0.95 * len(expected_pairs)
    assert len(matched_pairs & expected_pairs) >= 0.95 * len(matched_pairs)


def test_shared_notes_do_not_match_and_confidence_stays_below_one(spark):
    home = "1 Oak Lane; Ash;Z1"
    office = "9 Elm Road; Ash;Z9"
    cells = [["Call Monday", "Ada Reed", home], ["Call Monday", "Bo Finch", home]]
    cells += [["Cy Moss", office], ["cy moss", office]]
    matches_df = matching.find_fuzzy_matches(
        source_table(spark, "contacts", "row_id cells", enumerate(cells))
    )
    assert rows(matches_df) == [(3, 2, matching.SAME_SPELLING, 0.75)]


def test_rule_confidences_match_hand_computed_values(spark, tmp_path):
    pairs = [
        ("Ada Reed", "Ada Reed", 1, 1),
        ("Bo Finch", "Bo Finch", 2, 2),
        ("Cy Moss", "Cy Moss", 3, 4),
        ("Di Lark", "Di Lark", 5, None),
        ("Edmund Wren", "Flora Wren", 6, 6),
        ("Gus Teal", "Hanna Teal", 7, 8),
    ]
    contact_rows = [
        (
            2 * pair_index + side,
            pair[2 + side],
            [pair[side], f"{pair_index} Oak Lane; Ash;Z{pair_index}"],
        )
        for pair_index, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    source_table(spark, "contacts", ROW_COLUMNS, contact_rows).write.parquet(
        f"{tmp_path}/contacts.parquet"
    )
    # Identically spelled pairs share an account at the baseline rate of (2 + 1) / (3 + 1).
    assert sorted(rows(queries.contact_match_rules(spark, str(tmp_path)))) == [
        (
            "name, street, town",
            1,
            "close",
            4,
            3,
            2,
            pytest.approx((2 / 0.75 + 2 * 0.75) / (3 + 2)),
        ),
        (
            "surname, street, town",
            1,
            "far",
            2,
            2,
            1,
            pytest.approx((1 / 0.75 + 2 * 0.1) / (2 + 2)),
        ),
    ]


def test_match_count_grows_linearly_with_duplicate_rows(spark):
    duplicate_rows = [
        (row_id, None, ["Ada Reed", "1 Oak Lane; Ash;Z1"]) for row_id in range(500)
    ]
    matches_df = matching.find_fuzzy_matches(
        source_table(spark, "contacts", ROW_COLUMNS, duplicate_rows)
    )
    assert sorted(rows(matches_df, "row_id", "matched_row_id")) == [
        (row_id, 0) for row_id in range(1, 500)
    ]


def test_sample_matches_exclude_pairs_with_same_account(spark, sample):
    account_ids = dict(
        rows(spark.read.parquet(f"{sample}/contacts.parquet"), "row_id", "account_id")
    )
    matches = queries.fuzzy_contact_matching(spark, sample).collect()
    assert matches
    for match in matches:
        assert match.matched_row_id < match.row_id and 0.5 <= match.confidence <= 1
        assert (
            account_ids[match.row_id] is None
            or account_ids[match.row_id] != account_ids[match.matched_row_id]
        )
