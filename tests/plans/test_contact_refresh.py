"""Tests for the contact cleanup job. All names, addresses and malformed records are synthetic."""

import pytest

from tallyworks import cli
from tallyworks.plans.contacts import refresh
from tests.support import Stopped, column, rows

EXPORT = (
    '5,1,2,70,"1,200 sf",Ada Ash, ada@example.org ,"1 Elm Row;\n""Old"" Town;123"\n'
    "9,1,1,,2.5 acres\n"
    '3,2,1,70,"",,Tel 555-0100,\n'
    "4,2,1,,7 sm,Bo Birch\n"
)


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "sheets.csv").write_text(EXPORT)
    return str(tmp_path / "sheets.csv"), str(tmp_path / "lists")


def read_stored_ids(spark, store_path):
    return [
        sorted(column(df, "row_id"))
        for df in refresh.read_contact_lists(spark, store_path)
    ]


def test_refresh_writes_expected_contact_and_fix_lists(spark, paths):
    assert sorted(rows(refresh.refresh_contact_lists(spark, *paths))) == [
        (3, 2, 1, 70, 1, "", "Tel 555-0100", "", "", None, True),
        (4, 2, 1, None, 2, "", "", "", "", "", False),
        (
            5,
            1,
            2,
            70,
            2,
            "ada@example.org",
            "",
            '1 Elm Row;\n"Old" Town;123',
            "123",
            "",
            True,
        ),
        (9, 1, 1, None, 1, "", "", "", "", ".", False),
    ]
    assert read_stored_ids(spark, paths[1]) == [[3, 4, 5, 9], [3, 5, 9]]


def test_refresh_replaces_both_lists_atomically(spark, tmp_path, paths, monkeypatch):
    refresh.refresh_contact_lists(spark, *paths)
    for malformed in ("1,1,1,1\n", "1,1,one,1,\n"):
        (tmp_path / "sheets.csv").write_text(f"8,1,1,1,ca 3 sf\n{malformed}")
        with pytest.raises(Exception, match="MALFORMED"):
            refresh.refresh_contact_lists(spark, *paths)

    (tmp_path / "sheets.csv").write_text("8,1,1,1,ca 3 sf\n")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "fix_list", Stopped.now)
        refresh.refresh_contact_lists(spark, *paths)
    assert read_stored_ids(spark, paths[1]) == [[3, 4, 5, 9], [3, 5, 9]]

    refresh.refresh_contact_lists(spark, *paths)
    assert read_stored_ids(spark, paths[1]) == [[8], [8]]


def test_cli_accepts_custom_markers_and_units(spark, tmp_path, paths):
    (tmp_path / "sheets.csv").write_text("1,1,1,1,3 rods,Ph 555-0100,Elm Row/123\n")
    cli.main(
        [
            "refresh_contacts",
            *paths,
            "--phone",
            "Ph",
            "--address",
            "/",
            "--units",
            "rods,chains",
        ]
    )
    contacts_df, fixes_df = refresh.read_contact_lists(spark, paths[1])
    assert (
        rows(contacts_df, "phone", "postal_code") == [("Ph 555-0100", "123")]
        and fixes_df.isEmpty()
    )
