import csv
import re
from pathlib import Path

import pytest

from deedmill.cli import main
from deedmill.plans.lending import mortgages
from deedmill.plans.ownership.owners import stale_tax_roll_owners
from deedmill.plans.search.lookups import (
    at_address,
    deep_ownership,
    document_search,
    street_lookup,
)
from deedmill.plans.warehouse.history import delivery_profile
from tests.made_up import SECOND, legal, master, party, make_tax_lot, write_tables


def test_delivery_profile_reports_zeros_for_table_missing_from_delivery(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, real_master=[master("D"), master("D", version=SECOND)]
    )
    profile = {row[:2]: row[2:] for row in delivery_profile(spark, data_dir).collect()}
    assert len(profile) == 20
    assert profile["real_master", SECOND] == (1, 0, 1)
    assert profile["real_remarks", SECOND] == (0, 0, 0)


def test_stale_tax_roll_owners_excludes_exact_normalized_and_joint_owner_matches(
    spark, tmp_path
):
    roll_owners = ["DOE, ANN", "doe ann.", "ROE, BEN", "SOMEONE ELSE", ""]
    data_dir = write_tables(
        tmp_path,
        real_master=[master("D")],
        real_legals=[legal("D", lot) for lot in range(len(roll_owners))],
        real_parties=[party("D", 2, "DOE, ANN"), party("D", 2, "ROE, BEN")],
        tax_lots=[
            make_tax_lot(lot, ownername=name) for lot, name in enumerate(roll_owners)
        ],
    )
    (stale_row,) = stale_tax_roll_owners(spark, data_dir).collect()
    assert (stale_row.roll_owner, stale_row.deed_owner) == ("SOMEONE ELSE", "DOE, ANN")


def test_mortgages_on_unidentified_lots_are_flagged(spark, tmp_path):
    legals = [legal("M", 7), legal("M", 0, block=0)]
    data_dir = write_tables(
        tmp_path, real_master=[master("M", "MTGE")], real_legals=legals
    )
    rows = mortgages.lot_encumbrances(spark, data_dir).collect()
    assert {row.lot: row.is_unknown_lot for row in rows} == {7: False, 0: True}


def test_street_lookup_writes_all_columns_newest_first(spark, awkward_dir, folder):
    match_count = street_lookup(
        spark, awkward_dir, folder.path, "%BUREN ST", "060"
    ).count()
    part_files = sorted(Path(folder.path).rglob("part-*.csv"))
    rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    dates = [row["doc_date"] for row in rows]
    assert len(rows) == match_count > 0 and len(rows[0]) == 126
    assert dates == sorted(dates, reverse=True)
    assert {(row["street_number"], row["street_name"]) for row in rows} == {
        ("060", "VAN BUREN ST")
    }


@pytest.fixture(scope="module")
def landlord_dir(tmp_path_factory) -> str:
    buyers = {
        "OLD": ("FORMER OWNER", "9 ELM ST", None),
        "NEW": ("FIRST LLC", "1 OAK ST", ""),
        "SISTER": ("SECOND LLC", "1 OAK ST", None),
        "BLANK": ("STRANGER", "5 FIR ST", ""),
        "OTHER": ("NOBODY", None, None),
    }
    address = {"street_number": "7", "street_name": "O'HARA ROAD"}
    return write_tables(
        tmp_path_factory.mktemp("landlord"),
        real_master=[
            master(key, day="2001-01-01" if key == "OLD" else "2010-01-01")
            for key in buyers
        ],
        real_legals=[
            legal("OLD", **address),
            legal("OLD", version=SECOND),
            legal("NEW"),
        ],
        real_parties=[
            party(key, 2, name, address_1=address_1, address_2=address_2)
            for key, (name, address_1, address_2) in buyers.items()
        ],
    )


@pytest.mark.parametrize(("ignore_blank", "extra"), [(False, ["STRANGER"]), (True, [])])
def test_deep_ownership_matches_seed_address_in_any_version(
    spark, landlord_dir, ignore_blank, extra
):
    linked_df = deep_ownership(spark, landlord_dir, "O'HARA%", "7", 1, ignore_blank)
    assert sorted(row.name for row in linked_df.collect()) == [
        "FIRST LLC",
        "SECOND LLC",
        *extra,
    ]


def test_document_search_prevents_sql_injection(spark, awkward_dir):
    assert not document_search(spark, awkward_dir, name="' OR '1' = '1").collect()


def test_cli_saves_result_with_array_columns_as_csv(
    spark, landlord_dir, folder, capsys
):
    main(
        ["current_owners", landlord_dir, "--save", folder.path, "--format", "csv"],
        spark,
    )
    (part_file,) = Path(capsys.readouterr().out.strip()).glob("part-*.csv")
    (row,) = csv.DictReader(part_file.read_text().splitlines())
    assert (row["document_id"], row["owners"]) == ("NEW", '["FIRST LLC"]')
