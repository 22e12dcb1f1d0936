"""Tests for the on-disk output of ingest jobs and their behaviour on rerun or after interruption."""

import gzip
import re
from datetime import date
from pathlib import Path

import pytest
from deedmill.plans.ingest.tax_roll import (
    load_tax_lots,
    union_tax_lot_releases,
)
from deedmill.sources.schemas import TAX_LOTS
from deedmill.sources.store import StoredTable
from tests.made_up import (
    SECOND,
    catalog,
    format_csv_line,
    make_export_lines,
    make_landed_lines,
    legal,
    master,
    party,
    make_tax_lot,
    write_part,
    write_tables,
)

MAY = date(2014, 5, 9)
JUNE = date(2014, 6, 9)
JULY = date(2014, 7, 9)


def make_full_export(day: date, buyer: str) -> list[dict]:
    address = {"street_number": "60", "street_name": "VAN BUREN ST"}
    return [
        *catalog(day, f"{day:%Y-%m}-01"),
        *make_export_lines(
            "real/master.csv", day, [master("D1"), master("D1", version=SECOND)]
        ),
        *make_export_lines("real/legals.csv", day, [legal("D1", **address)]),
        *make_export_lines(
            "real/parties.csv", day, [party("D1", 1, "SELLER"), party("D1", 2, buyer)]
        ),
        *make_export_lines("personal/master.csv", day, [master("P1", "FINS")]),
        *make_export_lines(
            "code/document_control.csv", day, [], ["D,DEED,A DEED,SALES,SELLER,BUYER,"]
        ),
    ]


def write_fetched_files(root: Path, lines: list[dict]) -> str:
    for line in lines:
        file = root / str(line["fetched_on"]) / line["file_name"]
        file.parent.mkdir(parents=True, exist_ok=True)
        with file.open("a") as handle:
            print(line["line_text"], file=handle)
    return str(root)


def get_file_mtimes(path: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def read_gzipped_lines(path: str) -> list[str]:
    part_files = sorted(Path(path).rglob("part-*.gz"))
    return [
        line
        for file in part_files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]


def test_malformed_line_fails_tax_lot_load_and_preserves_stored_table(
    spark, tmp_path, folder
):
    header = format_csv_line(TAX_LOTS.names)
    lot_lines = [
        format_csv_line(map(make_tax_lot(n, ownername='A "B"').get, TAX_LOTS.names))
        for n in (1, 2)
    ]
    landed_lines = make_landed_lines(
        "tax_lots/13v1_av.csv", MAY, [header, lot_lines[0]]
    )
    landed_lines += make_landed_lines(
        "tax_lots/13v1_br.csv", MAY, [header, lot_lines[1]]
    )
    data_dir = write_tables(tmp_path, landed_lines=landed_lines)
    assert [
        row.ownername for row in load_tax_lots(spark, data_dir, folder.path).collect()
    ] == ['A "B"'] * 2
    assert sorted(read_gzipped_lines(f"{folder.path}/tax_lots.csv")) == sorted(
        [header, *lot_lines]
    )

    write_part(
        tmp_path,
        "landed_lines",
        make_landed_lines("tax_lots/13v1_br.csv", JUNE, [header, "TORN"]),
    )
    assert load_tax_lots(spark, data_dir, folder.path).isEmpty()
    stored_df = StoredTable(folder / "tax_lots").read()
    assert (stored_df.count(), stored_df.columns) == (2, TAX_LOTS.names)


def test_union_tax_lot_releases_includes_columns_from_all_releases(
    spark, awkward_dir, folder
):
    union_tax_lot_releases(spark, awkward_dir, folder.path)
    stored_df = StoredTable(folder / "tax_lot_releases").read()
    assert {*TAX_LOTS.names, "maxallwfar", "ct2000", "novel", "release"} <= set(
        stored_df.columns
    )
