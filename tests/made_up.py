"""Test data builders. All names, addresses and corrupt lines are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from deedmill.sources.schemas import CODE_TABLES, EXPORT_FILES, TAX_LOTS, table_name
from deedmill.sources.tables import DECLARED_SCHEMAS
from tests.comparing import TABLES

FIRST = datetime(2012, 7, 31)
SECOND = datetime(2013, 6, 30)
THIRD = datetime(2014, 2, 28)
NO_ID, NO_VERSION = "NO ID", datetime(1999, 1, 1)

_CODE_COLUMNS = (
    *("list_name", "record_type", "code", "description", "class_code_description"),
    *("party1_type", "party2_type", "party3_type"),
)
_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in DECLARED_SCHEMAS.items()}
_SCHEMAS["doc_remarks"] = _SCHEMAS["real_remarks"].append(
    pyarrow.field("doc_group", "string")
)
_SCHEMAS["code_lists"] = pyarrow.schema([(name, "string") for name in _CODE_COLUMNS])


def write_part(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append one Parquet part file to a table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(rows, _SCHEMAS[name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


def with_null_keys(rows: DataFrame) -> DataFrame:
    """Replace ``NO_ID`` and ``NO_VERSION`` sentinels with nulls, which declared schemas reject."""
    sentinels = {"document_id": NO_ID, "good_through_date": str(NO_VERSION)}
    return rows.withColumns(
        {key: F.nullif(key, F.lit(value)) for key, value in sentinels.items()}
    )


def record(document_id: str, version: datetime = FIRST, **values) -> dict:
    return {
        "document_id": document_id,
        "record_type": "A",
        "good_through_date": version,
        **values,
    }


def master(
    document_id: str, doc_type: str = "DEED", day: str = "2010-01-04", **values
) -> dict:
    defaults = {
        "borough": 1,
        "doc_type": doc_type,
        "recorded_filed": datetime.fromisoformat(day),
    }
    return record(document_id, **defaults | values)


def legal(document_id: str, lot: int = 1, **values) -> dict:
    flags = {
        "easement": "N",
        "partial_lot": "E",
        "air_rights": "N",
        "subterranean_rights": "N",
    }
    return record(
        document_id, **{"borough": 1, "block": 1, "lot": lot} | flags | values
    )


def party(document_id: str, party_type: int, name: str | None, **values) -> dict:
    return record(document_id, party_type=party_type, name=name, **values)


def make_tax_lot(lot: int, **values) -> dict:
    return {"borough": "AV", "borocode": 1, "block": 1, "lot": lot} | values


def make_landed_lines(file_name: str, day: date, lines: Iterable[str]) -> list[dict]:
    """Build ``landed_lines`` rows for a fetched file, with non-consecutive line numbers."""
    return [
        {
            "file_name": file_name,
            "fetched_on": day,
            "line_no": 1 + 3 * index,
            "line_text": text,
        }
        for index, text in enumerate(lines)
    ]


def catalog(day: date, modified: str) -> list[dict]:
    entries = [
        {"identifier": "other"},
        {"identifier": "dctl-0001", "modified": modified},
    ]
    return make_landed_lines(
        "data.json", day, json.dumps(entries, indent=1).splitlines()
    )


def format_csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    fields = (
        f"{value:%m/%d/%Y}" if isinstance(value, datetime) else value
        for value in values
    )
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_export_lines(
    file_name: str, day: date, rows: list[dict], extra_lines: Iterable[str] = ()
) -> list[dict]:
    """Build ``landed_lines`` rows for a CSV export: header, data rows and any extra raw lines."""
    columns = EXPORT_FILES[file_name].names
    lines = [
        format_csv_line(columns).upper(),
        *(format_csv_line(map(row.get, columns)) for row in rows),
        *extra_lines,
    ]
    return make_landed_lines(file_name, day, lines)


def make_edge_case_tables(seed: int, num_documents: int = 400) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values.

    This makes ties, duplicates, blanks and reference cycles common.
    """
    generator = _EdgeCaseGenerator(seed, num_documents)
    tables = {
        "real_master": generator.versions(generator.real_master, 1),
        "personal_master": generator.versions(generator.personal_master, 1),
        "tax_lots": generator.tax_lots(),
    }
    for group in ("real", "personal"):
        tables[f"{group}_legals"] = generator.versions(generator.legal, 2)
        tables[f"{group}_parties"] = generator.versions(generator.party, 6)
        tables[f"{group}_references"] = generator.versions(generator.reference, 2)
        tables[f"{group}_remarks"] = generator.versions(
            generator.remark, 4, doc_group=group
        )
    tables["code_lists"] = generator.code_lists()
    tables["landed_lines"] = generator.landed_lines(tables)
    tables["doc_remarks"] = tables["real_remarks"] + tables["personal_remarks"]
    return tables


class _EdgeCaseGenerator(random.Random):
    NAMES = (
        *(
            None,
            "",
            " ",
            "..",
            "VELMORRA SAVINGS BANK",
            "Velmorra Savings Bank",
            "O'HARA, ZED",
        ),
        *(
            "VELMORRA  SAVINGS BANK.",
            'ACME "A" LLC',
            "ÉCLAIR, ANA",
            "E\u0301CLAIR, ANA",
            "AB",
        ),
        *(
            "\uff21 HOLDINGS OF THE EAST",
            "\U0001f3e0 HOLDINGS OF THE EAST",
            "b\\",
            "#1 CORP",
        ),
    )
    STREETS = (
        None,
        "",
        " ",
        "VAN BUREN ST",
        "VAN BUREN STREET",
        "van  buren st ",
        "ST",
        "EAST",
    )

    def __init__(self, seed: int, num_documents: int):
        super().__init__(seed)
        self.ids = [f"DOC{i:013d}" for i in range(num_documents)]
        self.numbers = [f"2010{i:09d}" for i in range(num_documents)]

    def any(self, *values):
        return self.choice(values)

    def day(self) -> datetime:
        start = self.any(
            datetime(2005, 3, 1), datetime(2007, 3, 1), *[datetime(2013, 1, 1)] * 2
        )
        return start + timedelta(self.any(0, 0, 1, 30, 31, 32, 60, 61, 365, 366, -365))

    def number(self) -> str | None:
        return self.any(None, "", self.numbers[0], *self.choices(self.numbers, k=4))

    def versions(self, row_factory, max_rows: int, **overrides) -> list[dict]:
        rows = [
            row_factory(document_id) | overrides | {"good_through_date": version}
            for document_id in self.ids
            for version in self.sample(
                (FIRST, SECOND, THIRD), self.any(0, 1, 1, 1, 1, 1, 2, 3)
            )
            for _ in range(self.any(1, *range(1, max_rows + 1)))
        ]
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def real_master(self, document_id: str) -> dict:
        return record(
            document_id,
            crfn=self.number(),
            borough=self.any(0, 1, 1, 2),
            doc_type=self.any(
                *["DEED"] * 4, "DEEDO", *["MTGE", "ASST"] * 3, "SATF", "MTGE ", "ZZZ"
            ),
            doc_date=self.any(None, datetime(2005, 3, 1), datetime(2013, 1, 31)),
            doc_amount=self.any(
                None, 0.0, -5.0, 9999.99, 10000.0, *[250000.1] * 4, 731000.25
            ),
            recorded_filed=self.day(),
            reel_year=self.any(None, 0, 1990, 1990),
            reel_nbr=self.any(None, 0, 7, 7),
            reel_pg=self.randint(0, 4),
            percent_transferred=self.any(None, -1.0, 0.0, 100.0, 100.5),
        )

    def personal_master(self, document_id: str) -> dict:
        return self.real_master(document_id) | {
            "crfn": int(self.number() or 0) or None,
            "doc_type": self.any(
                "FINS", "FINC", "FINA", "FINT", "TAXL", "TAXL", "TAXR", "NONE"
            ),
            "collateral": self.any(None, "", "A", "Z", "q"),
            "file_number": self.any(None, "", "F1", "F2", "F3"),
        }

    def legal(self, document_id: str) -> dict:
        return legal(
            document_id,
            borough=self.any(0, 1, 1, 1, 1, 1, 2),
            block=self.any(1, 1, 5),
            lot=self.any(1, 1, *range(9)),
            easement=self.any("N", "N", "Y", "n", ""),
            partial_lot=self.any("E", "E", "E", "P", "N"),
            property_type=self.any(None, "", "H1", "H1", "OB", "h1"),
            street_number=self.any(None, "", "60", "60", "60", "060", "60 "),
            street_name=self.choice(self.STREETS),
        )

    def party(self, document_id: str) -> dict:
        owner_id = self.randrange(60)
        name, address = self.any(
            (self.choice(self.NAMES), self.any(None, "", "1 OAK ST", "1 oak st", " ")),
            (self.choice(self.NAMES[4:9]), self.any(None, "2 ELM ST")),
            (f"OWNER {owner_id}", f"{(owner_id + self.randrange(3)) // 3} OAK ST"),
        )
        return party(
            document_id,
            self.any(0, 1, 1, 1, 2, 2, 2, 2, 3, 4),
            name,
            address_1=address,
            address_2=self.any(None, None, "", "APT 4B", "1 OAK ST"),
            country=self.any(None, "", "ZK", "??"),
            state=self.any(None, "", "YZ", "YZ "),
            zip=self.any(None, "", "00701"),
        )

    def reference(self, document_id: str) -> dict:
        return record(
            document_id,
            reference_by_crfn=self.any(None, None, self.number()),
            reference_by_doc_id=self.any(
                None, "", document_id, *self.choices(self.ids, k=2)
            ),
            reference_by_reel_year=self.any(None, 0, 1990),
            reference_by_reel_borough=self.any(0, 1, 1),
            reference_by_reel_nbr=self.any(None, 7, 7),
            reference_by_reel_page=self.randint(0, 4),
            reference_by_file_nbr=self.any(None, "", "F1", "F2"),
        )

    def remark(self, document_id: str) -> dict:
        crfn = self.any(self.numbers[0], self.choice(self.numbers))
        texts = (
            None,
            "",
            " seal ",
            f"{crfn}/{self.numbers[1]}",
            f"9{crfn}",
            "due,07/08/2014",
        )
        return record(
            document_id,
            remark_line_nbr=self.any(
                "1", "2", "02", "10", "A", "1B", "", "12345678901"
            ),
            remark_text_line=self.choice(texts),
        )

    def tax_lots(self) -> list[dict]:
        keys = [
            (code, block, lot)
            for code in (1, 2)
            for block in (1, 5)
            for lot in range(1, 8)
        ]
        bbls = [code * 1e9 + block * 1e4 + lot for code, block, lot in keys]
        lots = [
            make_tax_lot(
                lot,
                borocode=code,
                block=block,
                bbl=bbl,
                appbbl=self.any(None, 0.0, bbl + 0.5, 7.9, *self.choices(bbls, k=6)),
                address=self.any(
                    None, "", "60 VAN BUREN STREET", "060 van buren st", "60 EAST"
                ),
                ownername=self.choice(self.NAMES),
                zipcode=self.any(None, 20103, 20103, 20104),
                lotarea=self.any(None, -1, 0, 2000, 2500),
                bldgarea=self.any(None, 0, 1200, 3000, 7000),
                unitsres=self.any(None, 0, 1, 12),
                assesstot=self.any(None, 0.0, 18000.5, 90000.0),
                xcoord=self.any(None, -1, 981000, 981000, 981300, 981500),
                ycoord=self.any(0, 199000, 199000, 199400),
            )
            for (code, block, lot), bbl in zip(keys, bbls)
        ]
        return lots + self.choices(lots, k=5)

    def code_lists(self) -> list[dict]:
        entries = [
            (
                "document_control",
                "D",
                "DEED",
                "DEED, PLAIN",
                "TRANSFERS",
                "SELLER",
                "BUYER",
                None,
            ),
            (
                "document_control",
                "D",
                "MTGE",
                "MORTGAGE",
                "LOANS",
                "BORROWER",
                "LENDER",
                "",
            ),
            ("document_control", "D", "TAXL", "TAX LIEN", None, "DEBTOR", None, None),
            ("document_control", "D", None, "NO CODE", "NONE", None, None, None),
            ("property_types", "G", "H1", "HOUSE"),
            ("property_types", "G", "OB", "OFFICES"),
            ("ucc_collateral", "U", "A", "SHARES"),
            ("ucc_collateral", "U", "Z", None),
            ("states", "S", "YZ", "A STATE"),
            ("country", "T", "ZK", "A COUNTRY"),
        ]
        return [dict(zip(_CODE_COLUMNS, entry)) for entry in entries]

    def landed_lines(self, tables: dict[str, list[dict]]) -> list[dict]:
        for name, schema in CODE_TABLES.items():
            code_rows = (
                row for row in tables["code_lists"] if row["list_name"] == name
            )
            entries = [
                dict(zip(schema.names, list(row.values())[1:])) for row in code_rows
            ]
            tables = tables | {f"code_{name}": entries * 2}
        lines = make_landed_lines(
            "data.json", date(2014, 5, 20), ['[{"identifier": "dctl-0001", "mod']
        )
        for day in (date(2014, 5, 9), date(2014, 6, 9)):
            lines += catalog(day, str(day - timedelta(1)))
            for name in self.sample(list(EXPORT_FILES), 14):
                rows = tables[table_name(name)]
                lines += make_export_lines(
                    name,
                    day,
                    self.sample(rows, len(rows) * 3 // 4),
                    self.dirt(name, rows),
                )
        for release in ("09v1", "12v2", "13v1"):
            legacy_columns = [
                *self.sample(TAX_LOTS.names, 82),
                "maxallwfar",
                "ct2000",
                "novel",
            ]
            columns = TAX_LOTS.names if release == "13v1" else legacy_columns
            for borough, day in (("av", 1), ("av", 2), ("br", 1)):
                rows = [
                    format_csv_line(map(row.get, columns))
                    for row in self.sample(self.tax_lots(), 12)
                ]
                malformed_lines = (
                    [] if release == "13v1" else ['AV,"1', "", rows[0] + ",x"]
                )
                file_lines = [format_csv_line(columns).title(), *rows, *malformed_lines]
                lines += make_landed_lines(
                    f"tax_lots/{release}_{borough}.csv", date(2014, 7, day), file_lines
                )
        return lines

    def dirt(self, file_name: str, rows: list[dict]) -> list[str]:
        """Return lines that cleaning drops, plus up to two that are rejected only at load time."""
        line = format_csv_line(map(rows[0].get, EXPORT_FILES[file_name].names))
        prefix = line.rpartition(",")[0]
        dropped = [
            "",
            f" {line}",
            f"\ufeff{line}",
            line.lower(),
            f"{prefix},02/29/0200",
            f'{prefix},""',
        ]
        suffixes = (
            "",
            "02/30/2013",
            "13/01/2013",
            "01/01/0000",
            "soon",
            'a"b',
            '"open',
            "1,2",
        )
        rejected = [
            f"{prefix},{suffix}"
            for suffix in self.sample(suffixes, self.any(0, 1, 1, 1, 1, 2))
        ]
        return dropped + rejected
