"""Ingestion of the tax roll, which is released as one CSV file per borough.

The files are well-formed CSV and skip the cleaning step. Their schema changes between releases.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deedmill.functions.csv_fields import FIELDS, checked_field, split_fields
from deedmill.jobs import job
from deedmill.operators.frames import (
    with_pushdown_barrier,
    first_per_group,
    empty_dataframe,
    build_report,
)
from deedmill.plans.ingest.cleaning import CsvLines
from deedmill.plans.ingest.loading import load_table
from deedmill.sources.landing import is_header, read_landing
from deedmill.sources.schemas import RETIRED_TAX_LOT_COLUMNS, TAX_LOT_KEYS, TAX_LOTS
from deedmill.sources.scratch import resolve_output_folder
from deedmill.sources.store import Layout, StoredTable

FOLDER = "tax_lots"
RELEASE_FILES = rf"{FOLDER}/[^_/]+_[^/]+\.csv"
TRACKED_COLUMNS = ("ownername", "unitsres", "assesstot")

_COLUMN_TYPES = {
    field.name: field.dataType for field in [*TAX_LOTS, *RETIRED_TAX_LOT_COLUMNS]
}


def parse_release_name(file_name: str) -> str:
    """``13v1`` for ``tax_lots/13v1_av.csv``."""
    return file_name.removeprefix(f"{FOLDER}/").partition("_")[0]


def merge_files(lines: DataFrame) -> DataFrame:
    """Merge files that share a schema, keeping the first file's header and all data lines."""
    header = lines.filter(is_header()).orderBy("file_name").limit(1)
    return header.unionByName(lines.filter(~is_header()))


def read_releases(lines: DataFrame) -> DataFrame:
    """Parse tax-roll lines into typed rows in one scan, resolving columns by each file's header.

    The result has every known column, plus any unknown header columns as strings. Columns missing
    from a file are null. Lines whose field count does not match their header are dropped.
    """
    header_lines = lines.filter(is_header()).withColumn(
        "line_text", F.lower("line_text")
    )
    headers = dict(
        header_lines.select("file_name", split_fields("line_text").alias("names"))
        .dropna()
        .collect()
    )
    lineage_cols = ["release", "file_name", "line_no"]
    unknown_cols = sorted(set().union(*headers.values()) - {*_COLUMN_TYPES, ""})
    column_types = _COLUMN_TYPES | dict.fromkeys(unknown_cols, StringType())

    def build_file_layout(file_name: str, header: list[str]) -> tuple:
        positions = [
            header.index(name) if name in header else None for name in column_types
        ]
        return file_name, parse_release_name(file_name), len(header), positions

    file_layouts = build_report(
        lines.sparkSession,
        [build_file_layout(*entry) for entry in headers.items()],
        "file_name string, release string, width int, positions array<int>",
    )
    parsed_lines = with_pushdown_barrier(
        lines.filter(~is_header()), FIELDS, split_fields("line_text")
    )
    typed_cols = [
        checked_field(f"positions[{index}]", data_type).alias(
            f"own_{name}" if name in lineage_cols else name
        )
        for index, (name, data_type) in enumerate(column_types.items())
    ]
    valid_lines = parsed_lines.join(file_layouts, "file_name").filter(
        F.size(FIELDS) == F.col("width")
    )
    return valid_lines.select(*lineage_cols, *typed_cols)


def compare_releases(lots: DataFrame, releases: list[str]) -> DataFrame:
    """Return the lots added, removed or changed between consecutive ``releases``.

    Lots are deduplicated within each release, keeping the first line.
    """
    keyed_lots = lots.dropna(subset=TAX_LOT_KEYS)
    deduplicated = first_per_group(
        keyed_lots, ["release", *TAX_LOT_KEYS], ["file_name", "line_no"]
    )
    release_pairs = build_report(
        lots.sparkSession,
        zip(releases, releases[1:]),
        "old_release string, new_release string",
    )

    def build_snapshot(side: str) -> DataFrame:
        side_lots = deduplicated.join(
            release_pairs, F.col("release") == F.col(f"{side}_release")
        )
        return side_lots.select(
            *release_pairs.columns,
            *TAX_LOT_KEYS,
            F.struct(*TRACKED_COLUMNS).alias(side),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    joined = build_snapshot("old").join(
        build_snapshot("new"), [*release_pairs.columns, *TAX_LOT_KEYS], "full"
    )
    changes = joined.filter(~old.eqNullSafe(new))
    return changes.select(
        *release_pairs.columns, *TAX_LOT_KEYS, change_type.alias("change"), *value_cols
    )


@job
def load_tax_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str = "13v1",
) -> DataFrame:
    """Merge the borough files of one release and load them into the tax-lot table.

    Any malformed line fails the load. Returns the main columns of the stored rows, or an empty
    DataFrame on failure.
    """
    output_path = resolve_output_folder(spark, output_dir)
    lines = read_landing(spark, data_dir).newest(f"{FOLDER}/{re.escape(release)}_.*")
    table = StoredTable(output_path / "tax_lots")
    loaded = empty_dataframe(spark, TAX_LOTS)
    if not lines.isEmpty():
        CsvLines(output_path / "tax_lots.csv").write(
            merge_files(lines), "line_text", release
        )
        if load_table(
            lines.filter(~is_header()), "line_text", TAX_LOTS, table, 0
        ).succeeded:
            loaded = table.read(TAX_LOTS)
    return loaded.select(
        *(
            "borough",
            "block",
            "lot",
            "zipcode",
            "address",
            "ownername",
            "lotarea",
            "unitsres",
        ),
        *(
            "bldgfront",
            "assesstot",
            "borocode",
            "bbl",
            "xcoord",
            "ycoord",
            "appdate",
            "shape_area",
        ),
    )


@job
def union_tax_lot_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all tax-roll releases in one table with a merged schema.

    Returns each lot's lineage, its main metrics and the columns that vary most between releases.
    """
    releases = read_releases(read_landing(spark, data_dir).newest(RELEASE_FILES))
    table = StoredTable(resolve_output_folder(spark, output_dir) / "tax_lot_releases")
    return table.replace(releases, layout=Layout({"release": "release"})).select(
        *(
            "release",
            "file_name",
            "line_no",
            *TAX_LOT_KEYS,
            "ownername",
            "zonedist3",
            "unitsres",
        ),
        *("assesstot", "ct2000", "ct2010", "maxallwfar", "residfar"),
    )


@job
def tax_lot_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track lots added, removed or changed (owner, residential units, assessed value) by release."""
    landing = read_landing(spark, data_dir)
    releases = {parse_release_name(name) for name in landing.file_names(RELEASE_FILES)}
    return compare_releases(
        read_releases(landing.newest(RELEASE_FILES)), sorted(releases)
    )
