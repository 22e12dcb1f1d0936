"""Read typed tables from a data directory.

A data directory holds each table either as Parquet under ``NAME.parquet`` or, when it is the
output of a refresh, as a stored table under ``NAME``. Every batch job accepts both and prefers the
stored table. A derived table records the revisions of its sources, and is skipped as stale once
any of them changes.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.operators.frames import union_all
from deedmill.sources import schemas
from deedmill.sources.fetches import StoredFetches
from deedmill.sources.locations import Location
from deedmill.sources.records import Records
from deedmill.sources.schemas import LOT_KEYS, RECORD_GROUPS
from deedmill.sources.store import StoredTable

log = logging.getLogger(__name__)

DECLARED_SCHEMAS = {
    **{
        schemas.table_name(name): schema
        for name, schema in schemas.EXPORT_FILES.items()
    },
    "tax_lots": schemas.TAX_LOTS,
    "landed_lines": schemas.LANDED_LINES,
}
RECORD_TABLES = ("master", "legals", "parties", "references")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory, in any supported format."""
    folder = Location(spark, data_dir)
    return (
        (folder / f"{name}.parquet").exists()
        or StoredTable(folder / name).exists()
        or bool(StoredFetches(folder / name).days())
    )


def get_revisions(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, str]:
    """Map each named table that exists to a revision token that changes with its data."""
    folder, revisions = Location(spark, data_dir), {}
    for name in names:
        if (table := StoredTable(folder / name)).exists():
            revisions[name] = table.revision()
        elif (parquet_location := folder / f"{name}.parquet").exists():
            revisions[name] = parquet_location.signature()
    return revisions


def is_up_to_date(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists and its sources are unchanged since it was built."""
    table = StoredTable(Location(spark, data_dir) / name)
    if not table.exists():
        return has_table(spark, data_dir, name)
    recorded = table.sources()
    changed = dict(get_revisions(spark, data_dir, recorded).items() - recorded.items())
    if changed:
        log.warning(
            "%s is out of date: %s changed since it was made", name, ", ".join(changed)
        )
    return not changed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    folder = Location(spark, data_dir)
    if (table := StoredTable(folder / name)).exists():
        return table.read()
    if (fetches := StoredFetches(folder / name)).days():
        return fetches.read()
    schema = DECLARED_SCHEMAS.get(name.removeprefix("latest_"))
    return spark.read.load(
        (folder / f"{name}.parquet").path, format="parquet", schema=schema
    )


def list_usable_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the ingested tables, plus the latest and flat tables that are up to date."""
    return [
        name
        for name in _list_known_tables(spark, data_dir)
        if is_up_to_date(spark, data_dir, name)
    ]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each usable table as a temp view, and drop the views of stale tables."""
    for name in _list_known_tables(spark, data_dir):
        if is_up_to_date(spark, data_dir, name):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)


def _list_known_tables(spark: SparkSession, data_dir: str) -> list[str]:
    flat_tables = [f"{group}_flat" for group in RECORD_GROUPS]
    known_tables = {*DECLARED_SCHEMAS, *flat_tables, "code_lists", "doc_remarks"}
    names = {
        entry.removesuffix(".parquet") for entry in Location(spark, data_dir).names()
    }
    return [
        name for name in sorted(names) if name.removeprefix("latest_") in known_tables
    ]


def read_history(spark: SparkSession, data_dir: str, group: str = "real") -> Records:
    """Read all document versions for one record group, ``real`` or ``personal``."""
    return Records(
        *(read_table(spark, data_dir, f"{group}_{base}") for base in RECORD_TABLES)
    )


def read_records(spark: SparkSession, data_dir: str, group: str = "real") -> Records:
    """Read one record group's documents, for jobs that need only their current versions.

    Uses the latest tables if they are up to date, to avoid deduplicating versions again.
    Otherwise falls back to the full history.
    """
    names = [f"latest_{group}_{base}" for base in RECORD_TABLES]
    if not all(is_up_to_date(spark, data_dir, name) for name in names):
        return read_history(spark, data_dir, group)
    return Records(
        *(read_table(spark, data_dir, name) for name in names), is_current=True
    )


def read_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the remarks of both record groups, tagged with ``doc_group``."""
    if not all(
        has_table(spark, data_dir, f"{group}_remarks") for group in RECORD_GROUPS
    ):
        return read_table(spark, data_dir, "doc_remarks")
    return union_all(
        read_table(spark, data_dir, f"{group}_remarks").withColumn(
            "doc_group", F.lit(group)
        )
        for group in RECORD_GROUPS
    )


def read_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five code lists as one table of ``list_name``, ``code`` and ``description``."""
    if not all(
        has_table(spark, data_dir, f"code_{name}") for name in schemas.CODE_TABLES
    ):
        return read_table(spark, data_dir, "code_lists")
    return union_all(
        read_table(spark, data_dir, f"code_{name}")
        .toDF("record_type", "code", "description", *schema.names[3:])
        .withColumn("list_name", F.lit(name))
        for name, schema in schemas.CODE_TABLES.items()
    )


def select_code_list(
    code_lists: DataFrame, list_name: str, **aliases: str
) -> DataFrame:
    """Return one code list as a lookup table; ``aliases`` maps selected columns to new names."""
    columns = [F.col(column).alias(alias) for column, alias in aliases.items()]
    return code_lists.filter(F.col("list_name") == list_name).select(*columns)


def select_lot_attributes(tax_lots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per tax lot, with the given columns and the join keys used by documents."""
    lots = tax_lots.select(F.col("borocode").alias("borough"), "block", "lot", *columns)
    return lots.dropDuplicates(LOT_KEYS)
