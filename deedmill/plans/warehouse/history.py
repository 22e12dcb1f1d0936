"""Version history: validity periods, corrections and point-in-time snapshots.

Rows are deduplicated before windowing, so each window has one row per delivery of a document.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from deedmill.functions.dates import start_of_day
from deedmill.functions.text import empty_to_null, is_non_empty
from deedmill.jobs import job
from deedmill.operators.frames import union_all
from deedmill.operators.versions import aggregate_current_rows
from deedmill.plans.warehouse.latest import VERSIONED_TABLES, read_versioned_table
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, VERSION_COLUMN
from deedmill.sources.scratch import resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import read_history, read_table

CORRECTABLE_FIELDS = (
    "borough",
    "crfn",
    "doc_amount",
    "doc_date",
    "doc_type",
    "percent_transferred",
    "recorded_filed",
)


def build_version_periods(master: DataFrame) -> DataFrame:
    """Deduplicate versions and add ``version_no``, ``valid_to`` and ``is_current``."""
    next_version = F.lead(VERSION_COLUMN).over(_version_window())
    return master.dropDuplicates([DOCUMENT_ID, VERSION_COLUMN]).withColumns(
        {
            "version_no": F.row_number().over(_version_window()),
            "valid_to": next_version,
            "is_current": next_version.isNull(),
        }
    )


def find_corrected_fields(master: DataFrame) -> DataFrame:
    """Return versions that differ from the previous one, with the names of the changed fields."""
    previous_row = F.lag(F.struct(VERSION_COLUMN, *CORRECTABLE_FIELDS)).over(
        _version_window()
    )
    paired = master.dropDuplicates([DOCUMENT_ID, VERSION_COLUMN]).withColumn(
        "earlier", previous_row
    )
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col("earlier")[name]), name)
        for name in CORRECTABLE_FIELDS
    )
    diffs = paired.filter(F.col("earlier").isNotNull()).select(
        DOCUMENT_ID,
        VERSION_COLUMN,
        F.col("earlier")[VERSION_COLUMN].alias("previous_date"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        F.col("earlier.doc_amount").alias("old_amount"),
        F.col("doc_amount").alias("new_amount"),
    )
    return diffs.filter(F.size("changed_fields") > 0)


def find_corrected_parties(parties: DataFrame) -> DataFrame:
    """Return the named parties added or removed between consecutive versions of a document."""
    versions = parties.select(DOCUMENT_ID, VERSION_COLUMN).distinct()
    version_pairs = versions.select(
        DOCUMENT_ID,
        F.col(VERSION_COLUMN).alias("later"),
        F.lag(VERSION_COLUMN).over(_version_window()).alias("earlier"),
    ).filter(F.col("earlier").isNotNull())
    exploded_pairs = version_pairs.withColumn(
        VERSION_COLUMN, F.explode(F.array("earlier", "later"))
    )
    party_presence = (
        parties.filter(is_non_empty("name"))
        .join(exploded_pairs, [DOCUMENT_ID, VERSION_COLUMN])
        .groupBy(DOCUMENT_ID, "later", "earlier", "party_type", "name")
        .agg(
            F.min(VERSION_COLUMN).alias("first_seen"),
            F.max(VERSION_COLUMN).alias("last_seen"),
        )
    )
    change_type = F.when(F.col("first_seen") == F.col("later"), "added").otherwise(
        "removed"
    )
    return party_presence.filter("first_seen = last_seen").select(
        DOCUMENT_ID,
        F.col("later").alias(VERSION_COLUMN),
        F.col("earlier").alias("previous_date"),
        "party_type",
        "name",
        change_type.alias("change"),
    )


def get_records_as_of(records: Records, day: date) -> Records:
    """Return the records as of ``day``, so any analysis can be rerun for that date."""
    return records.transform(
        lambda df: df.filter(F.col(VERSION_COLUMN) <= start_of_day(day))
    )


def summarise_as_of(records: Records, day: date) -> DataFrame:
    """Summarise each document as of ``day`` and flag those redelivered since."""
    snapshot = get_records_as_of(records, day)
    lot_counts = aggregate_current_rows(
        snapshot.legals, F.count_distinct(*LOT_KEYS).alias("lots")
    )
    name_counts = aggregate_current_rows(
        snapshot.parties, F.count_distinct(empty_to_null("name")).alias("names")
    )
    revised_ids = union_all(
        df.filter(F.col(VERSION_COLUMN) > start_of_day(day)).select(DOCUMENT_ID)
        for df in (records.master, records.legals, records.parties)
    )
    return (
        snapshot.documents()
        .select(DOCUMENT_ID, VERSION_COLUMN, "doc_type", "doc_amount")
        .join(lot_counts, DOCUMENT_ID, "left")
        .join(name_counts, DOCUMENT_ID, "left")
        .join(
            revised_ids.distinct().withColumn("revised_later", F.lit(True)),
            DOCUMENT_ID,
            "left",
        )
        .fillna({"lots": 0, "names": 0, "revised_later": False})
    )


def count_per_delivery(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, new documents and redelivered documents per table and delivery.

    A table gets zero counts for deliveries that appear only in other tables.
    """
    all_rows = union_all(
        table.select(F.lit(name).alias("table_name"), DOCUMENT_ID, VERSION_COLUMN)
        for name, table in tables.items()
    )
    versions = all_rows.groupBy("table_name", DOCUMENT_ID, VERSION_COLUMN).count()
    first_version = F.min(VERSION_COLUMN).over(
        Window.partitionBy("table_name", DOCUMENT_ID)
    )
    flagged_versions = versions.withColumn(
        "is_new", F.col(VERSION_COLUMN) == first_version
    )
    metrics = F.struct(
        F.sum("count").alias("row_count"),
        F.count_if("is_new").alias("new_documents"),
        F.count_if(~F.col("is_new")).alias("redelivered_documents"),
    )
    deliveries = (
        flagged_versions.groupBy("table_name", VERSION_COLUMN)
        .agg(metrics.alias("figures"))
        .groupBy(VERSION_COLUMN)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("table_name", "figures"))).alias(
                "seen"
            )
        )
    )
    table_deliveries = deliveries.withColumn(
        "table_name", F.explode(F.lit(list(tables)))
    )
    with_metrics = table_deliveries.withColumn(
        "figures", F.try_element_at("seen", "table_name")
    )
    return with_metrics.select("table_name", VERSION_COLUMN, "figures.*").fillna(0)


def _version_window() -> WindowSpec:
    return Window.partitionBy(DOCUMENT_ID).orderBy(VERSION_COLUMN)


@job
def master_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of real-property documents as an SCD Type 2 table."""
    history = build_version_periods(read_table(spark, data_dir, "real_master")).select(
        *(
            DOCUMENT_ID,
            "version_no",
            F.col(VERSION_COLUMN).alias("valid_from"),
            "valid_to",
            "is_current",
        ),
        *("doc_type", "doc_amount", "recorded_filed"),
    )
    return StoredTable(
        resolve_output_folder(spark, output_dir) / "real_master_history"
    ).replace(history)


@job
def master_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that were corrected between consecutive versions of a document."""
    return find_corrected_fields(read_table(spark, data_dir, "real_master"))


@job
def party_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parties added to or removed from a document when it was redelivered."""
    return find_corrected_parties(read_table(spark, data_dir, "real_parties"))


@job
def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's deliveries to help detect incomplete or fully duplicated ones."""
    tables = {
        name: read_versioned_table(spark, data_dir, name) for name in VERSIONED_TABLES
    }
    return count_per_delivery(tables)


@job
def documents_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2013, 6, 30)
) -> DataFrame:
    """Return a snapshot of every document as of ``day``, to reproduce historical results."""
    return summarise_as_of(read_history(spark, data_dir), day)
