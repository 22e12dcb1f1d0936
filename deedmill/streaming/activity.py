"""Sessionize each lot's documents into bursts, such as a sale with its loans and releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from deedmill.functions.dates import epoch_day
from deedmill.jobs import job
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, VERSION_COLUMN
from deedmill.sources.scratch import materialize, resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import read_table
from deedmill.streaming.runner import (
    run_until_caught_up,
    build_merge_writer,
    read_stream,
)

_BURST_COLUMNS = (
    "borough bigint, block bigint, lot bigint, "
    "first_recorded timestamp_ntz, last_recorded timestamp_ntz, documents bigint"
)


def merge_bursts(bursts: DataFrame, gap_days: int) -> DataFrame:
    """Merge each lot's bursts that overlap or are at most ``gap_days`` apart."""
    lot_window = Window.partitionBy(LOT_KEYS).orderBy("first_recorded", "last_recorded")
    max_prev_end = F.max(epoch_day("last_recorded")).over(
        lot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bursts.withColumn(
        "after_gap", epoch_day("first_recorded") - max_prev_end > gap_days
    )
    with_burst_id = flagged.withColumn(
        "burst", F.count_if("after_gap").over(lot_window)
    )
    merged = with_burst_id.groupBy(*LOT_KEYS, "burst").agg(
        F.min("first_recorded").alias("first_recorded"),
        F.max("last_recorded").alias("last_recorded"),
        F.sum("documents").alias("documents"),
    )
    return merged.drop("burst")


def extend_bursts(table: StoredTable, events: DataFrame, gap_days: int) -> DataFrame:
    """Merge new ``events`` with the bursts in ``table`` and return all bursts of the affected lots.

    Events are pre-aggregated by lot and day, so even a heavily skewed lot contributes at most one
    new row per day to the merge.
    """
    day = F.col("recorded_filed")
    daily_counts = materialize(
        events.groupBy(
            *LOT_KEYS, day.alias("first_recorded"), day.alias("last_recorded")
        ).agg(F.count("*").alias("documents"))
    )
    existing = table.read_or_empty(daily_counts.schema).join(
        daily_counts, LOT_KEYS, "left_semi"
    )
    return merge_bursts(daily_counts.unionByName(existing), gap_days)


def build_burst_writer(
    legals: DataFrame, master: DataFrame, table: StoredTable, gap_days: int
) -> DataStreamWriter:
    """Build a writer that updates ``table`` from streamed lot records and static master dates.

    Spark's session windows cannot update a result without a watermark, so streaming state is used
    only to deduplicate events, and the bursts are merged in the table.
    """
    recording_dates = materialize(
        master.groupBy(DOCUMENT_ID).agg(
            F.max_by("recorded_filed", VERSION_COLUMN).alias("recorded_filed")
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume even a replayed batch, because that is what commits the streaming state.
        events = materialize(batch_df).join(recording_dates, DOCUMENT_ID)
        if table.label() != str(batch_id):
            table.upsert(extend_bursts(table, events, gap_days), label=str(batch_id))

    return build_merge_writer(
        legals.select(*LOT_KEYS, DOCUMENT_ID).distinct(), table.folder, upsert_batch
    )


@job
def stream_lot_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_days: int = 30,
) -> DataFrame:
    """Sessionize each lot's streamed documents into bursts; late data may merge two bursts."""
    legals = read_stream(spark, data_dir, "real_legals", files_per_batch)
    master = read_table(spark, data_dir, "real_master")
    table = StoredTable(
        resolve_output_folder(spark, output_dir) / "lot_activity", keys=LOT_KEYS
    )
    run_until_caught_up(spark, build_burst_writer(legals, master, table, gap_days))
    return table.read_or_empty(StructType.fromDDL(_BURST_COLUMNS))
