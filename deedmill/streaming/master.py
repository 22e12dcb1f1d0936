"""Tables maintained from the stream of document versions: the latest master and monthly totals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

from deedmill.functions.dates import format_month
from deedmill.jobs import job
from deedmill.operators.frames import union_all
from deedmill.operators.versions import get_latest_row_per_document
from deedmill.sources.locations import Location
from deedmill.sources.schemas import DOCUMENT_ID, VERSION_COLUMN
from deedmill.sources.scratch import materialize, resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.streaming.runner import (
    run_until_caught_up,
    build_merge_writer,
    read_stream,
)

# Sum amounts as decimals so that retractions leave no rounding error. No decimal type covers the
# range of a double, so amounts are bucketed by magnitude and scaled by a power of 1e10.
_MONEY = DecimalType(38, 15)
_DIGITS_PER_MAGNITUDE = 10
_MIN_MAGNITUDE = -32
_TOTALS_SCHEMA = (
    StructType()
    .add("month", StringType())
    .add("doc_type", StringType())
    .add("magnitude", LongType())
    .add("documents", LongType())
    .add("amount", _MONEY)
)


def build_latest_version_writer(
    versions: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Build a writer that upserts the latest row of each document into ``table``.

    Streaming state tracks each document's latest version and the batch it first arrived in. Each
    batch therefore writes only the documents it changes, without reading the table, and outdated
    or duplicate versions write nothing. Replaying a batch is idempotent.
    """
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    batch_time = F.unix_micros(F.current_timestamp())
    incoming = versions.select(F.struct("*").alias("row"), batch_time.alias("since"))
    latest_expr = F.max_by(
        F.struct("row", "since"),
        F.struct(F.col("row")[VERSION_COLUMN], -F.col("since")),
    )
    latest = incoming.groupBy(F.col("row")[DOCUMENT_ID]).agg(
        latest_expr.alias("newest")
    )
    updates = latest.filter(F.col("newest.since") == batch_time).select("newest.row.*")
    writer = build_merge_writer(
        updates, table.folder, lambda batch_df, _: table.upsert(batch_df)
    )
    return writer.outputMode("update")


@dataclass(frozen=True)
class MonthlyTotals:
    """Stored monthly aggregates, plus the version of each document that they include."""

    folder: Location

    @property
    def totals(self) -> StoredTable:
        return StoredTable(self.folder / "totals")

    @property
    def counted(self) -> StoredTable:
        return StoredTable(self.folder / "counted")

    def writer(self, versions: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the totals from a stream of master rows."""
        return build_merge_writer(versions, self.folder, self.apply)

    def apply(self, versions: DataFrame, batch_id: int) -> None:
        """Add a batch's newer versions to the totals and retract the versions they supersede.

        The totals are written first, labeled with the batch ID. If the job fails between the two
        writes, the replayed batch detects that ID and performs only the second write.
        """
        is_positive = F.col("doc_amount") > 0
        magnitude = F.floor(F.log10("doc_amount") / _DIGITS_PER_MAGNITUDE)
        magnitude = F.when(
            is_positive, F.greatest(magnitude, F.lit(_MIN_MAGNITUDE))
        ).otherwise(0)
        amount = F.when(
            is_positive, F.col("doc_amount") / _magnitude_scale(magnitude)
        ).otherwise(0)
        contributions = versions.select(
            *(
                DOCUMENT_ID,
                VERSION_COLUMN,
                format_month("recorded_filed").alias("month"),
                "doc_type",
            ),
            *(magnitude.alias("magnitude"), amount.cast(_MONEY).alias("amount")),
        )
        incoming = materialize(get_latest_row_per_document(contributions))
        existing = self.counted.read_or_empty(incoming.schema).join(
            incoming, DOCUMENT_ID, "left_semi"
        )
        if self.counted.exists():
            existing = materialize(existing)
            existing_versions = existing.select(
                DOCUMENT_ID, F.col(VERSION_COLUMN).alias("known")
            )
            is_newer = F.col("known").isNull() | (
                F.col(VERSION_COLUMN) > F.col("known")
            )
            incoming = (
                incoming.join(existing_versions, DOCUMENT_ID, "left")
                .filter(is_newer)
                .drop("known")
            )
            existing = existing.join(incoming, DOCUMENT_ID, "left_semi")

        if self.totals.label() != str(batch_id):
            group_keys = ["month", "doc_type", "magnitude"]
            totals_and_deltas = [
                self.totals.read_or_empty(_TOTALS_SCHEMA),
                incoming.selectExpr(*group_keys, "1 AS documents", "amount"),
                existing.selectExpr(
                    *group_keys, "-1 AS documents", "-amount AS amount"
                ),
            ]
            sums = (F.sum(name).alias(name) for name in ("documents", "amount"))
            totals = union_all(totals_and_deltas).groupBy(group_keys).agg(*sums)
            self.totals.replace(totals.filter("documents > 0"), label=str(batch_id))
        self.counted.upsert(incoming)

    def read(self) -> DataFrame:
        """Return the document count and sum of positive amounts by recording month and type."""
        amount = F.col("amount").cast("double") * _magnitude_scale(F.col("magnitude"))
        grouped = self.totals.read_or_empty(_TOTALS_SCHEMA).groupBy("month", "doc_type")
        return grouped.agg(
            F.sum("documents").alias("documents"), F.sum(amount).alias("amount")
        )


def _magnitude_scale(magnitude: Column) -> Column:
    return F.pow(10.0, magnitude * _DIGITS_PER_MAGNITUDE)


@job
def stream_latest_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest real-property master table from a stream of document versions."""
    versions = read_stream(spark, data_dir, "real_master", files_per_batch)
    table = StoredTable(
        resolve_output_folder(spark, output_dir) / "streamed_latest_master"
    )
    run_until_caught_up(spark, build_latest_version_writer(versions, table))
    return table.read_or_empty(versions.schema)


@job
def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly document counts and amounts, retracting superseded versions."""
    totals = MonthlyTotals(resolve_output_folder(spark, output_dir) / "monthly_totals")
    run_until_caught_up(
        spark,
        totals.writer(read_stream(spark, data_dir, "real_master", files_per_batch)),
    )
    return totals.read()
