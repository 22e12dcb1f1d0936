"""Data profiling metrics for assessing the reliability of results derived from the records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.dates import epoch_day
from deedmill.functions.text import is_non_empty
from deedmill.jobs import job
from deedmill.operators.skew import lookup
from deedmill.operators.versions import aggregate_current_rows
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, TAX_LOT_KEYS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_records, read_table


def compute_coverage_by_year(documents: DataFrame) -> DataFrame:
    """Compute the fill rate of commonly missing fields per year and document type."""

    def fill_rate(is_populated: Column) -> Column:
        return F.count_if(is_populated) / F.count("*")

    return documents.groupBy(F.year("recorded_filed").alias("year"), "doc_type").agg(
        F.count("*").alias("documents"),
        fill_rate(F.col("doc_amount") > 0).alias("amount_share"),
        fill_rate(F.col("doc_date").isNotNull()).alias("doc_date_share"),
        fill_rate(is_non_empty("crfn")).alias("crfn_share"),
        fill_rate(F.col("reel_nbr") > 0).alias("reel_share"),
    )


def compute_recording_lag_by_year(documents: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from signing to recording, per borough and year.

    Quantiles are computed from a histogram whose size is bounded by the date range. Negative lags
    are data entry errors; they are counted but excluded from the lag statistics.
    """
    histogram = (
        documents.filter(F.col("doc_date").isNotNull())
        .groupBy(
            "borough",
            F.year("recorded_filed").alias("year"),
            (epoch_day("recorded_filed") - epoch_day("doc_date")).alias("lag"),
        )
        .count()
    )
    valid_lag = F.when(F.col("lag") >= 0, F.col("lag"))
    return histogram.groupBy("borough", "year").agg(
        F.sum("count").alias("documents"),
        F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
            "negative_lags"
        ),
        F.percentile(valid_lag, 0.5, F.col("count")).alias("median_days"),
        F.percentile(valid_lag, 0.9, F.col("count")).alias("p90_days"),
        F.max(valid_lag).alias("max_days"),
    )


def count_flat_rows(records: Records, tax_lots: DataFrame) -> DataFrame:
    """Compute each document's join fan-out from row counts, without building the flat table."""
    tax_lot_counts = tax_lots.groupBy(TAX_LOT_KEYS).count().toDF(*LOT_KEYS, "copies")
    row_count = F.count("*")
    legal_counts = aggregate_current_rows(
        lookup(records.legals, tax_lot_counts.filter("copies > 1"), LOT_KEYS, "left"),
        row_count.alias("legal_rows"),
        F.sum(F.coalesce("copies", F.lit(1))).alias("lot_rows"),
    )
    party_counts = aggregate_current_rows(
        records.parties, row_count.alias("party_rows")
    )
    reference_counts = aggregate_current_rows(
        records.references, row_count.alias("reference_rows")
    )
    counts = aggregate_current_rows(records.master, row_count.alias("master_rows"))
    for child_counts in (legal_counts, party_counts, reference_counts):
        counts = counts.join(child_counts, DOCUMENT_ID, "left")
    fanout = F.col("master_rows")
    for count_col in ("lot_rows", "party_rows", "reference_rows"):
        fanout *= F.coalesce(count_col, F.lit(1))
    return counts.withColumn("flat_rows", fanout).drop("lot_rows").fillna(0)


def find_duplicates(records: Records) -> DataFrame:
    """Find duplicate documents with the same type, signing date, amount and set of lots.

    Lot sets are compared by size and two order-independent 64-bit hashes. These support partial
    aggregation, so neither a lot set nor a duplicate group has to be collected in a single task.
    """
    match_cols = ["doc_type", "doc_date", "doc_amount"]
    eligible_documents = records.documents().filter(
        "doc_date IS NOT NULL AND doc_amount > 0"
    )
    documents = eligible_documents.select(DOCUMENT_ID, "recorded_filed", *match_cols)
    lot_fingerprint = F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(*LOT_KEYS)).alias("by_value"),
        F.bit_xor(F.xxhash64(F.concat_ws("/", *LOT_KEYS))).alias("by_text"),
    )
    hashed_documents = materialize(
        records.lots_of(documents)
        .groupBy(documents.columns)
        .agg(lot_fingerprint.alias("lot_set"))
    )
    dedup_keys = [*match_cols, "lot_set"]
    groups = hashed_documents.groupBy(dedup_keys).agg(
        F.min(F.struct("recorded_filed", DOCUMENT_ID))[DOCUMENT_ID].alias(
            "original_id"
        ),
        F.count("*").alias("group_size"),
    )
    duplicates = lookup(hashed_documents, groups.filter("group_size > 1"), dedup_keys)
    return duplicates.select(DOCUMENT_ID, "recorded_filed", "original_id", "group_size")


@job
def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of amounts, signing dates and filing numbers by year."""
    return compute_coverage_by_year(read_records(spark, data_dir).documents())


@job
def recording_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between signing and recording, by borough and year."""
    return compute_recording_lag_by_year(read_records(spark, data_dir).documents())


@job
def flat_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flat table rows per document, to correct inflated sums and find oversized documents."""
    return count_flat_rows(
        read_records(spark, data_dir), read_table(spark, data_dir, "tax_lots")
    )


@job
def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were recorded more than once under different document ids."""
    return find_duplicates(read_records(spark, data_dir))
