"""Recording volumes, amount distributions and buyer origins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.jobs import job
from deedmill.operators.frames import with_subtotals
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import select_code_list, read_code_lists, read_records

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def aggregate_by_class(documents: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count documents and sum positive amounts by class, borough and year, with all subtotals.

    ``level`` is the number of dimensions that a row is grouped by.
    """
    classes = select_code_list(
        code_lists,
        "document_control",
        code="doc_type",
        class_code_description="doc_class",
    )
    dimensions = ["doc_class", "borough", "year"]
    amount = F.when(F.col("doc_amount") > 0, F.col("doc_amount")).otherwise(0.0)
    base_totals = (
        documents.join(classes, "doc_type", "left")
        .fillna({"doc_class": "UNKNOWN"})
        .groupBy("doc_class", "borough", F.year("recorded_filed").alias("year"))
        .agg(F.count("*").alias("documents"), F.sum(amount).alias("amount"))
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("documents", "amount")
    )
    totals = with_subtotals(base_totals, dimensions, *sums)
    return totals.select("level", *dimensions, "documents", "amount")


def estimate_amount_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate quantiles of positive amounts by type and borough, using mergeable sketches."""
    estimates = F.percentile_approx(
        "doc_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    priced_docs = documents.filter("doc_amount > 0")
    return priced_docs.groupBy("doc_type", "borough").agg(
        F.count("*").alias("documents"), *quantile_columns
    )


def count_by_origin(records: Records, code_lists: DataFrame) -> DataFrame:
    """Count deeds by year and buyer country and state. A deed counts once per distinct origin."""
    year = F.year("recorded_filed").alias("year")
    origins = materialize(
        records.buyers()
        .select(DOCUMENT_ID, year, "country", "state")
        .fillna("")
        .distinct()
    )
    by_origin = origins.groupBy("year", "country", "state").agg(
        F.count("*").alias("deeds")
    )
    by_year = origins.groupBy("year").agg(
        F.count_distinct(DOCUMENT_ID).alias("all_deeds")
    )
    countries = select_code_list(
        code_lists, "country", code="country", description="country_name"
    )
    states = select_code_list(
        code_lists, "states", code="state", description="state_name"
    )
    share = (F.col("deeds") / F.col("all_deeds")).alias("share")
    return (
        by_origin.join(by_year, "year")
        .join(countries, "country", "left")
        .join(states, "state", "left")
        .select(
            "year", "country", "state", "country_name", "state_name", "deeds", share
        )
    )


@job
def recording_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total documents and amounts by document class, borough and year, with subtotals."""
    documents = read_records(spark, data_dir).documents()
    return aggregate_by_class(documents, read_code_lists(spark, data_dir))


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per document type and borough."""
    return estimate_amount_quantiles(read_records(spark, data_dir).documents())


@job
def buyer_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by year and by the buyer's country and state."""
    return count_by_origin(
        read_records(spark, data_dir), read_code_lists(spark, data_dir)
    )
