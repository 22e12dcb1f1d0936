"""Personal-property filings: financing statements and tax liens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import empty_to_null
from deedmill.jobs import job
from deedmill.plans.lending.citations import aggregate_citing_documents
from deedmill.sources.records import (
    AMENDMENT,
    CONTINUATION,
    FINANCING_STATEMENT,
    GRANTOR,
    LIEN_RELEASE,
    TAX_LIEN,
    TERMINATION,
    Records,
)
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS
from deedmill.sources.tables import select_code_list, read_code_lists, read_records


def track_filing_status(records: Records) -> DataFrame:
    """Derive the status of each financing statement and tax lien from the documents citing it."""
    doc_type = F.col("doc_type")
    follow_up_filings = records.documents(
        CONTINUATION, AMENDMENT, TERMINATION, LIEN_RELEASE
    )
    filings = aggregate_citing_documents(
        records,
        records.documents(FINANCING_STATEMENT, TAX_LIEN),
        follow_up_filings.select(DOCUMENT_ID, "doc_type", "recorded_filed"),
        continuations=(F.sum, (doc_type == CONTINUATION).cast("int")),
        amendments=(F.sum, (doc_type == AMENDMENT).cast("int")),
        ended_on=(
            F.min,
            F.when(doc_type.isin(TERMINATION, LIEN_RELEASE), F.col("recorded_filed")),
        ),
    )
    status = (
        F.when(F.col("ended_on").isNull(), "open").otherwise("ended").alias("status")
    )
    return filings.select(
        DOCUMENT_ID,
        "doc_type",
        "recorded_filed",
        "continuations",
        "amendments",
        "ended_on",
        status,
    ).fillna(0)


def summarise_collateral(records: Records, code_lists: DataFrame) -> DataFrame:
    """Aggregate filings, amounts, lots and debtors by year and collateral type.

    Lots and debtors are aggregated separately, so that join fan-out does not inflate the amounts.
    """
    group_keys = ["year", "collateral"]
    filings = records.documents().select(
        DOCUMENT_ID,
        F.year("recorded_filed").alias("year"),
        F.coalesce("collateral", F.lit("")).alias("collateral"),
        "doc_amount",
    )
    totals = filings.groupBy(group_keys).agg(
        F.count("*").alias("filings"), F.sum("doc_amount").alias("amount")
    )
    lots = records.legals_of(filings).groupBy(group_keys)
    debtors = records.parties_of(filings, GRANTOR).groupBy(group_keys)
    descriptions = select_code_list(
        code_lists,
        "ucc_collateral",
        code="collateral",
        description="collateral_description",
    )
    return (
        totals.join(
            lots.agg(F.count_distinct(*LOT_KEYS).alias("lots")), group_keys, "left"
        )
        .join(
            debtors.agg(F.count_distinct(empty_to_null("name")).alias("debtors")),
            group_keys,
            "left",
        )
        .join(descriptions, "collateral", "left")
        .select(
            *group_keys,
            "collateral_description",
            "filings",
            "amount",
            "lots",
            "debtors"
        )
        .fillna(0)
    )


@job
def personal_filing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each financing statement and tax lien to its termination or release."""
    return track_filing_status(read_records(spark, data_dir, "personal"))


@job
def filings_by_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise personal-property filings by year and collateral type."""
    records = read_records(spark, data_dir, "personal")
    return summarise_collateral(records, read_code_lists(spark, data_dir))
