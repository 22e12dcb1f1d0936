"""Mortgage originations, assignments, current holders and satisfaction status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedmill.functions.text import empty_to_null, is_non_empty
from deedmill.jobs import job
from deedmill.operators.frames import top_per_group
from deedmill.operators.pagerank import pagerank
from deedmill.operators.skew import lookup, join_many_to_many
from deedmill.operators.versions import aggregate_current_rows
from deedmill.plans.lending.citations import aggregate_citing_documents
from deedmill.sources.records import (
    ASSIGNMENT,
    GRANTEE,
    GRANTOR,
    MORTGAGE,
    SATISFACTION,
    Records,
)
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_records


def track_mortgage_status(records: Records) -> DataFrame:
    """Return each mortgage with its satisfaction date, assignment count and current holder.

    The holder is the alphabetically first grantee of the latest assignment, or of the mortgage
    itself if it was never assigned.
    """
    is_assignment = F.col("doc_type") == ASSIGNMENT
    mortgages = aggregate_citing_documents(
        records,
        records.documents(MORTGAGE),
        records.documents(ASSIGNMENT, SATISFACTION).select(
            DOCUMENT_ID, "doc_type", "recorded_filed"
        ),
        satisfied_on=(F.min, F.when(~is_assignment, F.col("recorded_filed"))),
        assignments=(F.sum, is_assignment.cast("int")),
        newest=(F.max, F.when(is_assignment, F.struct("recorded_filed", DOCUMENT_ID))),
    ).withColumn("held_under", F.coalesce(F.col("newest")[DOCUMENT_ID], DOCUMENT_ID))
    grantee = F.when(F.col("party_type") == GRANTEE, empty_to_null("name"))
    holders = aggregate_current_rows(records.parties, F.min(grantee)).toDF(
        "held_under", "holder"
    )
    return (
        lookup(mortgages, holders, ["held_under"], "left")
        .select(
            DOCUMENT_ID,
            "recorded_filed",
            "doc_amount",
            "satisfied_on",
            "assignments",
            "holder",
        )
        .fillna({"assignments": 0})
    )


def with_satisfaction(records: Records) -> DataFrame:
    """Return each mortgage's master row, with ``satisfied_on`` set if a satisfaction cites it."""
    return aggregate_citing_documents(
        records,
        records.documents(MORTGAGE),
        records.documents(SATISFACTION).select(DOCUMENT_ID, "recorded_filed"),
        satisfied_on=(F.min, F.col("recorded_filed")),
    )


def summarise_open_mortgages(records: Records) -> DataFrame:
    """Aggregate open mortgages (those not cited by any satisfaction) by lot.

    ``secured`` counts a mortgage in full on each of its lots, reflecting a buyer's exposure.
    ``apportioned`` splits it evenly, so that it is additive across lots. ``is_unknown_lot`` flags
    rows with block or lot 0, which combine the mortgages of unidentified properties.
    """
    open_mortgages = with_satisfaction(records).filter(F.col("satisfied_on").isNull())
    amount = F.greatest("doc_amount", F.lit(0.0)).alias("amount")
    mortgage_lots = materialize(
        records.lots_of(open_mortgages.select(DOCUMENT_ID, "recorded_filed", amount))
    )
    with_lot_counts = lookup(
        mortgage_lots, mortgage_lots.groupBy(DOCUMENT_ID).count(), [DOCUMENT_ID]
    )
    return with_lot_counts.groupBy(LOT_KEYS).agg(
        F.count("*").alias("open_mortgages"),
        F.sum("amount").alias("secured"),
        F.sum(F.col("amount") / F.col("count")).alias("apportioned"),
        F.min("recorded_filed").alias("oldest_recorded"),
        ((F.col("block") == 0) | (F.col("lot") == 0)).alias("is_unknown_lot"),
    )


def rank_lenders(records: Records, top: int) -> DataFrame:
    """Return the ``top`` lenders per borough and year. Joint lenders are each credited in full."""
    group_keys = ["borough", "year"]
    mortgages = records.documents(MORTGAGE).select(
        DOCUMENT_ID, "borough", F.year("recorded_filed").alias("year"), "doc_amount"
    )
    lender_totals = (
        records.names_of(mortgages, GRANTEE)
        .groupBy(*group_keys, "name")
        .agg(F.count("*").alias("mortgages"), F.sum("doc_amount").alias("amount"))
        .fillna({"amount": 0})
    )
    top_lenders = top_per_group(
        lender_totals, group_keys, [F.desc("mortgages"), "name"], top, "position"
    )
    share = (F.col("mortgages") / F.col("count")).alias("share")
    return top_lenders.join(mortgages.groupBy(group_keys).count(), group_keys).select(
        *group_keys, "position", "name", "mortgages", "amount", share
    )


def transfers(records: Records) -> DataFrame:
    """Return assignment counts and date ranges per assignor and assignee, where the two differ."""
    assignments = records.documents(ASSIGNMENT).select(DOCUMENT_ID, "recorded_filed")
    parties = records.parties_of(assignments, GRANTOR, GRANTEE).filter(
        is_non_empty("name")
    )
    distinct_parties = materialize(
        parties.select(*assignments.columns, "party_type", "name").distinct()
    )
    is_assignor = F.col("party_type") == GRANTOR
    assignors = distinct_parties.filter(is_assignor).select(
        *assignments.columns, F.col("name").alias("assignor")
    )
    assignees = distinct_parties.filter(~is_assignor).select(
        DOCUMENT_ID, F.col("name").alias("assignee")
    )
    return (
        join_many_to_many(assignors, assignees, [DOCUMENT_ID])
        .filter("assignor <> assignee")
        .groupBy("assignor", "assignee")
        .agg(
            F.count("*").alias("transfers"),
            F.min("recorded_filed").alias("first_recorded"),
            F.max("recorded_filed").alias("last_recorded"),
        )
    )


@job
def mortgage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mortgage's satisfaction date, assignment count and current holder."""
    return track_mortgage_status(read_records(spark, data_dir))


@job
def lot_encumbrances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the unsatisfied mortgages on each lot, which a title search has to clear."""
    return summarise_open_mortgages(read_records(spark, data_dir))


@job
def lender_rankings(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the top lenders by mortgage count per borough and year, with their market share."""
    return rank_lenders(read_records(spark, data_dir), top)


@job
def assignment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross and net mortgage transfers between each pair of lenders."""
    party_columns = ("assignor", "assignee")
    pair_total = F.sum("transfers").over(
        Window.partitionBy(F.least(*party_columns), F.greatest(*party_columns))
    )
    reverse_transfers = pair_total - F.col("transfers")
    net_transfers = (F.col("transfers") - reverse_transfers).alias("net_transfers")
    flows = transfers(read_records(spark, data_dir))
    return flows.select(
        *party_columns, "transfers", net_transfers, "first_recorded", "last_recorded"
    )


@job
def lender_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lenders by weighted PageRank over the mortgage assignment graph."""
    flows = transfers(read_records(spark, data_dir))
    edges = flows.selectExpr(
        "assignor AS node", "assignee AS target", "transfers AS weight"
    )
    return pagerank(edges).toDF("name", "received", "given", "score")
