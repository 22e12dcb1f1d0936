"""Per-lot document history, ordered by recording date.

The lot key is skewed: a single lot, such as a time-share building, can account for a large share
of all documents. Every plan here uses ``with_running_aggregates``, which splits these hot keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.dates import epoch_day
from deedmill.functions.text import is_non_empty
from deedmill.jobs import job
from deedmill.operators.frames import union_all
from deedmill.operators.overlap import with_overlap
from deedmill.operators.sequences import with_running_aggregates
from deedmill.sources.records import DEEDS, GRANTEE, GRANTOR, MORTGAGE, Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, RECORD_GROUPS
from deedmill.sources.tables import select_code_list, read_code_lists, read_records


def trace_deeds(records: Records) -> DataFrame:
    """Sequence each lot's deeds and flag whether a seller was a buyer on the previous deed."""
    deeds = records.documents(*DEEDS).select(DOCUMENT_ID, "recorded_filed")
    title_chain = with_running_aggregates(
        records.lots_of(deeds),
        LOT_KEYS,
        ["recorded_filed", DOCUMENT_ID],
        sums={"earlier": F.lit(1)},
        lasts={
            "previous_id": F.col(DOCUMENT_ID),
            "previous_day": epoch_day("recorded_filed"),
        },
        sized_like=records.legals,
    )
    link_status = (
        F.when(F.col("previous_id").isNull(), "first")
        .when(F.col("overlap"), "linked")
        .when(~F.col("overlap"), "broken")
        .otherwise("unknown")
    )
    return _with_grantor_overlap(title_chain, "previous_id", records, deeds).select(
        *(*LOT_KEYS, DOCUMENT_ID, "recorded_filed"),
        (F.col("earlier") + 1).alias("position"),
        "previous_id",
        (epoch_day("recorded_filed") - F.col("previous_day")).alias("days_held"),
        link_status.alias("link"),
    )


def find_deeds_in_force(records: Records) -> DataFrame:
    """Find each lot's latest deed as of each mortgage and flag whether a buyer is a borrower."""
    is_mortgage = (F.col("doc_type") == MORTGAGE).alias("is_mortgage")
    documents = records.documents(*DEEDS, MORTGAGE).select(
        DOCUMENT_ID, "recorded_filed", is_mortgage
    )
    is_deed = ~F.col("is_mortgage")
    history = with_running_aggregates(
        records.lots_of(documents),
        LOT_KEYS,
        ["recorded_filed", "is_mortgage", DOCUMENT_ID],
        lasts={
            "deed_id": F.when(is_deed, F.col(DOCUMENT_ID)),
            "deed_recorded": F.when(is_deed, F.col("recorded_filed")),
        },
        sized_like=records.legals,
    )
    return _with_grantor_overlap(
        history.filter("is_mortgage"), "deed_id", records, documents
    ).select(
        F.col(DOCUMENT_ID).alias("mortgage_id"),
        *(*LOT_KEYS, "deed_id", "deed_recorded"),
        F.col("overlap").alias("borrower_is_owner"),
    )


def merge_timelines(
    records_by_group: Mapping[str, Records], code_lists: DataFrame
) -> DataFrame:
    """Union the documents of multiple record groups into a single timeline per lot."""
    events = union_all(
        records.lots_of(
            records.documents().select(DOCUMENT_ID, "doc_type", "recorded_filed")
        ).withColumn("doc_group", F.lit(group))
        for group, records in records_by_group.items()
    )
    timeline = with_running_aggregates(
        events,
        LOT_KEYS,
        ["recorded_filed", "doc_group", DOCUMENT_ID],
        sums={"earlier": F.lit(1)},
        lasts={"previous_day": epoch_day("recorded_filed")},
        sized_like=union_all(records.legals for records in records_by_group.values()),
    )
    doc_types = select_code_list(
        code_lists,
        "document_control",
        code="doc_type",
        description="doc_type_description",
    )
    return timeline.join(doc_types, "doc_type", "left").select(
        *(
            *LOT_KEYS,
            "doc_group",
            DOCUMENT_ID,
            "doc_type",
            "doc_type_description",
            "recorded_filed",
        ),
        (F.col("earlier") + 1).alias("position"),
        (epoch_day("recorded_filed") - F.col("previous_day")).alias(
            "days_since_previous"
        ),
    )


def _with_grantor_overlap(
    df: DataFrame, deed_id_col: str, records: Records, documents: DataFrame
) -> DataFrame:
    """Add ``overlap``: whether a document's grantor is a grantee of the deed in ``deed_id_col``."""
    named_parties = records.parties_of(
        documents.select(DOCUMENT_ID), GRANTOR, GRANTEE
    ).filter(is_non_empty("name"))
    keyed_names = named_parties.select(F.concat("party_type", DOCUMENT_ID), "name")
    return with_overlap(
        df,
        F.concat(F.lit(GRANTOR), DOCUMENT_ID),
        F.concat(F.lit(GRANTEE), deed_id_col),
        keyed_names,
    )


@job
def chain_of_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each lot's deeds and flag those where the seller is not the previous buyer."""
    return trace_deeds(read_records(spark, data_dir))


@job
def owner_at_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deed in force when each lot was mortgaged, and check the borrower against it."""
    return find_deeds_in_force(read_records(spark, data_dir))


@job
def lot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lot's real-property and personal-property documents in recording order."""
    records_by_group = {
        group: read_records(spark, data_dir, group) for group in RECORD_GROUPS
    }
    return merge_timelines(records_by_group, read_code_lists(spark, data_dir))
