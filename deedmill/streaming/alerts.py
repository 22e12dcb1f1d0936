"""Alerts for a watched name, from a stream-stream join of master and party rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.jobs import job
from deedmill.plans.search.lookups import EXAMPLE_NAME
from deedmill.sources.records import MORTGAGE
from deedmill.sources.schemas import DOCUMENT_ID, VERSION_COLUMN
from deedmill.sources.scratch import resolve_output_folder
from deedmill.streaming.runner import (
    build_append_writer,
    run_until_caught_up,
    read_stream,
)


def match_watched_name(
    master: DataFrame, parties: DataFrame, name: str, doc_type: str
) -> DataFrame:
    """Return one row per ``doc_type`` document version and party whose name contains ``name``.

    Both sides are filtered and deduplicated first, so the join state holds no duplicates and the
    output needs no further deduplication.
    """
    join_keys = [DOCUMENT_ID, VERSION_COLUMN]
    matches = parties.filter(F.col("name").contains(name)).select(
        *join_keys, "party_type", "name"
    )
    documents = master.filter(F.col("doc_type") == doc_type).select(
        *join_keys, "recorded_filed", "doc_amount"
    )
    return matches.distinct().join(documents.dropDuplicates(join_keys), join_keys)


@job
def stream_name_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    name: str = EXAMPLE_NAME,
    doc_type: str = MORTGAGE,
) -> DataFrame:
    """Append an alert whenever a watched name appears on a document of a given type.

    Each combination of name and document type needs its own output directory.
    """
    master = read_stream(spark, data_dir, "real_master", files_per_batch)
    parties = read_stream(spark, data_dir, "real_parties", files_per_batch)
    alerts = match_watched_name(master, parties, name, doc_type)
    target = resolve_output_folder(spark, output_dir) / "name_alerts"
    run_until_caught_up(spark, build_append_writer(alerts, target))
    return spark.read.schema(alerts.schema).parquet(target.path)
