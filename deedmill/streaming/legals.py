"""Streaming ingestion of lot records from raw landed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.jobs import job
from deedmill.plans.ingest.loading import typed_rows
from deedmill.plans.ingest.quarantine import QUARANTINE_COLUMNS, validate_lines
from deedmill.sources.schemas import EXPORT_FILES
from deedmill.sources.scratch import resolve_output_folder
from deedmill.streaming.runner import (
    build_append_writer,
    run_until_caught_up,
    read_stream,
)


def split_valid_and_rejected_lines(
    lines: DataFrame, file_name: str
) -> tuple[DataFrame, DataFrame]:
    """Split the lines of one export file into typed rows and rejected lines.

    A stream never sees a complete file, so no bad-record threshold applies.
    """
    schema = EXPORT_FILES[file_name]
    validated = validate_lines(
        lines.filter(F.col("file_name") == file_name), {file_name: schema}
    )
    is_valid = F.col("reason").isNull()
    valid_df = typed_rows(
        validated.filter(is_valid), "repaired", schema, "fetched_on", "line_no"
    )
    return valid_df, validated.filter(~is_valid).select(QUARANTINE_COLUMNS)


@job
def stream_load_legals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean, validate and append incoming real-property lot records; quarantine invalid lines."""
    lines = read_stream(spark, data_dir, "landed_lines", files_per_batch)
    valid_df, rejected_df = split_valid_and_rejected_lines(lines, "real/legals.csv")
    output = resolve_output_folder(spark, output_dir)
    target = output / "streamed_legals"
    quarantine = output / "streamed_legals_quarantine"
    run_until_caught_up(
        spark,
        build_append_writer(valid_df, target),
        build_append_writer(rejected_df, quarantine),
    )
    return spark.read.schema(valid_df.schema).parquet(target.path)
