"""Quarantine and recovery of lines rejected during cleaning or loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedmill.functions.csv_fields import line_defect
from deedmill.jobs import job
from deedmill.operators.frames import with_pushdown_barrier
from deedmill.plans.ingest.cleaning import (
    DOUBLED_QUOTE,
    SOUND_START,
    corruption,
    repair_dates,
)
from deedmill.plans.ingest.loading import typed_rows
from deedmill.sources.landing import EXPORT_GROUPS, in_groups, is_header, read_landing
from deedmill.sources.schemas import EXPORT_FILES, PARTIES
from deedmill.sources.scratch import resolve_output_folder
from deedmill.sources.store import StoredTable

QUARANTINE_COLUMNS = ["fetched_on", "file_name", "line_no", "reason", "line_text"]


def validate_lines(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Add the ``repaired`` text and the first rejection ``reason``, if any, to each raw data line.

    ``schemas`` maps each file name to its declared schema. Also supports streaming DataFrames.
    """
    repaired = with_pushdown_barrier(
        lines.filter(~is_header()), "repaired", repair_dates("line_text")
    )
    schema_errors = (
        F.when(F.col("file_name") == file_name, line_defect("repaired", schema))
        for file_name, schema in schemas.items()
    )
    reason = F.coalesce(corruption(F.col("repaired")), *schema_errors)
    return with_pushdown_barrier(repaired, "reason", reason)


def recover_quoted_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return typed rows for lines rejected only for a doubled quote, which is valid CSV escaping."""
    quoted_lines = lines.filter(
        ~is_header() & F.col("line_text").contains(DOUBLED_QUOTE)
    )
    repaired = F.col("repaired")
    recoverable = with_pushdown_barrier(
        quoted_lines, "repaired", repair_dates("line_text")
    ).filter(
        (corruption(repaired) == "doubled_quote")
        & repaired.rlike(SOUND_START)
        & line_defect("repaired", schema).isNull()
    )
    return typed_rows(recoverable, "repaired", schema, "file_name", "line_no")


@job
def quarantine_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every export line rejected by cleaning or loading, unmodified and with its reason."""
    lines = read_landing(spark, data_dir).lines.filter(in_groups(EXPORT_GROUPS))
    rejected = validate_lines(lines, EXPORT_FILES).filter(F.col("reason").isNotNull())
    table = StoredTable(resolve_output_folder(spark, output_dir) / "quarantine")
    return table.replace(rejected.select(QUARANTINE_COLUMNS))


@job
def recover_quoted_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover party records in the latest exports that cleaning drops for an embedded quote."""
    lines = read_landing(spark, data_dir).newest(r"(real|personal)/parties\.csv")
    return recover_quoted_lines(lines, PARTIES)
