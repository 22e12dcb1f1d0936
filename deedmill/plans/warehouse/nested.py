"""Denormalized tables with one row per document and child rows aggregated into arrays or text.

Superseded versions and duplicates are excluded so they do not inflate the arrays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import empty_to_null, is_non_empty
from deedmill.jobs import job
from deedmill.operators.versions import current_rows
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, VERSION_COLUMN
from deedmill.sources.scratch import resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import read_records, read_remarks


def nest_documents(records: Records) -> DataFrame:
    """Return each document with sorted arrays of distinct lots, parties and cited document ids."""
    current = records.current()
    array_specs = {
        "lots": (current.legals, F.struct(*LOT_KEYS)),
        "parties": (current.parties, F.struct("party_type", "name")),
        "cited_ids": (current.references, empty_to_null("reference_by_doc_id")),
    }
    nested = records.documents().select(
        DOCUMENT_ID, "doc_type", "doc_amount", "recorded_filed"
    )
    for name, (child_df, element) in array_specs.items():
        aggregated = child_df.groupBy(DOCUMENT_ID).agg(_sorted_set(element).alias(name))
        nested = nested.join(aggregated, DOCUMENT_ID, "left")
    return nested.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_specs}
    )


def assemble_remarks(remarks: DataFrame) -> DataFrame:
    """Concatenate each document's latest remark lines into a single string.

    Line numbers are strings. Numeric ones sort by value, and non-numeric ones sort last.
    """
    raw_number = F.col("remark_line_nbr")
    number = F.when(raw_number.rlike(r"\A[0-9]{1,9}\z"), raw_number.try_cast("int"))
    line = F.struct(
        number.isNull().alias("odd"),
        number.alias("number"),
        raw_number,
        "remark_text_line",
    )
    keys = ["doc_group", DOCUMENT_ID]
    latest_remarks = (
        current_rows(remarks, keys)
        .groupBy(*keys, VERSION_COLUMN)
        .agg(
            _sorted_set(F.when(is_non_empty("remark_text_line"), line))[
                "remark_text_line"
            ].alias("lines")
        )
    )
    return latest_remarks.select(
        *keys,
        VERSION_COLUMN,
        F.size("lines").cast("bigint").alias("line_count"),
        F.when(F.size("lines") > 0, F.array_join("lines", " ")).alias("remarks"),
    )


def _sorted_set(column: Column) -> Column:
    return F.sort_array(F.collect_set(column))


@job
def nested_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per real-property document, so amounts sum without double counting."""
    table = StoredTable(resolve_output_folder(spark, output_dir) / "real_nested")
    return table.replace(nest_documents(read_records(spark, data_dir)))


@job
def document_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's latest remark lines into readable text."""
    return assemble_remarks(read_remarks(spark, data_dir))
