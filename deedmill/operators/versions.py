"""Operators for selecting the latest version of each document.

A corrected document is redelivered with a later ``good_through_date`` and its old rows remain.
A very large document is never shuffled into a single task: versions are found by aggregation, and
rows are matched to them with a join whose skewed partitions Spark can split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmill.operators.frames import first_per_group
from deedmill.operators.membership import sparse_lookup
from deedmill.sources.schemas import DOCUMENT_ID, VERSION_COLUMN
from deedmill.sources.scratch import materialize


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str] = (DOCUMENT_ID,), version: str = VERSION_COLUMN
) -> DataFrame:
    """Return the latest version of each key."""
    return rows.groupBy(*keys).agg(F.max(version).alias(version))


def current_rows(
    rows: DataFrame, keys: Sequence[str] = (DOCUMENT_ID,), version: str = VERSION_COLUMN
) -> DataFrame:
    """Return all rows at the latest version of their key, including ties and duplicates.

    Rows with a null key or version are dropped.
    """
    latest_versions = get_latest_versions(rows, keys, version)
    return rows.join(latest_versions, [*keys, version], "left_semi").select(
        *rows.columns
    )


def get_current_rows_minimal_shuffle(rows: DataFrame) -> DataFrame:
    """Return the ``current_rows`` of a stored table, shuffling only corrected documents.

    Use this when the result is written without further processing. It triggers Spark jobs eagerly
    and scans ``rows`` three times.
    """
    versioned = rows.dropna(subset=[DOCUMENT_ID, VERSION_COLUMN])
    version_ranges = versioned.groupBy(DOCUMENT_ID).agg(
        F.min(VERSION_COLUMN).alias("_oldest"), F.max(VERSION_COLUMN).alias("_newest")
    )
    corrected = materialize(version_ranges.filter("_oldest < _newest").drop("_oldest"))
    with_latest = sparse_lookup(versioned, corrected, [DOCUMENT_ID])
    return with_latest.filter(
        F.col(VERSION_COLUMN) == F.coalesce("_newest", VERSION_COLUMN)
    ).select(*rows.columns)


def get_current_rows_single_scan(rows: DataFrame) -> DataFrame:
    """Return the ``current_rows`` in a single scan, for documents known to be small.

    The only shuffle is by document id, so a subsequent join on the id reuses the partitioning.
    """
    latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy(DOCUMENT_ID))
    with_latest = rows.filter(F.col(DOCUMENT_ID).isNotNull()).withColumn(
        "_newest", latest_version
    )
    return with_latest.filter(F.col(VERSION_COLUMN) == F.col("_newest")).drop("_newest")


def get_current_rows_for_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the current rows for ``documents``, adding its columns and dropping the version.

    ``documents`` is joined to the latest versions rather than to ``rows``, so the large table is
    shuffled only once.
    """
    document_versions = get_latest_versions(rows).join(documents, DOCUMENT_ID)
    return rows.join(document_versions, [DOCUMENT_ID, VERSION_COLUMN]).drop(
        VERSION_COLUMN
    )


def get_latest_row_per_document(rows: DataFrame) -> DataFrame:
    """Return the latest row per document, assuming rows of the same version are duplicates."""
    return first_per_group(rows, [DOCUMENT_ID], [F.desc(VERSION_COLUMN)])


def aggregate_current_rows(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each document's current rows in a single scan, without a join."""
    return get_latest_row_per_document(
        rows.groupBy(DOCUMENT_ID, VERSION_COLUMN).agg(*aggregates)
    ).drop(VERSION_COLUMN)
