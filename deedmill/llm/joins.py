"""Helpers for joining annotations back to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.llm.bloom import BloomFilter
from deedmill.operators.components import with_component
from deedmill.operators.frames import union_all
from deedmill.operators.skew import lookup
from deedmill.sources.scratch import materialize, materialize_with_count

BROADCAST_ROWS_CONF = "spark.deedmill.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast row limit for narrow tables (a few numeric columns)."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to a larger table.

    The table is broadcast only if its row count is within the session's limit. Otherwise the join
    falls back to a shuffle join with the same result.
    """
    lookup_df, count = materialize_with_count(df)
    return F.broadcast(lookup_df) if count <= get_broadcast_limit(df) else lookup_df


def join_annotations(docs: DataFrame, annotations: DataFrame, key: str) -> DataFrame:
    """Left-join sparse, narrow ``annotations`` to ``docs`` without shuffling the whole corpus.

    Annotations are broadcast if within the row limit. Otherwise a Bloom filter of their keys is
    broadcast, and only matching documents are shuffled. ``key`` is cast to its type in ``docs``.
    """
    typed_df = annotations.withColumn(
        key, F.col(key).try_cast(docs.schema[key].dataType.simpleString())
    )
    lookup_df, count = materialize_with_count(typed_df)
    limit = get_broadcast_limit(docs)
    if count <= limit:
        return docs.join(F.broadcast(lookup_df), key, "left")
    unmatched_df, candidates_df = BloomFilter.build(
        lookup_df, F.col(key), count, limit
    ).split(docs, F.col(key))
    return union_all([candidates_df.join(lookup_df, key, "left"), unmatched_df])


def with_duplicate_groups(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` (minimum ``id``) and ``group_size`` (row count) per connected component.

    Rows are connected if they share a ``node_col`` value or a path in ``edges`` joins their nodes.
    Also adds ``component``, which identifies each group even when ids are null or duplicated.
    """
    labelled_df = materialize(with_component(df, node_col, edges))
    group_stats = labelled_df.groupBy("component").agg(
        F.min("id").alias("component_id"), F.count("*").alias("group_size")
    )
    return lookup(labelled_df, group_stats, ["component"])
