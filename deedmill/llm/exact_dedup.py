"""Exact deduplication with a two-pass Bloom prefilter, implemented with DataFrame functions only.

The first pass inserts the hash of every text into a counting Bloom filter and keeps the bits that
were hit more than once. The second pass probes those bits for every row. A duplicated text hits all
of its bits at least twice, so a row that misses any bit is guaranteed unique and skips
deduplication. Only the remaining candidates (true duplicates plus about 0.1% false positives) are
shuffled and compared by SHA-256.

The filter grows with the number of duplicates rather than the corpus size, and is folded to fit the
session's broadcast limit. At any scale, the second pass therefore needs no shuffle, and each text
is shuffled at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.llm.bloom import BloomFilter
from deedmill.llm.joins import get_broadcast_limit
from deedmill.llm.texts import text_or_empty
from deedmill.operators.frames import first_per_group
from deedmill.operators.skew import lookup
from deedmill.sources.scratch import materialize_with_count


def mark_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group rows by identical text and mark the row with the largest ``key`` in each as kept.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per input
    row. Other input columns are ignored. Null text is treated as empty, and null keys rank lowest.
    Exactly one row per group is ``kept``, even if the largest key is duplicated.
    """
    digests_df, row_count = materialize_with_count(
        docs.select(
            F.col(key).alias("id"),
            F.monotonically_increasing_id().alias("position"),
            F.sha2(text_or_empty(text), 256).alias("text_sha256"),
        )
    )
    unique_df, candidates_df = split_duplicate_candidates(
        digests_df, F.col("text_sha256"), row_count
    )
    sort_key = F.struct("id", "position")
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    marked_df = lookup(candidates_df, groups_df, ["text_sha256"]).unionByName(
        unique_df.withColumns({"keeper": sort_key, "group_size": F.lit(1).cast("long")})
    )
    return marked_df.select(
        F.col("id").alias(key),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("position") == F.col("keeper.position")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows ``mark_exact_duplicates`` keeps, with all columns regardless of name."""
    wrapped_df = docs.select(F.struct("*").alias("row"))
    content = text_or_empty(F.col("row")[text])
    unique_df, candidates_df = split_duplicate_candidates(
        wrapped_df, content, docs.count()
    )
    deduplicated_df = first_per_group(
        candidates_df.withColumn("digest", F.sha2(content, 256)),
        ["digest"],
        [F.col("row")[key].desc_nulls_last()],
    )
    return unique_df.unionByName(deduplicated_df.drop("digest")).select("row.*")


def split_duplicate_candidates(
    df: DataFrame, value: Column, expected_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``value`` is guaranteed unique and duplicate candidates.

    ``expected_rows`` sizes the Bloom filter. An underestimate only produces more candidates.
    """
    bloom_filter = BloomFilter.build(
        df, value, expected_rows, get_broadcast_limit(df), min_hits=2
    )
    return bloom_filter.split(df, value)
