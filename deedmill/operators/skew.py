"""Hot key detection and joins that handle data skew."""

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.operators.frames import first_per_group, union_all
from deedmill.sources.scratch import materialize

log = logging.getLogger(__name__)

HOT_KEY_ROWS_CONF = "spark.deedmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 accounts for less than 0.1% of its table's rows.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 1_000
_SALTS_PER_PARTITION = 8
_TARGET_SAMPLE_HITS = 100


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    ``threshold`` is the row count at which a key is hot and defaults to the session setting. Counts
    are estimated from a sample of the key columns. The predicate only affects how work is
    distributed: operators return the same result whichever keys it matches.
    """
    threshold = threshold or get_hot_key_threshold(df)
    fraction = min(1.0, _TARGET_SAMPLE_HITS / threshold)
    sample = df.select(*keys).sample(fraction, seed=0)
    key_sizes = sample.groupBy(F.xxhash64(*keys).alias("key")).agg(
        F.count("*").alias("size")
    )
    return _top_keys_predicate(key_sizes, keys, threshold * fraction)


def detect_join_hot_keys(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    threshold: int | None = None,
    version: str | None = None,
) -> Column | None:
    """Like ``detect_hot_keys``, but also consider each key's output size in a join of ``tables``.

    The output size is the product of the key's row counts in each table, counting only the latest
    version if a ``version`` column is given. A few hundred rows per table can make a key hot, which
    neither sampling nor adaptive query execution (AQE) would detect, so keys are counted exactly.
    """
    group_cols = ["key", version] if version else ["key"]
    tagged = union_all(
        df.withColumn("key", F.xxhash64(*keys)).select(
            *group_cols, F.lit(index).alias("table")
        )
        for index, df in enumerate(tables)
    )
    count_cols = [f"in_table_{index}" for index in range(len(tables))]
    counts = tagged.groupBy(group_cols).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(F.col("table") == index).alias(name)
            for index, name in enumerate(count_cols)
        ),
    )
    if version:
        latest_counts = (
            F.max_by(c, F.when(F.col(c) > 0, F.col(version))).alias(c)
            for c in count_cols
        )
        counts = counts.groupBy("key").agg(F.sum("rows").alias("rows"), *latest_counts)
    output_size = math.prod(
        F.greatest(F.col(name).cast("double"), F.lit(1.0)) for name in count_cols
    )
    key_sizes = counts.select("key", F.greatest(output_size, "rows").alias("size"))
    return _top_keys_predicate(
        key_sizes, keys, threshold or get_hot_key_threshold(tagged)
    )


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the session's configured row count at which a key is considered hot."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _top_keys_predicate(
    key_sizes: DataFrame, keys: Sequence[str], threshold: float
) -> Column | None:
    hot_keys = key_sizes.filter(F.col("size") >= threshold).orderBy(F.desc("size"))
    key_hashes = [row.key for row in hot_keys.take(MAX_HOT_KEYS + 1)]
    if len(key_hashes) > MAX_HOT_KEYS:
        log.warning(
            "over %d values of %s are hot; only the largest are split",
            MAX_HOT_KEYS,
            keys,
        )
    return F.xxhash64(*keys).isin(key_hashes[:MAX_HOT_KEYS]) if key_hashes else None


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that was aggregated by the join keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate's output
    does not, because it is already partitioned by its keys. Adding a join column derived from the
    keys forces that shuffle.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def join_with_skew_handling(
    parent_df: DataFrame,
    child_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
    *,
    distinct: bool = False,
) -> DataFrame:
    """Join ``parent_df`` to each of ``child_dfs``, salting the keys that match ``is_hot``.

    ``how`` is ``left`` or ``inner``. Other keys use a regular join, with one shuffle per table.
    With ``distinct``, child rows are deduplicated, which needs no extra shuffle for non-hot keys.
    """
    tables = [parent_df, *child_dfs]
    regular_tables = [df if is_hot is None else df.filter(~is_hot) for df in tables]
    if distinct:
        regular_tables[1:] = [_distinct_for_join(df, keys) for df in regular_tables[1:]]
    joined = join_all(regular_tables, keys, how)
    if is_hot is None:
        return joined
    if distinct:
        tables = [parent_df, *(df.distinct() for df in child_dfs)]
    return joined.unionByName(
        join_salted([df.filter(is_hot) for df in tables], keys, how)
    )


def _distinct_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows using the shuffle and sort that a join on ``keys`` already requires.

    ``distinct()`` would shuffle by all columns, or keep hash tables alongside the join's buffers.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    return first_per_group(df.repartition(*keys), [*keys, *non_key_cols], keys)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both have many rows per key. Each side is read twice."""
    return join_with_skew_handling(
        left, [right], keys, detect_join_hot_keys([left, right], keys), "inner"
    )


def join_all(tables: Sequence[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Join the first table to each of the others in turn."""
    return reduce(lambda joined, df: joined.join(df, list(keys), how), tables)


def join_salted(
    tables: Sequence[DataFrame], keys: Sequence[str], how: str
) -> DataFrame:
    """Run a salted ``join_all`` on tables of only hot keys, spreading each key across tasks.

    For each key, the table with the most rows is salted. Rows of the other tables are replicated
    to each salt in use, so there are never more copies than output rows.
    """
    num_salts = min(_SALTS_PER_PARTITION * get_shuffle_partitions(tables[0]), MAX_SALTS)
    # Salting by row position spreads even exact duplicates. A retried task could assign different
    # salts, so materialize them before they are used as a shuffle key.
    salt = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(num_salts)
    )
    salted_tables = [
        materialize(df.withColumns({"_key": F.struct(*keys), "_salt": salt}))
        for df in tables
    ]
    key_stats = union_all(
        df.groupBy("_key")
        .agg(F.count("*").alias("_rows"), F.collect_set("_salt").alias("_salts"))
        .withColumn("_largest", F.lit(index))
        for index, df in enumerate(salted_tables)
    )
    # Safe to broadcast: at most MAX_HOT_KEYS rows with up to MAX_SALTS salts each.
    largest_per_key = materialize(
        first_per_group(key_stats, ["_key"], [F.desc("_rows"), "_largest"])
    )

    def distribute_by_salt(index: int, df: DataFrame) -> DataFrame:
        salts = F.when(F.col("_largest") == index, F.array("_salt")).otherwise(
            F.col("_salts")
        )
        replicated = df.join(F.broadcast(largest_per_key), "_key").withColumn(
            "_salt", F.explode(salts)
        )
        return repartition_by_keys(
            replicated.drop(*largest_per_key.columns), *keys, "_salt"
        )

    join_inputs = [
        distribute_by_salt(index, df) for index, df in enumerate(salted_tables)
    ]
    return join_all(join_inputs, [*keys, "_salt"], how).drop("_salt")


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of expensive per-row work.

    AQE coalesces partitions by size in bytes, which underestimates such work. Passing an explicit
    partition count prevents that.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
