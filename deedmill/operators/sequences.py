"""Running aggregates over ordered groups, including groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmill.operators.skew import detect_hot_keys
from deedmill.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add columns that aggregate the preceding rows in each group, excluding the current row.

    Args:
        keys: Columns to group by.
        order_by: Columns to sort each group by, all ascending.
        sums: New columns, each the sum of an expression over preceding rows; 0 for the first row.
        lasts: New columns, each the last non-null value of an expression in the preceding rows.
        sized_like: A table that is cheap to scan and has similar row counts per key, used to
            detect hot keys. If omitted, ``df`` is materialized and used instead.

    Regular groups use a single window. Hot groups are range-partitioned into slices that are
    aggregated independently, then combined with the aggregates of the preceding slices.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    df = df.withColumns(sums | lasts)
    if sized_like is None:
        df = sized_like = materialize(df)
    is_hot = detect_hot_keys(sized_like, keys)
    if is_hot is None:
        return _aggregate_preceding_rows(df, keys, order_by, sums, lasts)
    if df is not sized_like:
        df = materialize(df)
    regular_result = _aggregate_preceding_rows(
        df.filter(~is_hot), keys, order_by, sums, lasts
    )
    return regular_result.unionByName(
        _aggregate_in_slices(df.filter(is_hot), keys, order_by, sums, lasts)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping,
    lasts: Mapping,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sums}
        | {name: F.last(name, ignorenulls=True).over(window) for name in lasts}
    )


def _aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping,
    lasts: Mapping,
) -> DataFrame:
    # Range partition boundaries vary between evaluations, so materialize the slice assignments.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*keys))
    slice_aggregates = sliced.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(
                name
            )
            for name in lasts
        ),
    )
    prefix_aggregates = _aggregate_preceding_rows(
        slice_aggregates, ["_group"], ["_slice"], sums, lasts
    ).select("_group", "_slice", F.struct(*sums, *lasts).alias("_carried"))
    local_aggregates = _aggregate_preceding_rows(
        sliced, ["_group", "_slice"], order_by, sums, lasts
    )
    # Safe to broadcast: at most one row per hot key plus one per shuffle partition.
    joined = local_aggregates.join(F.broadcast(prefix_aggregates), ["_group", "_slice"])
    return joined.withColumns(
        {name: F.col(name) + F.col("_carried")[name] for name in sums}
        | {name: F.coalesce(name, F.col("_carried")[name]) for name in lasts}
    ).drop("_group", "_slice", "_carried")
