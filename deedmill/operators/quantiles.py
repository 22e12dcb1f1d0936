"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.operators.sequences import with_running_aggregates
from deedmill.operators.skew import lookup
from deedmill.sources.scratch import materialize


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and exact ``median`` of the non-null values in each group.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    ranks the distinct values instead and averages the middle one or two.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    value_counts = materialize(
        non_null.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )
    ranked = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        sums={"below": F.col("copies")},
        sized_like=value_counts,
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("copies").alias("count"))
    midpoint = F.col("count") / 2
    spans_midpoint = midpoint.between(F.col("below"), F.col("below") + F.col("copies"))
    middle_values = lookup(ranked, group_sizes, keys).filter(spans_midpoint)
    return middle_values.groupBy(*keys, "count").agg(F.avg(value_col).alias("median"))
