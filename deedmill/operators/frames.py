"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the group limit in every input task before the shuffle, so each task shuffles at
    most ``limit`` rows per group, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def with_subtotals(
    df: DataFrame, dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up by non-null dimensions; ``level`` is the number of dimensions a row is grouped by.

    Unlike a plain rollup, this returns a grand total row even for empty input.
    """
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("level")
    placeholder_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    totals = (
        union_all([df, placeholder_row]).rollup(*dimensions).agg(level, *aggregates)
    )
    return totals.where((F.col("level") == 0) | F.col(dimensions[0]).isNotNull())


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push the filter below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def build_report(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a job report DataFrame from local rows, typically one per file or table."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
