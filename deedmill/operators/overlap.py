"""Overlap checks for pairs of sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.operators.skew import detect_hot_keys, lookup
from deedmill.sources.scratch import materialize


def with_overlap(
    df: DataFrame,
    first_key: Column,
    second_key: Column,
    members: DataFrame,
    array_limit: int = 1_000,
) -> DataFrame:
    """Add ``overlap``: whether the two sets a row references intersect, or null if either is empty.

    ``members`` has two columns: a set key and a member. Sets are compared as arrays, falling back
    to joins if any set has roughly ``array_limit`` members or more.
    """
    key_columns = ["_first", "_second"]
    df = df.withColumns(dict(zip(key_columns, (first_key, second_key))))
    members = materialize(members.toDF("set", "member"))
    if detect_hot_keys(members, ["set"], array_limit) is not None:
        return _overlap_by_joins(
            materialize(df), key_columns, materialize(members.distinct())
        )

    member_arrays = members.groupBy("set").agg(F.collect_set("member"))
    array_columns = [f"{key}_members" for key in key_columns]
    for key, array_column in zip(key_columns, array_columns):
        df = lookup(df, member_arrays.toDF(key, array_column), [key], "left")
    return df.withColumn("overlap", F.arrays_overlap(*array_columns)).drop(
        *key_columns, *array_columns
    )


def _overlap_by_joins(
    df: DataFrame, key_columns: list[str], members: DataFrame
) -> DataFrame:
    """Probe the larger set with the smaller set's members, so the smaller set bounds the fan-out."""
    sizes = members.groupBy("set").count()
    pairs = df.select(key_columns).distinct()
    for key in key_columns:
        pairs = lookup(pairs, sizes.toDF(key, f"{key}_size"), [key])
    by_size = [
        F.struct(F.col(f"{key}_size").alias("size"), F.col(key).alias("set"))
        for key in key_columns
    ]
    probes = pairs.select(
        *key_columns,
        F.least(*by_size)["set"].alias("set"),
        F.greatest(*by_size)["set"].alias("larger"),
    ).join(members, "set")
    member_lookup = members.selectExpr("set AS larger", "member", "true AS hit")
    overlaps = (
        probes.join(member_lookup, ["larger", "member"], "left")
        .groupBy(key_columns)
        .agg((F.count("hit") > 0).alias("overlap"))
    )
    return lookup(df, overlaps, key_columns, "left").drop(*key_columns)
