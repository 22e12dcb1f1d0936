"""Indexing, counting and fuzzy matching of party names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import ascii_upper, is_non_empty, name_key, trigrams
from deedmill.jobs import job
from deedmill.operators.frames import with_pushdown_barrier, union_all, with_subtotals
from deedmill.operators.similarity import find_similar_pairs
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID, RECORD_GROUPS
from deedmill.sources.scratch import materialize, resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import read_records, read_table

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def index_names(parties_by_group: Mapping[str, DataFrame]) -> DataFrame:
    """Count spellings and per-group documents for each normalized name in current party rows."""
    all_parties = union_all(
        df.select(F.lit(group).alias("doc_group"), DOCUMENT_ID, "name")
        for group, df in parties_by_group.items()
    )
    keyed_names = materialize(
        with_pushdown_barrier(all_parties, "name_key", name_key("name")).filter(
            is_non_empty("name_key")
        )
    )
    frequency_sort_key = F.struct((-F.col("count")).alias("rank"), "name")
    spellings = (
        keyed_names.groupBy("name_key", "name")
        .count()
        .groupBy("name_key")
        .agg(
            F.count("*").alias("spellings"),
            F.min(frequency_sort_key)["name"].alias("usual_spelling"),
        )
    )
    count_exprs = (
        F.count_if(F.col("doc_group") == group).alias(f"{group}_documents")
        for group in parties_by_group
    )
    document_counts = (
        keyed_names.drop("name").distinct().groupBy("name_key").agg(*count_exprs)
    )
    return spellings.join(document_counts, "name_key")


def find_frequent_names(parties: DataFrame, min_share: float) -> DataFrame:
    """Return names that appear in at least ``min_share`` of named rows, across all versions.

    The counts are exact, since partial aggregation makes frequent names the cheapest to count.
    """
    named_parties = parties.filter(is_non_empty("name"))
    threshold = named_parties.agg(F.count("*") * min_share).scalar()
    name_counts = named_parties.groupBy("name").agg(
        F.count("*").alias("estimated_rows")
    )
    return name_counts.filter(F.col("estimated_rows") >= F.round(threshold, 6))


def estimate_distinct_names(records: Records) -> DataFrame:
    """Estimate distinct names per borough and year, per borough and overall using HLL sketches."""
    documents = records.documents().select(
        DOCUMENT_ID, "borough", F.year("recorded_filed").alias("year")
    )
    sketches = (
        records.parties_of(documents)
        .filter(is_non_empty("name"))
        .groupBy("borough", "year")
        .agg(F.hll_sketch_agg("name", _SKETCH_BITS).alias("sketch"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return with_subtotals(sketches, ["borough", "year"], estimate.alias("names")).drop(
        "level"
    )


def pair_similar_names(parties: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of names whose trigram similarity is at least ``threshold``."""
    pairs = find_similar_pairs(
        parties.select("name"), lambda name: trigrams(ascii_upper(name)), threshold
    )
    return pairs.toDF("name_a", "name_b", "similarity")


@job
def party_name_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a party name index for both record groups, normalizing minor spelling differences."""
    table = StoredTable(resolve_output_folder(spark, output_dir) / "party_name_index")
    parties_by_group = {
        group: read_records(spark, data_dir, group).current().parties
        for group in RECORD_GROUPS
    }
    return table.replace(index_names(parties_by_group))


@job
def frequent_party_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find high-frequency party names, typically institutions, that would dominate a search."""
    parties_by_group = {
        group: read_table(spark, data_dir, f"{group}_parties")
        for group in RECORD_GROUPS
    }
    return union_all(
        find_frequent_names(df, min_share).select(F.lit(group).alias("doc_group"), "*")
        for group, df in parties_by_group.items()
    )


@job
def approx_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct party names per borough and year, with subtotals."""
    return estimate_distinct_names(read_records(spark, data_dir))


@job
def similar_party_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate party names that exact matching misses."""
    return pair_similar_names(
        read_records(spark, data_dir).current().parties, threshold
    )
