import pytest
from pyspark.sql import functions as F

from deedmill.llm.bloom import BloomFilter
from deedmill.llm.joins import join_annotations
from tests.llm.corpus import count_shuffled_rows, unordered


@pytest.mark.parametrize(("per_line", "most_mistaken"), [(40, 0.02), (80, 0.08)])
def test_capped_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, per_line, most_mistaken
):
    num_members = 50 * per_line
    num_non_members = 20_000
    bloom = BloomFilter.build(
        spark.range(num_members), F.col("id"), num_members, max_lines=50
    )
    _, matched_df = bloom.split(spark.range(num_members + num_non_members), F.col("id"))
    matched_ids = {row.id for row in matched_df.collect()}
    assert bloom.table.count() <= 50
    assert matched_ids >= set(range(num_members))
    assert len(matched_ids) - num_members < most_mistaken * num_non_members


def test_large_annotation_join_shuffles_only_candidate_documents(
    spark, small_broadcasts
):
    docs_df = spark.range(10_000).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit(1).alias("word")
    )
    annotations_df = spark.range(300).select(
        F.col("id").cast("int"), (-F.col("id")).alias("found")
    )
    joined_df = join_annotations(docs_df, annotations_df, "id")
    expected = [(n or None, 1, -n if 0 < n < 300 else None) for n in range(10_000)]
    assert unordered(joined_df) == unordered(expected)
    assert count_shuffled_rows(joined_df) < 1_000
