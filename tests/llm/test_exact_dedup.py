import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from deedmill.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_duplicate_candidates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    count_shuffled_rows,
    unordered,
)


def compute_expected_duplicate_flags(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    flags = []
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        flags += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    return unordered(flags)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, "hot" if n % 3 == 0 else f"Text {rng.randrange(4_000)}")
        for n in range(3_000)
    ]


def test_duplicate_flags_match_reference(spark):
    rows = [*make_skewed_rows(), (-1, "Hot"), (-2, "hot ")]
    assert unordered(
        mark_exact_duplicates(documents(spark, rows))
    ) == compute_expected_duplicate_flags(rows)


def test_deduplicates_with_single_row_bloom_filter(spark, no_broadcasts):
    deduped_df = drop_exact_duplicates(documents(spark, make_skewed_rows()))
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in compute_expected_duplicate_flags(
            make_skewed_rows()
        )
        if is_kept
    ]
    assert unordered([row[:1] for row in deduped_df.collect()]) == unordered(expected)
    # No text is shuffled twice, and the hot key (a third of the rows) is reduced map-side.
    assert count_shuffled_rows(deduped_df) < 0.7 * len(make_skewed_rows())


def test_unique_rows_skip_shuffle_when_duplicates_exceed_broadcast_limit(
    spark, small_broadcasts
):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(n, f"text {n % 9_500}") for n in range(10_000)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(
        range(500, 10_000)
    )
    assert 500 <= count_shuffled_rows(deduped_df) < 1_150


def test_nearly_all_unique_rows_skip_shuffle(spark):
    df = spark.range(20_000).withColumn("value", F.least("id", F.lit(19_900)))
    unique_df, candidates_df = split_duplicate_candidates(df, F.col("value"), 20_000)
    assert "hashpartitioning" not in get_physical_plan(unique_df)
    assert 100 <= candidates_df.count() < 150
    assert unique_df.filter("value = 19900").isEmpty()


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(2_000).withColumn("value", F.col("id") % 1_500)
    unique_df, _ = split_duplicate_candidates(df, F.col("value"), 100)
    assert unique_df.filter("value < 500").isEmpty()


def test_handles_edge_case_rows(odd_docs):
    assert unordered(
        mark_exact_duplicates(odd_docs)
    ) == compute_expected_duplicate_flags(EDGE_CASE_DOCUMENTS)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = {tuple(row) for row in odd_docs.collect() if row.text is not None}
    assert unordered(deduped_df) == unordered(list(expected))


def test_handles_empty_input(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
