import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deedmill.cli import main
from deedmill.crosscheck import build_job_sql
from deedmill.llm import jobs
from deedmill.llm.simhash import group_near_duplicates
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, unordered


@pytest.fixture(scope="module")
def data_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


def test_exact_copies_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(build_job_sql(jobs.exact_copies)).to_arrow_table()
    assert_same_rows(jobs.exact_copies(spark, data_dir), expected)


def test_personal_data_report_hashes_only_counted_pii_types(spark, tmp_path):
    # The email address and IBAN are synthetic test data.
    text = "DE89370400440532013000 jo@example.org"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = hashlib.sha256(b"email:23:37").hexdigest()
    assert unordered(jobs.personal_data_report(spark, str(tmp_path))) == [
        (1, 1, 0, 0, 0, digest, "iban:0:22,email:23:37")
    ]


def test_holdout_labels_do_not_leak_into_model(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "labels")
    holdout_ids = [
        doc_id
        for doc_id, *_ in labels_df.collect()
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_label = F.when(
        F.col("doc_id").isin(holdout_ids), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert jobs.build_toxicity_model(spark, str(tmp_path)) == jobs.build_toxicity_model(
        spark, data_dir
    )


def test_cli_runs_corpus_job(spark, data_dir, capsys):
    main(["page_texts", data_dir], spark, {job.__name__: job for job in jobs.JOBS})
    assert "n_chars" in capsys.readouterr().out


def test_each_pipeline_stage_takes_effect(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    near_duplicate_cols = {
        "doc_id": -F.col("doc_id") - 1,
        "text": F.concat("text", F.lit(" ")),
    }
    stage_dfs = [
        materialize(docs_df.union(docs_df.limit(20).withColumns(near_duplicate_cols)))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw_df, non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        stage_dfs
    )

    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])
    assert (
        raw_df.count()
        > non_toxic_df.count()
        > exact_deduped_df.count()
        > near_deduped_df.count()
    )
    labels_df = read_table(spark, data_dir, "labels")
    counts_before = Counter(row.toxic for row in labels_df.collect())
    counts_after = Counter(
        row.toxic for row in labels_df.join(non_toxic_df, "doc_id", "semi").collect()
    )
    assert (
        counts_after[0] > 0.98 * counts_before[0]
        and counts_after[1] < 0.25 * counts_before[1]
    )
    assert exact_deduped_df.count() == non_toxic_df.select("text").distinct().count()
    assert group_near_duplicates(near_deduped_df).filter("group_size > 1").isEmpty()

    word_counts = [
        sum(len(row.text.split()) for row in df.collect())
        for df in (near_deduped_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=10)
    first_pieces_df = packed_df.filter("start = 0")
    assert unordered(first_pieces_df.select("doc_id")) == unordered(
        mixed_df.select("doc_id")
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    request, spark, data_dir, tmp_path, table
):
    docs_df = request.getfixturevalue(table)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = read_table(spark, data_dir, "labels").filter("toxic = 0")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
        == docs_df.isEmpty()
    )
