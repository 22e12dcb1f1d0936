"""Test that streaming results match batch results regardless of arrival order, batching or restarts."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from deedmill.crosscheck import build_job_sql, prepend_view_ctes
from deedmill.sources.store import StoredTable
from deedmill.streaming.activity import stream_lot_activity
from deedmill.streaming.alerts import match_watched_name, stream_name_alerts
from deedmill.streaming.legals import stream_load_legals
from deedmill.streaming.master import stream_latest_master, stream_monthly_totals
from deedmill.streaming.runner import (
    build_append_writer,
    run_until_caught_up,
    read_stream,
)
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    NO_ID,
    NO_VERSION,
    SECOND,
    make_edge_case_tables,
    legal,
    master,
    party,
    with_null_keys,
    write_part,
)

JOIN_STATE_FORMAT_SETTING = "spark.sql.streaming.join.stateFormatVersion"
TRACK_ROW_COUNT_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
STREAMED_TABLES = {
    stream_load_legals: ["landed_lines"],
    stream_latest_master: ["real_master"],
    stream_monthly_totals: ["real_master"],
    stream_name_alerts: ["real_master", "real_parties"],
    stream_lot_activity: ["real_legals"],
}


def delete_last_commit(output_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    for commits_dir in Path(output_dir).glob("*.checkpoint/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_batch_replay_after_restart_does_not_drop_or_duplicate_rows(
    spark, tmp_path, folder, job
):
    tables = make_edge_case_tables(seed=11)
    if "real_master" not in STREAMED_TABLES[job]:
        write_part(tmp_path, "real_master", tables["real_master"])

    def write_input_chunk(chunk_index: int) -> None:
        for name in STREAMED_TABLES[job]:
            write_part(tmp_path, name, tables[name][chunk_index::3])

    write_input_chunk(0)
    write_input_chunk(1)
    job(spark, str(tmp_path), folder.path, files_per_batch=1)
    delete_last_commit(folder.path)
    write_input_chunk(2)
    result_df = job(spark, str(tmp_path), folder.path, files_per_batch=1)

    expected = run_sql(build_job_sql(job), str(tmp_path))
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)


def test_alerts_use_three_state_stores_per_partition_without_row_count_tracking(
    spark, tmp_path, monkeypatch
):
    original_start = DataStreamWriter.start
    queries = []

    def spy_start(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    document_ids = [f"D{n}" for n in range(500)]
    write_part(tmp_path, "real_master", [master(key, "MTGE") for key in document_ids])
    write_part(
        tmp_path, "real_parties", [party(key, 1, "VELMORRA") for key in document_ids]
    )
    assert stream_name_alerts(spark, str(tmp_path)).count() == len(document_ids)

    state_operators = queries[0].lastProgress.stateOperators
    assert (
        sum(
            op.numStateStoreInstances / op.numShufflePartitions
            for op in state_operators
        )
        == 3
    )
    # Three state store lookups for each of a document's two rows, plus one to fetch the join match.
    assert sum(op.customMetrics["rocksdbGetCount"] for op in state_operators) < 8 * len(
        document_ids
    )
    assert (
        spark.conf.get(JOIN_STATE_FORMAT_SETTING, None)
        is spark.conf.get(TRACK_ROW_COUNT_SETTING, None)
        is None
    )


def test_alerts_resume_from_checkpoint_with_legacy_join_state_format(
    spark, tmp_path, folder
):
    legacy_session = spark.newSession()
    legacy_session.conf.set(JOIN_STATE_FORMAT_SETTING, "2")
    legacy_session.conf.set(TRACK_ROW_COUNT_SETTING, "true")
    for session, master_keys, party_keys in (
        (legacy_session, "AB", "AC"),
        (spark, "AC", "AB"),
    ):
        write_part(
            tmp_path, "real_master", [master(key, "MTGE") for key in master_keys]
        )
        write_part(
            tmp_path, "real_parties", [party(key, 1, "VELMORRA") for key in party_keys]
        )
        alerts_df = stream_name_alerts(session, str(tmp_path), folder.path)
    assert sorted(row.document_id for row in alerts_df.collect()) == ["A", "B", "C"]
    assert legacy_session.conf.get(JOIN_STATE_FORMAT_SETTING) == "2"
    assert any(Path(folder.path).rglob("left-keyToNumValues"))


def test_duplicates_and_null_keys_produce_no_extra_alerts(spark, tmp_path, folder):
    keys = [("A", SECOND), ("", SECOND), (NO_ID, SECOND), ("A", NO_VERSION)]
    names = ("VELMORRA", "velmorra", "", None)
    masters = [master(key, "MTGE", version=version) for key, version in keys]
    parties = [
        party(key, 1, name, version=version) for key, version in keys for name in names
    ]
    for _ in range(2):
        write_part(tmp_path, "real_master", masters * 2)
        write_part(tmp_path, "real_parties", parties * 2)
    input_streams = (
        read_stream(spark, str(tmp_path), name, 1)
        for name in ("real_master", "real_parties")
    )
    alerts_df = match_watched_name(
        *map(with_null_keys, input_streams), "VELMORRA", "MTGE"
    )
    run_until_caught_up(spark, build_append_writer(alerts_df, folder))
    stored_df = spark.read.parquet(folder.path).select(
        "document_id", "name", "doc_amount"
    )
    assert Counter(stored_df.collect()) == {
        ("A", "VELMORRA", None): 1,
        ("", "VELMORRA", None): 1,
    }


def test_stream_load_legals_quarantines_rejected_lines(spark, awkward_dir, folder):
    stream_load_legals(spark, awkward_dir, folder.path)
    rejected_sql = """SELECT fetched_on, file_name, line_no, reason, line_text FROM checked_lines
                 WHERE file_name = 'real/legals.csv' AND reason IS NOT NULL"""
    quarantine_df = spark.read.parquet(f"{folder.path}/streamed_legals_quarantine")
    assert_same_rows(
        quarantine_df, run_sql(prepend_view_ctes(rejected_sql), awkward_dir)
    )


def test_monthly_totals_recover_from_failure_between_writes(
    spark, tmp_path, folder, monkeypatch
):
    write_part(
        tmp_path,
        "real_master",
        [master("A", doc_amount=0.1), master("B", doc_amount=0.2)],
    )
    stream_monthly_totals(spark, str(tmp_path), folder.path)
    corrected_rows = [
        master("A", "MTGE", version=SECOND, doc_amount=5.0),
        master("B", version=SECOND),
    ]
    write_part(tmp_path, "real_master", corrected_rows)

    def fail_upsert(*_, **__):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(StoredTable, "upsert", fail_upsert)
        stream_monthly_totals(spark, str(tmp_path), folder.path)
    assert sorted(
        stream_monthly_totals(spark, str(tmp_path), folder.path).collect()
    ) == [
        ("2010-01", "DEED", 1, 0.0),
        ("2010-01", "MTGE", 1, 5.0),
    ]


def test_monthly_totals_add_and_retract_extreme_amounts(spark, tmp_path, folder):
    def compute_totals_by_doc_type() -> dict[str, float]:
        totals = stream_monthly_totals(spark, str(tmp_path), folder.path).collect()
        return {row.doc_type: row.amount for row in totals}

    documents = {
        "A": ("DEED", 1e29),
        "B": ("DEED", 0.25),
        "C": ("MTGE", 1e-12),
        "D": ("ASST", 1e308),
    }
    write_part(
        tmp_path,
        "real_master",
        [master(k, t, doc_amount=a) for k, (t, a) in documents.items()],
    )
    expected = {"DEED": 1e29, "MTGE": 1e-12, "ASST": 1e308}
    assert compute_totals_by_doc_type() == pytest.approx(expected, rel=1e-12, abs=0)
    write_part(tmp_path, "real_master", [master("A", version=SECOND, doc_amount=0.5)])
    assert compute_totals_by_doc_type()["DEED"] == 0.75


def test_duplicate_or_late_delivery_writes_nothing(spark, tmp_path, folder):
    for delivery in (
        [master("A", version=SECOND)],
        [master("A", version=SECOND), master("A")],
    ):
        write_part(tmp_path, "real_master", delivery)
        assert stream_latest_master(spark, str(tmp_path), folder.path).count() == 1
    assert (folder / "streamed_latest_master").names() == ["000001-full"]


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="real_master"):
        stream_latest_master(spark, str(tmp_path))


def test_late_document_merges_two_activity_sessions(spark, tmp_path, folder):
    document_dates = {
        "A": "2010-01-01",
        "B": "2010-01-31",
        "C": "2010-03-02",
        "D": "2010-04-02",
    }
    write_part(
        tmp_path,
        "real_master",
        [master(key, day=day) for key, day in document_dates.items()],
    )
    write_part(tmp_path, "real_legals", [legal(key) for key in "ACD"])
    assert stream_lot_activity(spark, str(tmp_path), folder.path).count() == 3
    write_part(
        tmp_path,
        "real_legals",
        [legal("B"), legal("A", version=SECOND), legal("UNKNOWN")],
    )
    activity_sessions = sorted(
        row[3:]
        for row in stream_lot_activity(spark, str(tmp_path), folder.path).collect()
    )
    assert activity_sessions == [
        (datetime(2010, 1, 1), datetime(2010, 3, 2), 3),
        (datetime(2010, 4, 2), datetime(2010, 4, 2), 1),
    ]
