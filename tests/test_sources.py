import gzip
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from deedmill.operators.frames import build_report
from deedmill.sources import store
from deedmill.sources.csv_files import read_csv, write_csv
from deedmill.sources.landing import read_fetched_files
from deedmill.sources.locations import Location
from deedmill.sources.scratch import (
    IterationCheckpoints,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from deedmill.sources.store import Layout, Output, StoredTable
from tests.comparing import get_largest_partition_share

KEYED_SCHEMA = "document_id string, value int"


def test_failed_write_leaves_previous_table_readable(spark, folder):
    table = StoredTable(folder)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 90, "lost").isNull())
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5
    assert [Path(location.path).name for location in table.obsolete()] == [
        "000002-full",
        "000001-full",
    ]


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    table, expected = StoredTable(folder), {}
    for updates in (
        {"a": [1, 1], "b": [2]},
        {"a": [3]},
        {"a": [4, 5], "c": [6]},
        {"b": [7, 7]},
    ):
        table.upsert(
            build_report(
                spark, [(key, n) for key in updates for n in updates[key]], KEYED_SCHEMA
            )
        )
        expected |= updates
        assert sorted(table.read().collect()) == [
            (key, n) for key in expected for n in expected[key]
        ]
    assert not table.newest().is_patch


def test_small_upserts_never_rewrite_a_large_table(spark, folder):
    table = StoredTable(folder)
    layout = Layout({"parity": "value % 2"})
    expected = {str(n): n for n in range(1_000)}
    table.replace(build_report(spark, expected.items(), KEYED_SCHEMA), layout=layout)
    for batch in range(30):
        expected[str(batch % 20)] = -batch
        table.upsert(build_report(spark, [(str(batch % 20), -batch)], KEYED_SCHEMA))

    assert [version.number for version in table.editions() if not version.is_patch] == [
        1
    ]
    assert sum(version.notes["rows"] for version in table.editions()) < 1_100
    assert len(table.in_use()) <= store.MAX_PATCHES + 1
    assert len(table.in_use()) + len(table.obsolete()) == len(folder.names())
    for df in (table.read(), spark.sql(table.as_sql())):
        assert sorted(df.collect()) == sorted(expected.items())


def test_empty_upsert_is_noop(spark, folder):
    table = StoredTable(folder)
    table.replace(build_report(spark, [("a", 1)], KEYED_SCHEMA))
    table.upsert(build_report(spark, [], KEYED_SCHEMA))
    assert folder.names() == ["000001-full"]


def test_output_label_does_not_allow_path_traversal(folder):
    output = Output(folder)
    with output.new_edition("../../elsewhere") as version_dir:
        assert Path(version_dir.path).parent == Path(folder.path)
    assert output.label() == "../../elsewhere"


def test_csv_round_trip_is_lossless(spark, folder):
    rng = random.Random(1)
    fragments = [
        *'a ,"\\#\t\n\r\x00é\ufeff\u2028',
        '""',
        "\r\n",
        "null",
        "\\N",
        "007",
        "\U0001f3e0",
    ]

    def generate_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=n)) for n in range(5))]
        )

    timestamps = [None, datetime(2013, 3, 10, 2, 30, 0, 7), datetime(200, 1, 1)]
    rows = [
        (
            generate_text(),
            rng.choice([None, -1]),
            rng.choice(timestamps),
            generate_text(),
        )
        for _ in range(3000)
    ]
    source_df = build_report(
        spark, rows, "a string, n long, at timestamp_ntz, b string"
    )
    csv_dir = write_csv(source_df, Output(folder), compression="gzip")
    assert list(Path(csv_dir.path).glob("*.csv.gz"))
    assert Counter(
        map(tuple, read_csv(csv_dir, source_df.schema).collect())
    ) == Counter(rows)


def test_read_fetched_files_preserves_line_order_across_splits(spark, tmp_path):
    lines = [
        "HEADER",
        *(f"line {n}" if n % 7 else "" for n in range(500)),
        "",
        "",
        "end",
    ]
    fetch_dir = tmp_path / "2014-07-09"
    (fetch_dir / "real").mkdir(parents=True)
    (fetch_dir / "real/master.csv").write_text("\n".join(lines))
    (fetch_dir / "real/legals.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    (fetch_dir / "a b+c%.txt").write_text("\ufeff" + "\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    landed_rows = read_fetched_files(
        Location(session, str(tmp_path)), date(2014, 7, 9)
    ).collect()
    for name in ("real/master.csv", "real/legals.csv", "a b+c%.txt"):
        numbered_lines = sorted(row[1:] for row in landed_rows if row.file_name == name)
        assert numbered_lines == list(enumerate(lines, 1))


def test_large_gzip_file_is_repartitioned_after_read(spark, tmp_path):
    (tmp_path / "2014-07-09").mkdir()
    (tmp_path / "2014-07-09/big.csv.gz").write_bytes(gzip.compress(b"line\n" * 600_001))
    assert (
        get_largest_partition_share(
            read_fetched_files(Location(spark, str(tmp_path)), date(2014, 7, 9))
        )
        < 0.6
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_each_iteration_deletes_previous_checkpoint(spark):
    checkpoints = IterationCheckpoints(spark)
    states = [spark.range(3)]
    for _ in range(3):
        with checkpoints.next():
            states.append(materialize(states[-1].selectExpr("id + 1 AS id")))
    files_exist = [
        Path(urlparse(state.inputFiles()[0]).path).exists() for state in states[1:]
    ]
    assert files_exist == [False, False, True] and sorted(states[-1].collect()) == [
        (3,),
        (4,),
        (5,),
    ]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
