"""Helpers for comparing Spark results with DuckDB and inspecting plans and stage metrics."""

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    *("real_master", "real_legals", "real_parties", "real_references"),
    *("personal_master", "personal_legals", "personal_parties", "personal_references"),
    *("doc_remarks", "code_lists", "tax_lots", "landed_lines"),
)


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pyarrow.Table) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
