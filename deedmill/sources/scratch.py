"""Intermediate results, written to the cluster's shared folder to survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deedmill.sources.locations import Location

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[Location | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Location(spark, path)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deedmill-"))
    return Location(spark, spark.sparkContext.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if given, otherwise a unique location under the shared folder."""
    if output_dir:
        return Location(spark, output_dir)
    folder = get_shared_folder(spark) / f"deedmill-output-{uuid.uuid4().hex}"
    log.info("no output folder given, writing to %s", folder.path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that this thread wrote inside the block.

    Outside a scope they are kept until the application exits, since a returned DataFrame may still
    read them. Streaming and other long-running jobs should wrap each unit of work in a scope.
    """
    folder = _new_scratch_folder(spark)
    cleanup = folder.create_temporary()
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        cleanup()


class IterationCheckpoints:
    """Checkpoints for an iterative algorithm, where each iteration supersedes the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._remove_previous: Callable[[], None] = lambda: None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Scope one iteration, deleting the previous iteration's results once it succeeds."""
        folder = Location(self._spark, scratch_path(self._spark))
        cleanup = folder.reserve()
        with _use_scratch_folder(folder):
            yield
        self._remove_previous()
        self._remove_previous = cleanup


@contextmanager
def _use_scratch_folder(folder: Location) -> Iterator[None]:
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder for an intermediate result."""
    return (
        (_scoped_folder.get() or _get_session_folder(spark)) / uuid.uuid4().hex
    ).path


def _new_scratch_folder(spark: SparkSession) -> Location:
    return get_shared_folder(spark) / f"deedmill-scratch-{uuid.uuid4().hex}"


@cache
def _get_session_folder(spark: SparkSession) -> Location:
    folder = _new_scratch_folder(spark)
    folder.create_temporary()
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back.

    This truncates lineage, lets several branches of a plan share one computation, and gives the
    planner accurate size statistics, so it broadcasts the result only if it is small.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics during the same write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``where``, during the write."""
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized, metrics = materialize_with_metrics(rows, rows_counted=count_expr)
    return materialized, metrics["rows_counted"]
