"""Read tables as streams and run streaming queries until all available data is processed."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedmill.sources.fetches import PARTITIONED_LINES_SCHEMA, StoredFetches
from deedmill.sources.locations import Location
from deedmill.sources.scratch import scratch_scope
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import DECLARED_SCHEMAS

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    # The state row count is only used in progress reports, and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A join opens, flushes and uploads one RocksDB instance per partition instead of four. Existing
    # checkpoints keep their original state format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    For a stored table, the stream reads the editions committed when it starts, and picks up later
    ones after a restart. A new edition can contain duplicate rows, which document version streams
    ignore. Landed lines must not be duplicated, so only the first edition of each day is read.
    """
    folder = Location(spark, data_dir)
    schema = DECLARED_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if days := StoredFetches(folder / name).days():
        reader = reader.schema(PARTITIONED_LINES_SCHEMA).option(
            "basePath", (folder / name).path
        )
        paths = [
            f"{name}/{day.folder.name}/{[*day.editions()][-1].folder.name}"
            for day in days
        ]
    elif editions := StoredTable(folder / name).in_use():
        paths = [f"{name}/{edition.folder.name}" for edition in editions]
    elif (folder / f"{name}.parquet").exists():
        paths = [f"{name}.parquet"]
    else:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet((folder / f"{{{','.join(paths)}}}").path).select(schema.names)


def _with_checkpoint(df: DataFrame, target: Location) -> DataStreamWriter:
    """Return a stream writer with its checkpoint location next to the output."""
    return df.writeStream.option("checkpointLocation", f"{target.path}.checkpoint")


def build_append_writer(df: DataFrame, target: Location) -> DataStreamWriter:
    """Build a writer that appends to a Parquet directory with exactly-once semantics."""
    return _with_checkpoint(df, target).format("parquet").option("path", target.path)


def build_merge_writer(
    df: DataFrame, target: Location, merge_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each batch and its ID to ``merge_fn``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            merge_fn(batch_df, batch_id)

    return _with_checkpoint(df, target).foreachBatch(process_batch)


def run_until_caught_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until they have processed all available data."""
    with ExitStack() as stack:
        queries = []
        with _use_rocksdb_state_store(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store unless a provider is already configured.

    Without a watermark, state grows with the data and would not fit in the default on-heap store.
    Settings already configured on the session are preserved.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
