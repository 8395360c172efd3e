"""Helpers for reading tables as streams, deduplicating them and running streaming queries."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.sources import files
from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import Table

PIECES = "pieces"
RECEIPTS = "receipts"

# Target number of micro-batches for processing a backlog, and the file limit per batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default, Spark ignores files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def read_table_stream(table: Table, data_dir: str, folder: OutputFolder) -> DataFrame:
    """Read a table as a file stream that also picks up files added later.

    A folder is read in place. A single file would form one micro-batch regardless of size, so it is
    split into smaller files staged under ``folder``. It is staged again only if it changes.
    """
    spark, path = folder.spark, table.path(data_dir)
    if files.is_file(spark, path):
        marker = f"{RECEIPTS}/{files.file_fingerprint(spark, path)}"
        path = folder.path(PIECES)
        if not folder.holds(marker):
            _split_into_files(table.read(spark, data_dir), path)
            files.create_marker(spark, folder.path(marker))
    file_count = files.count_files(spark, path)
    target_batch_size = max(file_count // BACKLOG_BATCHES, min(file_count, 1))
    files_per_batch = min(target_batch_size, MAX_FILES_PER_BATCH) or MAX_FILES_PER_BATCH
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", _UNLIMITED_FILE_AGE).parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, within and across micro-batches.

    Spark shuffles every duplicate to the task that holds its key's state, so most duplicates are
    dropped map-side first to avoid skew from hot keys. Spark has no built-in map-side deduplication
    for streams, so this uses an Arrow UDF that receives only the key column.
    """

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)

    return stream.filter(is_first.asNondeterministic()(key)).dropDuplicates([key])


def build_upsert_writer(
    aggregate: DataFrame, table: BatchedTable, folder: OutputFolder
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregate rows into ``table``."""
    return aggregate.writeStream.outputMode("update").foreachBatch(
        partial(table.write, folder)
    )


def start(
    writer: DataStreamWriter, folder: OutputFolder, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in ``folder``.

    The state partition count is fixed on first start. It is ``state_partitions`` if given, else
    ``spark.sql.shuffle.partitions``; a local session with neither set uses one partition per core.
    """
    spark = folder.spark
    context = folder.spark.sparkContext
    defaults = dict(_STATE_SETTINGS)
    if context.master.startswith("local["):
        defaults[_SHUFFLE_PARTITIONS_SETTING] = str(context.defaultParallelism)
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        if state_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
        with _temporary_conf(spark, settings):
            return writer.option("checkpointLocation", folder.path("progress")).start()


def run_available_now(
    writer: DataStreamWriter, folder: OutputFolder, state_partitions: int | None = None
) -> None:
    """Run a streaming query until all available data has been processed."""
    start(
        writer.trigger(availableNow=True), folder, state_partitions
    ).awaitTermination()


def _split_into_files(df: DataFrame, path: str) -> None:
    num_files = BACKLOG_BATCHES * df.sparkSession.sparkContext.defaultParallelism
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
    writer.parquet(path, mode="append")


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup and retains them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
