"""Output folders and batched tables for storing job results."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.literals import create_local_dataframe
from patronage.runtime import run_concurrently, scratch_folder
from patronage.sources import files

VERSIONS = "versions"
PUBLISHED = "_PUBLISHED"

logger = logging.getLogger(__name__)


class OutputFolder:
    """Named Parquet tables under a root path. Writing a table never modifies sibling paths.

    The root defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an ``OutputFolder`` nested under this one."""
        return OutputFolder(self.spark, self.path(name))

    def new_version(self) -> "OutputFolder":
        """Return a new version folder for related tables, hidden from readers until ``publish``."""
        number = max((number for number, _ in self._versions()), default=0) + 1
        return self.subfolder(f"{VERSIONS}/{number:06}-{uuid.uuid4().hex[:8]}")

    def publish(self) -> None:
        """Mark this version as published, superseding earlier versions without modifying them."""
        files.create_marker(self.spark, self.path(PUBLISHED))

    def published(self) -> Iterator["OutputFolder"]:
        """Iterate over the published versions, newest first."""
        newest_first = sorted(self._versions(), reverse=True)
        versions = (self.subfolder(f"{VERSIONS}/{name}") for _, name in newest_first)
        return (version for version in versions if version.holds(PUBLISHED))

    def current(self) -> "OutputFolder":
        """Return the latest published version, or this folder if there is none."""
        return next(self.published(), self)

    def holds(self, name: str) -> bool:
        """Return whether the named table or marker exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if not self.holds(name):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_small(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table of bounded size, such as a model or report, as a single file."""
        return self.replace(name, df.coalesce(1) if df.isLocal() else df.repartition(1))

    def replace_batch(
        self, name: str, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one ``batch_id`` partition of a table, leaving the others unchanged."""
        return self.replace(f"{name}/batch_id={batch_id}", df, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *writes)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        df.write.mode("append").parquet(self.path(name))

    def report(self, **summaries: DataFrame) -> list[DataFrame]:
        """Write small summary tables under ``reports`` and log their rows."""
        writes = (
            partial(self._report, name, summary) for name, summary in summaries.items()
        )
        return run_concurrently(self.spark, *writes)

    def _versions(self) -> list[tuple[int, str]]:
        names = files.list_entry_names(self.spark, self.path(VERSIONS))
        return [
            (int(number), name)
            for name in names
            if (number := name.split("-")[0]).isdigit()
        ]

    def _report(self, name: str, summary: DataFrame) -> DataFrame:
        stored = self.replace_small(f"reports/{name}", summary)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", name, [row.asDict() for row in stored.collect()])
        return stored


class BatchedTable(NamedTuple):
    """A table written in batches numbered from 0, each in its own ``batch_id=<n>`` partition.

    Batch writes are idempotent, so an interrupted job can safely retry a batch.
    With ``keys``, each batch is a merge-on-read upsert: it stores only the changed rows, which
    supersede earlier rows with the same keys. Every ``snapshot_every`` batches, a full snapshot
    is written instead so that readers can skip older partitions.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    snapshot_every: int = 50

    def write(self, folder: OutputFolder, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        df = df.select(self._columns())
        if self.keys and batch_id > 0 and batch_id % self.snapshot_every == 0:
            updates = df.withColumn("batch_id", F.lit(batch_id))
            df = self._current(self._versions(folder, batch_id).unionByName(updates))
        return folder.replace_batch(self.name, df, batch_id, self.partition_by)

    def read(self, folder: OutputFolder, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ID ``before``."""
        return self._current(self._versions(folder, before))

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _versions(self, folder: OutputFolder, before: int | None) -> DataFrame:
        df = folder.read(self.name, f"{self.schema}, batch_id bigint")
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        if not self.keys:
            return df
        # The last batch may be partially written, so only use a snapshot that has a later batch.
        last_batch_id = self._last_batch(folder) if before is None else before
        snapshot_batch_id = (
            (last_batch_id - 1) // self.snapshot_every * self.snapshot_every
        )
        return df.filter(F.col("batch_id") >= snapshot_batch_id)

    def _current(self, versions: DataFrame) -> DataFrame:
        columns = self._columns()
        if self.keys:
            value_columns = (name for name in columns if name not in self.keys)
            latest_values = (
                F.max_by(name, "batch_id").alias(name) for name in value_columns
            )
            versions = versions.groupBy(*self.keys).agg(*latest_values)
        return versions.select(columns)

    def _last_batch(self, folder: OutputFolder) -> int:
        names = files.list_entry_names(folder.spark, folder.path(self.name))
        batch_ids = (name.removeprefix("batch_id=") for name in names)
        return max(
            (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=0
        )
