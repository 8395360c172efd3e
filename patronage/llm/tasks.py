"""Helpers for running text kernels as Arrow UDFs and sizing Spark partitions."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.texts import iter_text_batches
from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize

# Number of narrow numeric rows needed to justify the overhead of launching a task.
ROWS_PER_TASK = 250_000

# The JVM and Python hold several copies of each text batch in memory. Spark's default is 64 MB.
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


class Counted(NamedTuple):
    """A materialized DataFrame and its row count."""

    table: DataFrame
    rows: int

    @classmethod
    def of(cls, df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> "Counted":
        """Count a materialized DataFrame and coalesce its partitions based on the row count."""
        row_count = df.coalesce(df.sparkSession.sparkContext.defaultParallelism).count()
        return cls(df.coalesce(row_count // rows_per_task + 1), row_count)

    def for_join(self) -> DataFrame:
        """Prepare a narrow lookup table for a join: broadcast if small, otherwise shuffled.

        Spark can split skewed partitions in the shuffle join, which it cannot do when the lookup
        table comes directly from an aggregation.
        """
        return broadcast_if_small(self.table, self.rows)


def store_and_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Counted:
    """Materialize a DataFrame in the shared directory and count its rows."""
    return Counted.of(materialize(df), rows_per_task)


def text_or_empty(text_col: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text_col, F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    return unique_column_name(df, name) if name in existing_names else name


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``ARROW_BATCH_BYTES`` unless already configured."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    result_type: str,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply ``kernel`` to batches of whole texts, with nulls replaced by empty strings."""
    set_default_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def text_kernel(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    # Mark as nondeterministic so that predicate pushdown does not evaluate the UDF twice.
    return text_kernel.asNondeterministic()(text_or_empty(text_col))


def repartition_small_table(docs: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Repartition a small table across all cores if it has few files.

    Each file may hold a single row group, which limits read parallelism.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if (
        docs.rdd.getNumPartitions() > 2 * parallelism
        or 2 * len(docs.inputFiles()) > parallelism
    ):
        return docs
    return docs.repartition(parallelism, key_col)
