"""Tree aggregation of NumPy vectors across any number of partitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Reduces a partition's record batches to a vector, or None if it has nothing to contribute.
PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]

# Maximum number of vectors summed by a single task or the driver.
FAN_IN = 64


def tree_sum_partitions(
    df: DataFrame, summarise: PartitionAggregator
) -> np.ndarray | None:
    """Sum per-partition vectors by tree reduction into a flat array, or None if there are none."""
    num_partitions = df.rdd.getNumPartitions()
    vectors_df = df.mapInArrow(
        partial(_aggregate_partition, summarise), "vector binary"
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        vectors_df = vectors_df.repartition(num_partitions).mapInArrow(
            partial(_aggregate_partition, _total), vectors_df.schema
        )
    return _total(vectors_df.toArrow().to_batches())


def _aggregate_partition(
    summarise: PartitionAggregator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vector = summarise(batches)
    if vector is not None:
        yield pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})


def _total(batches: Iterable[pa.RecordBatch]) -> np.ndarray | None:
    vectors = (
        np.frombuffer(value.as_py()) for batch in batches for value in batch["vector"]
    )
    first = next(vectors, None)
    return None if first is None else sum(vectors, first)
