"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each round, every task contracts its partition's edges into stars, which resolves most small
components immediately. The number of rounds is logarithmic in the component size. Each step is a
partial aggregation plus a join that Spark can split, so high-degree nodes do not cause task skew.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tasks import ROWS_PER_TASK, Counted
from patronage.runtime import materialize, scratch_folder

_BATCHES_PER_CHUNK = 256


def find_component_roots(
    links_df: DataFrame, links_per_task: int = ROWS_PER_TASK
) -> Counted:
    """Map each non-root ``node`` in a two-column edge list to ``root``, its component's minimum ID."""
    edges_df = links_df.toDF("node", "root")
    while True:
        stars = _store_edges(
            edges_df.mapInArrow(_contract_local_components, edges_df.schema),
            links_per_task,
        )
        if _is_star_forest(stars.table):
            return stars
        edges_df = _small_star(_large_star(stars.table))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.record_batch(
            [ids[non_roots], ids[root[non_roots]]], schema=edges.schema
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).toDF("root", "least")
    new_root = F.coalesce("least", "root").alias("root")
    return edges_df.join(min_neighbours_df, "root", "left").select("node", new_root)


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = _min_neighbours(edges_df)
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(min_neighbours_df, "node")
        .select(new_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    is_unresolved = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        not endpoints_df.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _store_edges(edges_df: DataFrame, links_per_task: int) -> Counted:
    """Write the edges to Parquet and read them back to reset Spark's size estimate.

    A checkpoint would retain the estimate, which is squared by every join in a round.
    """
    path = scratch_folder(edges_df.sparkSession)
    edges_df.write.parquet(path)
    return Counted.of(
        edges_df.sparkSession.read.schema(edges_df.schema).parquet(path), links_per_task
    )
