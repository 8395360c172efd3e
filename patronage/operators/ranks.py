"""Distributed ranks and running totals for data too large to sort in one task.

A plain window would send a whole table, or a whole group, to a single task. These functions split
the data into range partitions of similar size, process each independently, and then add one offset
per partition to account for the preceding partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.literals import array_literal
from patronage.runtime import materialize

# Groups of up to this many rows are small enough for a single-task window.
MAX_WINDOW_ROWS = 200_000

# Group keys are hashed into this many buckets to bound the size of the collected counts.
_GROUP_BINS = 1 << 14


class Ranked(NamedTuple):
    """A DataFrame with a ``rank`` column that runs from 1 to ``size``."""

    table: DataFrame
    size: int


def ranked(df: DataFrame, *order_cols: Column | str) -> Ranked:
    """Assign a global row number by ``order_cols``, which should end in a key to break ties."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to count and read the same partitions.
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    rank = F.col("_row") + array_literal(offsets, "bigint")[F.col("_range")]
    return Ranked(indexed_df.withColumn("rank", rank).drop(*id_cols), total_rows)


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running total of ``amount``, which must be non-negative.

    ``order_cols`` must be unique within a group. A group may span any number of partitions.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    window = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    local_totals_df = materialize(
        partitioned_df.withColumn("_total", F.sum(amount).over(window))
    )
    local_totals_df = local_totals_df.withColumn(
        "_group", F.struct(*group_cols) if group_cols else F.lit(0)
    )
    joined_df = local_totals_df.join(
        F.broadcast(_compute_range_offsets(local_totals_df)),
        ["_range", "_group"],
        "left",
    )
    return joined_df.select(
        *df.columns, (F.col("_total") + F.zeroifnull("_carried")).alias(output_col)
    )


def distinct_with_row_number(
    df: DataFrame, output_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``group_cols`` and ``order_cols``, numbered from 1 per group.

    Regular groups need a single shuffle. Groups that may be too large for one task are
    range-partitioned instead.
    """
    keys_df = df.select(*group_cols, *order_cols)
    bucket = F.pmod(F.hash(*group_cols), F.lit(_GROUP_BINS))
    large_buckets_df = (
        keys_df.groupBy(bucket.alias("bin"))
        .count()
        .filter(F.col("count") > MAX_WINDOW_ROWS)
    )
    large_bucket_sizes = dict(large_buckets_df.collect())
    baseline_size = sum(large_bucket_sizes.values()) / _GROUP_BINS
    skewed_buckets = [
        bucket_id
        for bucket_id, size in large_bucket_sizes.items()
        if size > 2 * baseline_size
    ]
    regular_df = (
        keys_df.filter(~bucket.isin(skewed_buckets)).repartition(*group_cols).distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    numbered_df = regular_df.withColumn(output_col, row_number.cast("bigint"))
    if not skewed_buckets:
        return numbered_df
    skewed_df = keys_df.filter(bucket.isin(skewed_buckets)).distinct()
    return numbered_df.union(
        with_running_total(skewed_df, output_col, F.lit(1), group_cols, order_cols)
    )


def top(df: DataFrame, count: int, *order_cols: Column | str) -> DataFrame:
    """Return the first ``count`` rows by ``order_cols``, with a ``position`` column."""
    return with_position(df.orderBy(*order_cols).limit(count), *order_cols)


def with_position(summary_df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a 1-based ``position`` to a small DataFrame. Use ``ranked`` if the input can be large."""
    return summary_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_cols))
    )


def _compute_range_offsets(local_totals_df: DataFrame) -> DataFrame:
    """Return each range partition's first group and that group's total in preceding partitions.

    Only a partition's last group can continue, and only as the first group of later partitions.
    """
    boundaries_df = local_totals_df.groupBy("_range").agg(
        F.struct(F.min("_group").alias("_group"), F.lit(None).alias("_total")).alias(
            "opening"
        ),
        F.max(F.struct("_group", "_total")).alias("closing"),
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        boundaries_df.select("_range", F.inline(F.array("opening", "closing")))
        .withColumn("_carried", F.sum("_total").over(preceding_window))
        .filter(F.isnull("_total"))
        .drop("_total")
    )
