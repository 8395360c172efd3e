"""Distributed ranks, running totals, quantiles and joins match their single-task equivalents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import joins, quantiles, sums
from patronage.operators.quantiles import (
    approximate_median,
    exact_median,
    exact_quantiles,
)
from patronage.operators.ranks import ranked, with_running_total
from tests.support import column

pytestmark = pytest.mark.usefixtures("many_tasks")


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_rows_near_quantile_boundaries_are_sorted(spark, monkeypatch):
    sorted_row_counts = []
    monkeypatch.setattr(
        quantiles,
        "ranked",
        lambda *args: sorted_row_counts.append(args[0].count()) or ranked(*args),
    )
    df = spark.range(50_001).selectExpr(
        "id AS customer_id", "-id AS down", "id % 3 AS tied"
    )

    assert exact_median(df, "down") == -25_000
    assert sorted_row_counts[0] < 1_000
    keys = [edge.last_key for edge in exact_quantiles(df, ["down", "tied"], 4)["tied"]]
    assert keys == sorted(range(50_001), key=lambda key: key % 3)[::12_500]


def test_tree_sum_aggregates_vectors_across_partitions(spark, monkeypatch):
    def count_and_sum(batches):
        return np.sum(
            [[len(batch), batch["id"].sum().as_py()] for batch in batches], axis=0
        )

    monkeypatch.setattr(sums, "FAN_IN", 2)
    assert sums.tree_sum_partitions(
        spark.range(0, 200, 1, 7), count_and_sum
    ).tolist() == [200, 19_900]


def test_ranks_are_global_and_partitions_balanced_when_most_rows_tie(spark):
    rng = random.Random(1)
    rows = [(key, rng.choice([0, 0, 0, rng.randrange(50)])) for key in range(2000)]
    ranked_df, row_count = ranked(
        spark.createDataFrame(rows, "id bigint, score int"), "score", "id"
    )

    assert row_count == len(rows)
    assert column(ranked_df, "rank", by="rank") == list(range(1, row_count + 1))
    assert column(ranked_df, "id", by="rank") == sorted(dict(rows), key=dict(rows).get)
    assert max_partition_fraction(ranked_df) < 0.25


@pytest.mark.parametrize("crowd", ["m", None])
def test_running_totals_span_partitions_for_skewed_key(spark, crowd):
    rng = random.Random(2)
    names = [*"abcxyz", *[crowd] * 6]
    rows = [(rng.choice(names), row_id, rng.randrange(3)) for row_id in range(2000)]
    totals, expected = Counter(), []
    for name, _, amount in rows:
        totals[name] += amount
        expected.append(totals[name])

    df = spark.createDataFrame(rows, "name string, id bigint, amount bigint")
    result_df = with_running_total(df, "total", F.col("amount"), ["name"], ["id"])

    assert column(result_df, "total", by="id") == expected


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 2000, 30_001])
def test_exact_quantiles_match_numpy(spark, size):
    values = np.random.default_rng(size).lognormal(size=(size, 2)).round(1) * [1, -1]
    rows = [(key, *pair) for key, pair in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, "customer_id bigint, up double, down double")

    edges_by_column = exact_quantiles(df, ["up", "down"], 5)

    edge_values = np.array(
        [[float(edge.value) for edge in edges] for edges in edges_by_column.values()]
    )
    assert edge_values.T == pytest.approx(
        np.quantile(values, np.linspace(0, 1, 6), axis=0)
    )


def test_exact_and_approximate_medians(spark):
    df = spark.range(1000).selectExpr("id AS customer_id", "double(id * id) AS value")
    assert exact_median(df, "value") == (499**2 + 500**2) / 2
    assert 495**2 <= approximate_median(df, "value") <= 505**2
    assert exact_median(df.limit(0), "value") is None


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    join_key = F.expr("CASE WHEN id > 1000 THEN 5 WHEN id > 0 THEN id END")
    skewed_df = spark.range(4000).withColumn("key", join_key)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS answer")

    joined_df = joins.salted_lookup(skewed_df, lookup_df, ["key"], "id")

    assert max_partition_fraction(joined_df) < 0.25
    answers = column(joined_df, "answer", by="id")
    assert answers == [None, *range(-1, -500, -1), *[None] * 501, *[-5] * 2999]


def test_prefilter_applies_only_within_broadcast_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert joins.prefilter_by_keys(df, keys_df, ["id"], 3).count() == 3
    assert (
        joins.prefilter_by_keys(df, keys_df, ["id"], joins.MAX_BROADCAST_KEYS + 1) is df
    )
