"""Tests for customer metrics, RFM scores and exploratory stats on small, hand-checkable data."""

import math
import random
from datetime import date
from decimal import Decimal

import pytest

from patronage.errors import DuplicateBinEdgeError
from patronage.operators import cleaning, exploration, rfm
from patronage.operators.customers import SUMMARY_COLUMNS, customer_profiles
from patronage.plans.exploration import basic_facts_approx
from patronage.plans.segmentation import rfm_scores_approx
from patronage.sources.tables import INVOICE_LINES
from tests.samples import MEASURES_SCHEMA, make_line
from tests.support import (
    assert_same_rows,
    column,
    make_input_df,
    select_columns,
    collect_records,
    run_reference_sql,
)


def make_clean_lines(spark, *lines):
    return cleaning.clean_lines(make_input_df(spark, INVOICE_LINES, lines))


def make_sale(invoice, invoice_date, price, **overrides):
    return make_line(
        invoice=invoice,
        invoice_date=invoice_date,
        quantity="1",
        price=Decimal(price),
        **overrides,
    )


def test_purchases_count_distinct_days_and_orders_count_distinct_invoices(spark):
    lines_df = make_clean_lines(
        spark,
        make_sale("A", "1/1/24 8:00", 5),
        make_sale("B", "1/1/24 23:59", 5),
        make_sale("B", "1/11/24 0:00", 20),
        make_sale(None, "1/31/24 9:00", 40),
        make_sale("A", "2/20/24 9:00", 7, customer_id=2),
    )
    profiles_df = customer_profiles(lines_df).orderBy("customer_id")
    assert profiles_df.select("frequency", "monetary", *SUMMARY_COLUMNS).collect() == [
        (2, 70.0, 2, 30, 50, 30.0),
        (1, 7.0, 0, 0, 0, 0.0),
    ]


def test_recency_and_churn_use_elapsed_days_not_calendar_dates(spark):
    timestamps = ["4/1/24 12:00", "3/31/24 23:00", "1/1/24 13:00", "1/1/24 12:00"]
    lines = (
        make_line(customer_id=index, invoice_date=ts)
        for index, ts in enumerate(timestamps)
    )
    profiles_df = customer_profiles(make_clean_lines(spark, *lines))
    assert column(profiles_df, "recency") == [1, 1, 91, 92]
    assert column(profiles_df, "churned") == [0, 0, 0, 1]


def test_monthly_revenue_fills_missing_months_with_zero(spark):
    lines_df = make_clean_lines(
        spark, make_sale("A", "1/31/20 23:59", 1), make_sale("B", "3/1/20 0:00", 2)
    )
    revenue_by_month = dict(exploration.monthly_revenue(lines_df).collect())
    assert revenue_by_month == {
        date(2020, 1, 31): 1.0,
        date(2020, 2, 29): 0.0,
        date(2020, 3, 31): 2.0,
    }


def test_identical_order_counts_fall_in_middle_bin(spark):
    counts_df = spark.createDataFrame(
        [(1, 3), (2, 3)], "customer_id bigint, orders bigint"
    )
    bins = sorted(exploration.order_count_histogram(counts_df).collect())
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (2.5, 3.5)
    assert [row.customers for row in bins] == [0] * 25 + [2] + [0] * 24


def test_approximate_summary_stats_are_close_to_exact(
    spark, data_dir, odd_dir, make_data_dir
):
    for input_dir in (data_dir, odd_dir, make_data_dir({INVOICE_LINES: []})):
        (approximate,) = collect_records(basic_facts_approx(spark, input_dir))
        (exact,) = run_reference_sql("basic_facts", input_dir)
        for name in ("first_time", "last_time"):
            assert approximate[name] == exact[name]
        for name in ("customers", "products", "countries"):
            assert approximate[name] == pytest.approx(exact[name], rel=0.03)


def test_approximate_distinct_counts_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id AS customer_id",
        "'' AS stock_code",
        "NULL AS country",
        "NULL AS invoice_date",
    )
    stats = exploration.approximate_summary_stats(lines_df).first()

    assert stats[2:] == (pytest.approx(100_000, rel=0.03), 1, 0)
    assert (
        exploration.approximate_summary_stats(
            lines_df.union(lines_df).repartition(7)
        ).first()
        == stats
    )


def test_frequency_is_binned_by_rank_with_interpolated_edges(spark):
    customers_df = spark.createDataFrame(
        [(n, n, 1, float(n)) for n in range(7)], MEASURES_SCHEMA
    )
    scored_df = rfm.with_scores(customers_df, rfm.exact_cut_points(customers_df))
    assert column(scored_df, "rfm_score") == [
        "511",
        "511",
        "422",
        "333",
        "244",
        "155",
        "155",
    ]


def test_duplicate_bin_edges_raise_unless_allowed(spark):
    customers_df = spark.createDataFrame(
        [(n, n, 1, 1.0 + n // 4) for n in range(5)], MEASURES_SCHEMA
    )
    with pytest.raises(DuplicateBinEdgeError, match="for monetary$"):
        rfm.exact_cut_points(customers_df)

    scored_df = rfm.with_scores(
        customers_df, rfm.exact_cut_points(customers_df, allow_repeats=True)
    )
    assert column(scored_df, "m_score") == [1, 1, 1, 1, 5]
    edges_df = rfm.quintile_edges(customers_df).filter("measure = 'monetary'")
    assert column(edges_df, "repeated_edge", by="bin") == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert column(edges_df, "customers", by="bin") == [4, 0, 0, 0, 1]


@pytest.mark.parametrize("size", [1, 7, 30_000])
def test_approximate_cut_points_are_within_one_percentile_of_exact(spark, size):
    rng = random.Random(size)
    ids = range(2**62, 2**62 + size)
    recency = [rng.randrange(400) for _ in ids]
    frequency = [rng.choice([1, 1, rng.randrange(9)]) for _ in ids]
    monetary = [rng.expovariate(1) for _ in ids]
    customers_df = spark.createDataFrame(
        zip(ids, recency, frequency, monetary), MEASURES_SCHEMA
    )

    sorted_metrics = map(sorted, (recency, zip(frequency, ids), monetary))
    for cut_points, values in zip(
        rfm.approximate_cut_points(customers_df), sorted_metrics, strict=True
    ):
        assert len(cut_points) == 4
        for quintile, cut_point in enumerate(cut_points, start=1):
            min_rank = math.floor((quintile / 5 - 0.01) * (size - 1))
            max_rank = math.ceil((quintile / 5 + 0.01) * (size - 1))
            assert values[min_rank] <= cut_point <= values[max_rank]


def test_approximate_scores_differ_for_at_most_one_customer_per_cut_point(
    spark, odd_dir
):
    exact = run_reference_sql("rfm_scores", odd_dir)
    approximate_df = rfm_scores_approx(spark, odd_dir)

    metric_columns = ("customer_id", "recency", "frequency", "monetary")
    assert_same_rows(
        approximate_df.select(*metric_columns), select_columns(exact, *metric_columns)
    )
    exact_scores = {(row["customer_id"], row["rfm_score"]) for row in exact}
    assert (
        len(
            exact_scores
            - set(approximate_df.select("customer_id", "rfm_score").collect())
        )
        <= 12
    )
