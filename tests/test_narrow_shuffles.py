"""Aggregations scale their partition count with input size, even if the session sets few shuffle partitions."""

import re

import pytest

from patronage import cli
from patronage.operators import cleaning, customers
from patronage.sources.tables import INVOICE_LINES, LOOKUP_REQUESTS, SCORE_REQUESTS
from tests.samples import make_line
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_table,
    collect_records,
    run_reference_sql,
)
from tests.test_splits import count_rows_per_task

DEDUP_JOBS = [
    "cleaning_funnel",
    "top_countries",
    "repeated_lines",
    "clean_transactions",
    "top_products",
    "monthly_revenue",
    "basic_facts",
]
BACKTESTS = ["action_backtest", "forecast_backtest"]
PROFILING_JOBS = [
    *BACKTESTS,
    "action_counts",
    "rescore_decision_matrix",
    "action_matrix",
    "action_matrix_approx",
    "assign_centers",
    "bgnbd_loglik",
    "build_lifetime_value",
    "churn_features",
    "classification_report",
    "compare_churn_models",
    "customer_lifetime_value",
]
SQL_REFERENCE_JOBS = [
    "cleaning_funnel",
    "top_countries",
    "repeated_lines",
    "top_products",
    "monthly_revenue",
    "basic_facts",
    "action_counts",
    "action_matrix",
    "assign_centers",
    "bgnbd_loglik",
    "churn_features",
    "classification_report",
    "customer_lifetime_value",
]

LINES_PER_TASK = 400
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# Synthetic data: 1,000 two-line orders, half of them from one customer, plus one much later line.
HISTORY = [
    make_line(customer_id=order * (order % 2), invoice=str(order), stock_code=code)
    for order in range(1000)
    for code in "AB"
] + [make_line(invoice_date="12/1/24 9:05")]
# Synthetic data: a single large order in which one line is heavily duplicated.
HUGE_ORDER = [
    make_line(invoice=None, stock_code=str(min(i, 1500))) for i in range(3000)
]


@pytest.fixture(scope="module")
def history_dir(make_data_dir):
    return make_data_dir({INVOICE_LINES: HISTORY})


@pytest.fixture(scope="module")
def lopsided_dir(make_data_dir, odd_dir):
    lines = read_table(odd_dir, INVOICE_LINES) + HUGE_ORDER
    return make_data_dir(
        {INVOICE_LINES: lines, SCORE_REQUESTS: [], LOOKUP_REQUESTS: []}
    )


@pytest.fixture(autouse=True)
def narrow_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", LINES_PER_TASK)
    original_partitions = spark.conf.get(SHUFFLE_SETTING)
    spark.conf.set(SHUFFLE_SETTING, "1")
    yield
    spark.conf.set(SHUFFLE_SETTING, original_partitions)


@pytest.mark.parametrize("job", DEDUP_JOBS + PROFILING_JOBS)
def test_dedup_partition_size_is_bounded(spark, history_dir, monkeypatch, job):
    original_count_copies = cleaning._count_copies
    partition_sizes = []

    def record_sizes_and_abort(*args):
        partition_sizes.extend(count_rows_per_task(original_count_copies(*args)))
        raise InterruptedError

    monkeypatch.setattr(cleaning, "_count_copies", record_sizes_and_abort)
    with pytest.raises(InterruptedError):
        cli.JOBS[job](spark, history_dir)

    assert sum(partition_sizes) == len(HISTORY)
    assert max(partition_sizes) < 1.5 * LINES_PER_TASK
    assert spark.conf.get(SHUFFLE_SETTING) == "1"


@pytest.mark.parametrize("job", SQL_REFERENCE_JOBS)
def test_job_matches_reference_sql_after_repartitioning(spark, lopsided_dir, job):
    assert_same_rows(
        cli.JOBS[job](spark, lopsided_dir), run_reference_sql(job, lopsided_dir)
    )


def test_large_order_and_heavily_duplicated_line_do_not_skew_partitions(
    spark, monkeypatch
):
    original_count_copies = cleaning._count_copies
    input_sizes = []

    def record_input_sizes(lines_df, *args):
        input_sizes.extend(count_rows_per_task(lines_df))
        return original_count_copies(lines_df, *args)

    monkeypatch.setattr(cleaning, "_count_copies", record_input_sizes)
    raw_df = make_input_df(spark, INVOICE_LINES, HISTORY + HUGE_ORDER).repartition(13)

    output_sizes = count_rows_per_task(cleaning.clean_lines(raw_df))

    assert sum(input_sizes) == len(HISTORY) + len(HUGE_ORDER)
    assert sum(output_sizes) == len(HISTORY) + 1501
    assert max(input_sizes + output_sizes) < LINES_PER_TASK


@pytest.mark.parametrize("job", PROFILING_JOBS)
def test_only_customer_totals_use_session_shuffle_partitions(
    spark, history_dir, monkeypatch, capsys, job
):
    def explain_and_abort(totals_df):
        totals_df.explain()
        raise InterruptedError

    monkeypatch.setattr(customers, "materialize", explain_and_abort)
    with pytest.raises(InterruptedError):
        cli.JOBS[job](spark, history_dir)

    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", capsys.readouterr().out
    )
    (final_keys, _), *upstream_shuffles = shuffles
    assert re.fullmatch(r"customer_id#\d+L", final_keys)
    # Backtests have already materialized their orders; other jobs shuffle lines and orders once each.
    assert len(upstream_shuffles) == (1 if job in BACKTESTS else 2)
    assert all(
        int(num_partitions) >= 1000 / LINES_PER_TASK
        for _, num_partitions in upstream_shuffles
    )


def test_profiles_are_independent_of_partitioning(spark, lopsided_dir, monkeypatch):
    raw_df = INVOICE_LINES.read(spark, lopsided_dir)
    profiles_df = customers.customer_profiles(
        cleaning.clean_orders(raw_df), row_count=raw_df.count()
    )
    orders_df = cleaning.clean_orders(raw_df)

    monkeypatch.setattr(cleaning, "LINES_PER_TASK", raw_df.count())

    assert_same_rows(orders_df, collect_records(cleaning.clean_orders(raw_df)))
    assert_same_rows(
        profiles_df,
        collect_records(customers.customer_profiles(cleaning.clean_lines(raw_df))),
    )
