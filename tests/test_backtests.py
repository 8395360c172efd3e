"""Compare backtests with the regular jobs' reference SQL run on a manually truncated history."""

from datetime import timedelta

import pandas as pd
import pytest

from patronage.models.segments import ClusterCenter
from patronage.operators.backtests import segment_transitions, split_history
from patronage.operators.cleaning import clean_orders
from patronage.plans import backtests
from patronage.plans.lifetime import build_lifetime_value
from patronage.sources.tables import INVOICE_LINES, SCORE_REQUESTS
from tests.samples import make_line
from tests.support import assert_same_rows, make_input_df, run_reference_sql


@pytest.fixture(scope="module")
def purchases(odd_dir):
    days = pd.DataFrame(run_reference_sql("period_transactions", odd_dir))
    return days.assign(
        later=days.purchase_day > days.purchase_day.max() - timedelta(days=90)
    )


@pytest.fixture(scope="module")
def earlier_dir(odd_dir, purchases, make_data_dir):
    cutoff_date = purchases[~purchases.later].purchase_day.max()
    valid_lines = (
        line
        for line in run_reference_sql("judged_lines", odd_dir)
        if line["reason"] is None
    )
    calibration_lines = [
        line for line in valid_lines if line["invoice_time"].date() <= cutoff_date
    ]
    assert cutoff_date == purchases.purchase_day.max() - timedelta(days=90)
    return make_data_dir({INVOICE_LINES: calibration_lines, SCORE_REQUESTS: []})


def join_outcomes(customers, purchases):
    outcomes = (
        purchases[purchases.later]
        .groupby("customer_id")
        .day_value.agg(["count", "sum"])
    )
    return customers.join(outcomes, on="customer_id").fillna({"count": 0, "sum": 0.0})


def test_forecast_backtest_does_not_leak_holdout_data(
    spark, odd_dir, earlier_dir, purchases
):
    customers = join_outcomes(
        build_lifetime_value(spark, earlier_dir).toPandas(), purchases
    )
    groups = customers.groupby("repeat_count")
    expected = groups.agg(
        customers=("customer_id", "size"),
        predicted_purchases=("predicted_purchases", "sum"),
        actual_purchases=("count", "sum"),
        predicted_revenue=("predicted_ltv", "sum"),
        actual_revenue=("sum", "sum"),
    )
    result = (
        backtests.forecast_backtest(spark, odd_dir).toPandas().set_index("repeat_count")
    )
    pd.testing.assert_frame_equal(result.sort_index(), expected, check_dtype=False)
    assert result.index.max() > 7


def test_action_backtest_reports_holdout_outcomes_by_action(
    spark, odd_dir, earlier_dir, purchases
):
    customers = join_outcomes(
        pd.DataFrame(run_reference_sql("action_matrix", earlier_dir)), purchases
    )
    expected = customers.groupby("action_code", as_index=False).agg(
        customers=("customer_id", "size"),
        mean_risk_percent=(
            "churn_probability",
            lambda probabilities: 100 * probabilities.mean(),
        ),
        silent_percent=("count", lambda counts: 100 * (counts == 0).mean()),
        predicted_revenue=("predicted_ltv", "sum"),
        actual_revenue=("sum", "sum"),
    )
    assert_same_rows(
        backtests.action_backtest(spark, odd_dir), expected.to_dict("records")
    )


def make_history_split(spark, purchases):
    lines = [
        make_line(
            customer_id=customer_id, invoice=str(index), invoice_date=f"{day} 9:05"
        )
        for index, (customer_id, day) in enumerate(purchases)
    ]
    return split_history(clean_orders(make_input_df(spark, INVOICE_LINES, lines)))


def test_customer_age_is_measured_at_cutoff_despite_sales_gap(spark):
    history = make_history_split(spark, [(1, "1/1/24"), (1, "2/1/24"), (1, "6/30/24")])
    assert history.profiles().select(
        "age_days", "idle_days", "repeat_count"
    ).first() == (91, 60, 1)


def test_empty_cluster_does_not_cause_spurious_segment_transitions(spark):
    centers = [
        ClusterCenter(n, (0.0, orders, 0.0), (1e9, 1.0, 1e9))
        for n, orders in enumerate([1, 2, 4])
    ]
    calibration = [
        (1, "1/1/24"),
        (2, "1/2/24"),
        (2, "1/3/24"),
        (3, "1/2/24"),
        (3, "1/3/24"),
    ]
    holdout = [(3, "6/29/24"), (3, "6/30/24"), (4, "4/2/24")]
    assert sorted(
        segment_transitions(
            make_history_split(spark, calibration + holdout), centers
        ).collect()
    ) == [
        ("At Risk", "At Risk", 1),
        ("Loyal Customers", "Champions", 1),
        ("Loyal Customers", "Loyal Customers", 1),
        ("New", "At Risk", 1),
    ]
