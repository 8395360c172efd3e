"""Small edge-case tests for the reporting rules, with hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from patronage.functions.actions import ACTION_LABELS
from patronage.functions.literals import create_local_dataframe
from patronage.models.churn import TreeEnsemble, TreeNode
from patronage.operators import cleaning, dashboard, ranks, traffic
from patronage.operators.scoring import Scorer, compare_live_with_matrix
from patronage.plans import decisions, exploration, serving
from patronage.plans.dashboard import publish_dashboard
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import (
    INVOICE_LINES,
    LOOKUP_REQUESTS,
    MATRIX_SCHEMA,
    SCORE_REQUESTS,
)
from tests.samples import make_line, make_request
from tests.support import make_arrow_table, column, make_input_df, collect_as_map

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)

# Predicts high churn risk for fewer than three orders and low risk otherwise.
ORDERS_TREE = TreeEnsemble(
    [
        TreeNode(0, 0, 0, "frequency", 3.0, 1, 2, 0.0, 2.0),
        TreeNode(1, 0, 1, "leaf", 0.0, 1, 1, 2.0, 1.0),
        TreeNode(2, 0, 1, "leaf", 0.0, 2, 2, -2.0, 1.0),
    ]
)


@pytest.fixture(scope="module")
def sales_dir(make_data_dir):
    """Write 12 sales, each with a distinct product and country; the last three tie on revenue."""
    prices = [12, 11, 10, 9, 8, 7, 6, 5, 4, 1, 1, 1]
    customer_ids = [1, 2, 3, 3, 4, 4, 4, 4, 4, 4, 4, 4]
    sales = [
        make_line(
            invoice=name,
            description=name,
            country=name,
            price=Decimal(price),
            customer_id=customer_id,
        )
        for name, price, customer_id in zip("ABCDEFGHIzZY", prices, customer_ids)
    ]
    null_names_line = make_line(
        invoice="A", description=None, country=None, invoice_date="5/1/24 0:00"
    )
    return make_data_dir(
        {INVOICE_LINES: [*sales, null_names_line | {"price": Decimal(50)}]}
    )


@pytest.fixture(scope="module")
def matrix(spark):
    """Build an action matrix: 22 customers to retain (last four tied on LTV) and one to monitor."""

    def make_row(customer_id, ltv, churn_probability, action_code):
        segment = "At Risk" if customer_id % 2 else "Hibernating"
        metrics = {"frequency": 1, "monetary": 10.0}
        metrics |= {"predicted_ltv": ltv, "churn_probability": churn_probability}
        labels = {
            "segment": segment,
            "action_code": action_code,
            "action": ACTION_LABELS[action_code],
        }
        return {"customer_id": customer_id, **metrics, **labels}

    rows = [make_row(n, 100.0 + n, 0.75, "retain") for n in range(18)]
    rows += [make_row(n, 50.0, 0.625, "retain") for n in (33, 31, 32, 30)]
    rows += [make_row(40, 1.0, 0.25, "monitor")]
    return spark.createDataFrame(make_arrow_table(MATRIX_SCHEMA, rows))


def test_funnel_attributes_dropped_rows_to_first_failed_rule(spark):
    invalid_lines = [
        make_line(customer_id=None, quantity="0"),
        make_line(quantity="x", price=None),
        make_line(price=Decimal(0), stock_code="M"),
        make_line(stock_code="post"),
        make_line(stock_code="gift_1", invoice_date=None),
    ]
    raw_lines = [
        line for copies, line in enumerate(invalid_lines, 1) for _ in range(copies)
    ]
    raw_lines += (
        [make_line()] * 6
        + [make_line(invoice_date="?")] * 2
        + [make_line(invoice="other")]
    )
    funnel_df = cleaning.cleaning_funnel(make_input_df(spark, INVOICE_LINES, raw_lines))
    assert column(funnel_df, "rows_left", by="step") == [24, 23, 21, 18, 14, 9, 3, 2]
    assert column(funnel_df, "rows_dropped", by="step") == [0, 1, 2, 3, 4, 5, 6, 1]


def test_duplicate_lines_report_surplus_value_and_export_date_range(spark):
    raw_lines = [
        make_line(),
        make_line(quantity="2.0", export_day=date(2024, 6, 1)),
        make_line(),
        make_line(invoice="once"),
    ]
    (row,) = cleaning.repeated_lines(
        make_input_df(spark, INVOICE_LINES, raw_lines)
    ).collect()
    assert (row.copies, row.surplus_value) == (3, 6.0)
    assert (row.first_export_day, row.last_export_day) == (
        date(2024, 3, 8),
        date(2024, 6, 1),
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [(exploration.top_products, "description"), (exploration.top_countries, "country")],
)
def test_top_ten_breaks_ties_by_name(spark, sales_dir, job, name):
    assert "".join(column(job(spark, sales_dir), name, by="position")) == "ABCDEFGHIY"


def test_median_is_interpolated_for_even_customer_count(spark, sales_dir):
    assert exploration.order_count_stats(spark, sales_dir).first() == (1.5, 2, 4)


def test_exploration_report_includes_all_sections(spark, sales_dir):
    rows = exploration.sales_exploration_report(spark, sales_dir).collect()
    expected = {
        ("facts", "customers"): 4,
        ("month", "2024-03-31"): 150,
        ("month", "2024-04-30"): 0,
        ("month", "2024-05-31"): 100,
        ("product", "A"): 24,
        ("country", "Y"): 2,
        ("histogram", "0"): 2,
        ("histogram", "7"): 1,
        ("histogram", "49"): 1,
        ("orders", "median_orders"): 1.5,
    }
    assert {row[:2]: row.value for row in rows if row[:2] in expected} == expected


def test_risk_tier_lower_bounds_are_inclusive(spark):
    rows = enumerate([0.3299, 0.33, 0.6599, 0.66])
    scored_df = create_local_dataframe(
        spark, rows, "customer_id bigint, churn_probability double"
    )
    tiers = column(dashboard.with_risk_tier(scored_df), "risk_tier")
    assert tiers == ["low", "medium", "medium", "high"]


def test_dashboard_publishes_all_four_tables(spark, matrix, output_dir, written):
    model_store.save_matrix(OutputFolder(spark, output_dir), matrix, 1.0)

    assert sorted(publish_dashboard(spark, output_dir).collect()) == [
        ("all", 23, 22, 2153.0, pytest.approx(1600 / 22), "high"),
        ("top20", 23, 20, 2053.0, pytest.approx(73.75), "high"),
    ]
    retention_target_ids = column(
        written("reports/retain_list"), "customer_id", by="position"
    )
    assert retention_target_ids == [*range(17, -1, -1), 30, 31]
    segments_df = written("reports/segment_counts")
    actions_df = written("reports/action_counts")
    assert collect_as_map(segments_df, "segment", "customers") == {
        "Hibernating": 12,
        "At Risk": 11,
    }
    assert collect_as_map(actions_df, "action_code", "customers") == {
        "retain": 22,
        "monitor": 1,
    }


def test_value_is_summed_by_segment_and_action(matrix):
    assert sorted(dashboard.value_by_segment_and_action(matrix).collect()) == [
        ("At Risk", "retain", 11, 110.0, 1081.0, pytest.approx(800 / 11)),
        ("Hibernating", "monitor", 1, 10.0, 1.0, 25.0),
        ("Hibernating", "retain", 11, 110.0, 1072.0, pytest.approx(800 / 11)),
    ]


def test_failed_lookups_are_recorded_once(
    spark, matrix, make_data_dir, output_dir, written
):
    build_folder = OutputFolder(spark, output_dir)
    model_store.save_matrix(build_folder, matrix, 1.0)
    model_store.save_trees(build_folder, ORDERS_TREE)
    requests = [
        {"lookup_id": n, "customer_id": customer_id}
        for n, customer_id in enumerate([40, 41, None])
    ]

    data_dir = make_data_dir({LOOKUP_REQUESTS: requests * 2})
    serving.customer_lookup(spark, data_dir, output_dir, build_dir=output_dir)

    failed_lookups = sorted(written(serving.FAILED_LOOKUPS).collect())
    assert failed_lookups == [
        (1, 41, "Customer not found"),
        (2, None, "Customer not found"),
    ]


@pytest.mark.parametrize("window_rows", [1000, 5])
def test_eleventh_request_in_a_minute_is_rate_limited(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ranks, "MAX_WINDOW_ROWS", window_rows)
    offsets = [*[59] * 11, 60, -1]
    timestamps = (NOON + timedelta(seconds=offset) for offset in offsets)
    requests = [
        make_request(n, received_at=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    requests += [*requests[:3], make_request(13, client_address=None)]
    result_df = traffic.rate_limit(make_input_df(spark, SCORE_REQUESTS, requests))
    assert column(result_df, "position", by="request_id") == [*range(1, 12), 1, 1, 1]
    assert column(result_df.where("NOT allowed"), "request_id", by="request_id") == [10]


def test_daily_outcomes_count_rate_limited_rejected_and_scored_requests(spark):
    requests = [
        make_request(n, total_orders=orders)
        for n, orders in enumerate([0, 2, 2, *[5] * 8, 0])
    ]
    requests += [make_request(20, client_address=None)]
    outcomes_df = traffic.daily_outcomes(
        make_input_df(spark, SCORE_REQUESTS, requests), Scorer(ORDERS_TREE, 0.0)
    )
    counts_by_outcome = {
        row.outcome: (row.requests, row.callers) for row in outcomes_df.collect()
    }
    assert (counts_by_outcome.pop("retain"), counts_by_outcome.pop("nurture")) == (
        (2, 1),
        (8, 2),
    )
    assert counts_by_outcome.pop("rate_limited") == (2, 1)
    assert list(counts_by_outcome.values()) == [(1, 1)]


def test_single_order_ltv_is_zero_in_matrix_but_positive_in_live_scoring(spark):
    rows = [(1, 1, 500.0, 0, 0, 30, 0.0, 0.0), (2, 4, 400.0, 3, 30, 30, 100.0, 80.0)]
    schema = (
        "customer_id bigint, frequency bigint, monetary double, repeat_count bigint,"
        " repeat_recency int, age_days int, mean_value double, predicted_ltv double"
    )
    comparison_df = compare_live_with_matrix(
        create_local_dataframe(spark, rows, schema), Scorer(ORDERS_TREE, 1.0)
    )
    one_time_customer, repeat_customer = sorted(comparison_df.collect())
    assert one_time_customer[3:] == ("let_go", "retain", False)
    assert repeat_customer[3:] == ("nurture", "nurture", True)


def test_approximate_ltv_threshold_splits_customers_in_half(spark, tiny_dir):
    matrix_pdf = decisions.action_matrix_approx(spark, tiny_dir).toPandas()
    (threshold,) = set(matrix_pdf.ltv_cut)
    assert 0.49 <= (matrix_pdf.predicted_ltv <= threshold).mean() <= 0.51
    assert (
        matrix_pdf.action_code.isin(["retain", "nurture"])
        == (matrix_pdf.predicted_ltv > threshold)
    ).all()
