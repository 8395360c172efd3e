"""Request parsing, validation and scoring."""

import math

import pytest

from patronage.operators import requests
from patronage.operators.decisions import with_action
from patronage.operators.scoring import Scorer, score_lookup_batch, score_request_batch
from patronage.plans import serving
from patronage.plans.decisions import action_matrix_approx
from patronage.sources.model_store import stored_trees
from patronage.sources.tables import REQUEST_MESSAGES, SCORE_REQUESTS
from tests import by_hand
from tests.samples import make_edge_case_messages, make_request
from tests.support import (
    assert_same_rows,
    column,
    make_input_df,
    collect_as_map,
    run_reference_sql,
)

FIRST, LAST, ORDERS, SPENT = requests.REQUEST_FIELDS
BAD_DATES = [
    "bad",
    "2023-02-29",
    "0000-01-01",
    " 2020-1-1",
    "2020-1-1\n",
    "2020-01",
    "20-01-01",
]


def test_payload_parsing_is_as_strict_as_json_module(
    spark, data_dir, make_data_dir, output_dir, written
):
    messages = make_edge_case_messages(data_dir)
    payloads = {message["message_id"]: message["payload"] for message in messages}
    fields_by_id = {
        key: by_hand.parse_request_fields(payload) for key, payload in payloads.items()
    }
    null_fields = dict.fromkeys(requests.REQUEST_FIELDS)
    expected = [
        {
            "message_id": key,
            "well_formed": fields is not None,
            **(fields or null_fields),
        }
        for key, fields in fields_by_id.items()
    ]

    messages_dir = make_data_dir({REQUEST_MESSAGES: messages})
    assert_same_rows(
        serving.parse_request_messages(spark, messages_dir, output_dir), expected
    )
    malformed_payloads = collect_as_map(
        written(serving.MALFORMED_MESSAGES), "message_id", "payload"
    )
    assert malformed_payloads == {
        key: payloads[key] for key in payloads if fields_by_id[key] is None
    }


def test_validation_reports_first_failed_rule(spark):
    cases = [
        ({ORDERS: None, FIRST: "soon"}, requests.INVALID_REQUEST),
        *(
            ({SPENT: spent}, requests.INVALID_REQUEST)
            for spent in (None, math.nan, -math.inf)
        ),
        *(
            ({FIRST: bad_date, ORDERS: 0}, requests.BAD_DATE_FORMAT)
            for bad_date in BAD_DATES
        ),
        ({FIRST: "2030-01-02", LAST: "2030-01-01"}, requests.DATES_OUT_OF_ORDER),
        ({LAST: "2025-01-02", ORDERS: 0}, requests.FUTURE_PURCHASE),
        *(
            ({ORDERS: orders, SPENT: -1.0}, requests.NO_ORDERS)
            for orders in (0, -(2**63))
        ),
        ({SPENT: -0.01}, requests.NEGATIVE_SPEND),
        ({FIRST: "2025-1-1", LAST: "2025-01-01", SPENT: 0.0}, None),
    ]
    rows = [
        make_request(request_id, **overrides)
        for request_id, (overrides, _) in enumerate(cases)
    ]
    validated_df = requests.check_requests(make_input_df(spark, SCORE_REQUESTS, rows))
    assert column(validated_df, "error", by="request_id") == [
        error for _, error in cases
    ]


def test_scoring_uses_fallback_ltv_without_lifetime_models(spark, tiny_dir):
    scorer = Scorer(stored_trees(spark, tiny_dir), ltv_median=100.0)
    response = score_request_batch(
        make_input_df(spark, SCORE_REQUESTS, [make_request(1)]), scorer
    ).first()
    assert (response.predicted_ltv, response.ltv_source) == (204.04, "fallback")
    assert response.action_code == (
        "retain" if response.churn_probability > 0.5 else "nurture"
    )


def test_values_at_threshold_are_classified_as_low(spark):
    rows = [(0, 0.5, 10.0), (1, 0.51, 10.0), (2, 0.5, 10.1), (3, 0.51, 10.1)]
    scored_df = spark.createDataFrame(
        rows, "id int, churn_probability double, predicted_ltv double"
    )
    actions = column(with_action(scored_df, ltv_median=10.0), "action_code", by="id")
    assert actions == ["monitor", "let_go", "nurture", "retain"]


def test_approximate_median_changes_few_actions(spark, data_dir):
    exact = {
        row["customer_id"]: row["action_code"]
        for row in run_reference_sql("action_matrix", data_dir)
    }
    approximate = collect_as_map(
        action_matrix_approx(spark, data_dir), "customer_id", "action_code"
    )
    assert approximate.keys() == exact.keys()
    assert len(approximate.items() - exact.items()) <= len(exact) / 200


def test_lookup_rescores_churn_but_keeps_stored_action(spark, tiny_dir):
    stale_values = (9, 900.0, 500.0, -1.0, "stale")
    matrix_df = spark.createDataFrame(
        [(1, *stale_values, "⚪ Let Go"), (2, *stale_values, "Call them")],
        "customer_id bigint, frequency bigint, monetary double, predicted_ltv double,"
        " churn_probability double, action_code string, action string",
    )
    lookups_df = spark.createDataFrame(
        enumerate([1, 2, 3, None]), "lookup_id int, customer_id bigint"
    )

    responses_df = score_lookup_batch(
        lookups_df, matrix_df, stored_trees(spark, tiny_dir)
    )

    mapped, unmapped, *not_found = sorted(responses_df.collect())
    assert 0 < mapped.churn_probability == unmapped.churn_probability < 1
    assert (mapped.action_code, unmapped.action_code, unmapped.action) == (
        "let_go",
        None,
        "Call them",
    )
    assert [row[2:] for row in not_found] == [("Customer not found", *[None] * 6)] * 2


def test_written_ltv_is_rounded_to_cents_and_rejections_are_recorded(
    spark, odd_dir, output_dir, written
):
    responses_df = serving.predict_batch(spark, odd_dir, output_dir)

    written_ltv = collect_as_map(
        written(serving.ANSWERS), "request_id", "predicted_ltv"
    )
    assert written_ltv == pytest.approx(
        collect_as_map(responses_df, "request_id", "predicted_ltv"), abs=0.005
    )
    assert all(value == round(value, 2) for value in written_ltv.values() if value)
    rejected_df = written(serving.REJECTED_REQUESTS)
    failed_df = responses_df.filter("error IS NOT NULL")
    assert set(requests.REQUEST_FIELDS) < set(rejected_df.columns)
    assert collect_as_map(rejected_df, "request_id", "error") == collect_as_map(
        failed_df, "request_id", "error"
    )
