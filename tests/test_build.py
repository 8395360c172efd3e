"""End-to-end tests for creating a build from raw invoice lines and serving from it."""

import csv
import shutil
import statistics
from datetime import date
from pathlib import Path

import pytest

from patronage import cli
from patronage.cli import JOBS
from patronage.errors import ArtifactError
from patronage.functions.actions import ACTION_LABELS
from patronage.operators.boosting import BoostingConfig
from patronage.operators.segments import SEGMENT_NAMES
from patronage.operators.training import train_models
from patronage.plans import dashboard, decisions, ingest, inquiries, merging, serving
from patronage.plans.decisions import build_decision_matrix, rescore_decision_matrix
from patronage.sources import model_store, tables
from patronage.sources.outputs import OutputFolder
from tests import by_hand
from tests.samples import HEADER
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_records,
    run_reference_sql,
    write_table,
)

INPUT_TABLES = (tables.INVOICE_LINES, tables.SCORE_REQUESTS, tables.LOOKUP_REQUESTS)
ONE_TREE = BoostingConfig(trees=1)


@pytest.fixture(scope="module")
def build_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("build"))


@pytest.fixture(scope="module", autouse=True)
def answers(spark, data_dir, build_dir):
    return collect_records(serving.build_and_serve(spark, data_dir, build_dir))


@pytest.fixture(scope="module")
def built(spark, build_dir):
    return lambda name: spark.read.parquet(
        OutputFolder(spark, build_dir).current().path(name)
    )


@pytest.fixture(scope="module")
def fitted_dir(data_dir, built, make_data_dir):
    """Create a data directory with the stored models replaced by the build's fitted models."""
    (purchase_params,) = collect_records(built(model_store.PURCHASE_MODEL))
    (spend_params,) = collect_records(built(model_store.SPEND_MODEL))
    return make_data_dir(
        {
            **{table: read_table(data_dir, table) for table in INPUT_TABLES},
            tables.LTV_MODELS: [{"model_id": 1, **purchase_params, **spend_params}],
            tables.CHURN_TREES: collect_records(built(model_store.TREE_MODEL)),
            tables.SEGMENT_CENTERS: collect_records(built(model_store.CENTERS)),
        }
    )


def copy_build_dir(build_dir, tmp_path, without=""):
    return shutil.copytree(
        build_dir, f"{tmp_path}/build", ignore=shutil.ignore_patterns(without)
    )


def test_decision_matrix_matches_rescoring_with_saved_models(built, fitted_dir):
    assert_same_rows(
        built("decision_matrix"),
        run_reference_sql("rescore_decision_matrix", fitted_dir),
    )


def test_fitted_models_cover_all_segments_and_beat_frequency_baseline(built):
    matrix = built("decision_matrix").toPandas()
    assert set(matrix.segment) == set(SEGMENT_NAMES)
    assert set(matrix.action) == set(ACTION_LABELS.values())
    baseline_auc = by_hand.roc_auc(matrix.churned, -matrix.frequency)
    assert by_hand.roc_auc(matrix.churned, matrix.churn_probability) > baseline_auc


def test_batch_predictions_match_reference_sql_with_saved_models(
    answers, built, fitted_dir
):
    median_ltv = statistics.median(built("decision_matrix").toPandas().predicted_ltv)
    expected = run_reference_sql("predict_batch", fitted_dir)
    for row in expected:
        row["ltv_median"] = None if row["error"] else median_ltv
    assert_same_rows(answers, select_columns(expected, *answers[0]))


def test_lookups_and_dashboard_require_only_build_artifacts(
    spark, build_dir, fitted_dir, tmp_path
):
    requests = read_table(fitted_dir, tables.LOOKUP_REQUESTS)
    lookups_dir = write_table(tmp_path, tables.LOOKUP_REQUESTS, requests)
    lookups_df = serving.customer_lookup(spark, lookups_dir, build_dir=build_dir)
    kpis_df = dashboard.publish_dashboard(spark, build_dir)

    assert_same_rows(lookups_df, run_reference_sql("customer_lookup", fitted_dir))
    assert_same_rows(kpis_df, run_reference_sql("dashboard_kpis", fitted_dir))


def test_single_customer_requests_match_batch_results(
    spark, data_dir, build_dir, built, answers
):
    expected = next(row for row in answers if row["ltv_source"] == "model")
    requests_by_id = {
        row["request_id"]: row for row in read_table(data_dir, tables.SCORE_REQUESTS)
    }
    _, received_at, _, *fields = requests_by_id[expected["request_id"]].values()
    scored_df = inquiries.score_customer(
        spark, build_dir, *fields, today=received_at.date()
    )
    shared_columns = ("predicted_ltv", "churn_probability", "action_code")
    assert scored_df.select(*shared_columns).first() == pytest.approx(
        (
            round(expected["predicted_ltv"], 2),
            expected["churn_probability"],
            expected["action_code"],
        )
    )
    backdated_df = inquiries.score_customer(
        spark, build_dir, *fields, today=date(2000, 1, 1)
    )
    assert "future" in backdated_df.first().error

    row = built("decision_matrix").first()
    assert (
        inquiries.show_customer(spark, build_dir, row.customer_id).drop("error").first()
        == row
    )
    assert (
        inquiries.show_customer(spark, build_dir, -99).first().error
        == "Customer not found"
    )


@pytest.mark.parametrize("name", ["top_products", "churn_rate", "retain_list"])
def test_build_dir_can_be_used_as_data_dir(spark, build_dir, fitted_dir, name):
    assert_same_rows(JOBS[name](spark, build_dir), run_reference_sql(name, fitted_dir))


def test_build_contains_lines_reports_and_100_trees(spark, data_dir, build_dir, built):
    assert built("lines/status=clean").count() == len(
        run_reference_sql("clean_transactions", data_dir)
    )
    assert built("lines/status=quarantined").count() > 0
    assert built("reports/held_out_classes").count() == 10
    assert built("reports/held_out_roc_auc").count() == 2
    assert built("reports/cross_validation").count() == 5
    models = model_store.load_churn_models(OutputFolder(spark, build_dir).current())
    assert len(models.trees.roots) == 100
    ltv_values = built("decision_matrix").toPandas().predicted_ltv
    health = inquiries.check_health(spark, build_dir).first()
    assert health == (
        "ok",
        True,
        False,
        "",
        "",
        len(ltv_values),
        pytest.approx(ltv_values.median()),
    )


@pytest.mark.parametrize("missing", ["churn_trees", "decision_matrix"])
def test_scoring_fails_without_trees_or_decision_matrix(
    spark, data_dir, build_dir, tmp_path, output_dir, written, missing
):
    with pytest.raises(ArtifactError, match=missing):
        serving.predict_batch(
            spark, data_dir, output_dir, copy_build_dir(build_dir, tmp_path, missing)
        )
    assert written("reports/health").first()[:2] == ("degraded", False)


def test_unreadable_ltv_model_is_reported_and_triggers_fallback(
    spark, data_dir, build_dir, tmp_path, output_dir, written
):
    copied_dir = copy_build_dir(build_dir, tmp_path, without="spend")
    model_path = OutputFolder(spark, copied_dir).current().path(model_store.SPEND_MODEL)
    Path(model_path).write_text("made up for the test; no Parquet")

    predictions_df = serving.predict_batch(spark, data_dir, output_dir, copied_dir)

    assert {row["ltv_source"] for row in collect_records(predictions_df)} == {
        "fallback",
        None,
    }
    health = written("reports/health").first()
    assert health[:5] == (
        "ok",
        True,
        True,
        "ggf",
        f"ggf: the model at {model_path} is unreadable",
    )


def test_rebuild_replaces_previous_build_atomically(
    spark, tiny_dir, build_dir, tmp_path, monkeypatch
):
    folder = OutputFolder(spark, copy_build_dir(build_dir, tmp_path))
    dashboard.publish_dashboard(spark, folder.root)
    health_df = inquiries.check_health(spark, build_dir)
    stats_df = JOBS["basic_facts"](spark, build_dir)

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(decisions, "fit_models")
        build_decision_matrix(spark, tiny_dir, folder.root)
    assert inquiries.check_health(spark, folder.root).first() == health_df.first()
    assert JOBS["basic_facts"](spark, folder.root).first() == stats_df.first()

    csv_dir = tmp_path / "exports"
    csv_dir.mkdir()
    validated_lines = run_reference_sql("judged_lines", tiny_dir)
    iso_date_lines = (
        row | {"invoice_date": row["invoice_time"]} for row in validated_lines
    )
    lines = select_columns(iso_date_lines, *tables.LINE_FIELDS)
    with open(csv_dir / "history.csv", "w", encoding="latin-1", newline="") as csv_file:
        csv.writer(csv_file).writerows([HEADER.split(","), *map(dict.values, lines)])
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(
        decisions, "train_models", lambda split_df, _: train_models(split_df, ONE_TREE)
    )
    options = ["--from-csv", "--date-format", "iso", "--output-dir", folder.root]
    assert cli.main(["build_decision_matrix", str(csv_dir), *options]) == 0

    expected = run_reference_sql("rfm_scores", tiny_dir)
    new_build = folder.current()
    assert_same_rows(model_store.load_matrix(new_build).select(*expected[0]), expected)
    assert len(model_store.load_trees(new_build).roots) == 1
    assert inquiries.check_health(spark, folder.root).first().customers == len(expected)
    assert new_build.holds(ingest.OVERLONG_RECORDS) and not new_build.holds(
        "reports/key_figures"
    )


def test_merge_build_and_rescore_read_stored_lines(
    spark, tiny_dir, make_data_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    new_build_dir = str(tmp_path / "build")
    files = read_table(tiny_dir, tables.EXPORT_FILES)
    all_lines = read_table(tiny_dir, tables.INVOICE_LINES) + by_hand.parse_export_lines(
        files
    )
    merged_dir = make_data_dir(
        {tables.INVOICE_LINES: all_lines, tables.SCORE_REQUESTS: []}
    )
    no_history_dir = make_data_dir({tables.EXPORT_FILES: files})

    ingest.clean_transactions(spark, tiny_dir, store_dir)
    merging.merge_new_exports(spark, no_history_dir, store_dir)
    matrix_df = build_decision_matrix(
        spark, store_dir, new_build_dir, boosting=ONE_TREE
    )
    rescored_df = rescore_decision_matrix(spark, store_dir, model_dir=no_history_dir)

    expected_scores = run_reference_sql("rfm_scores", merged_dir)
    assert_same_rows(matrix_df.select(*expected_scores[0]), expected_scores)
    assert_same_rows(
        rescored_df, run_reference_sql("rescore_decision_matrix", merged_dir)
    )


@pytest.mark.parametrize(
    "table", [tables.LTV_MODELS, tables.CHURN_TREES, tables.SEGMENT_CENTERS]
)
def test_rescore_error_identifies_missing_model(spark, make_data_dir, table):
    with pytest.raises(ArtifactError, match=table.name):
        rescore_decision_matrix(spark, make_data_dir({table: []}))
