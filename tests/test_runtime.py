"""Checkpoint and output storage, query plan constraints, and the CLI."""

import re

import pytest
from pyspark.sql import functions as F

from patronage import cli, runtime
from patronage.errors import ConfigurationError
from patronage.operators.scoring import Scorer, score_request_batch
from patronage.plans import exploration, inputs
from patronage.sources import model_store
from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import SCORE_REQUESTS
from tests.support import assert_same_rows, collect_records, run_reference_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_intermediate_results_use_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    original_dir = spark.conf.get(
        runtime.CHECKPOINT_SETTING, None
    ) or runtime.shared_folder(spark)
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "patronage.test.checkpoint.dir")
    spark.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    try:
        assert runtime.materialize(spark.range(10)).count() == 10
        assert str(tmp_path) in OutputFolder(spark).root
    finally:
        spark.conf.unset(runtime.CHECKPOINT_SETTING)
        spark.sparkContext.setCheckpointDir(original_dir)
    assert list(tmp_path.rglob("part-*"))


def test_temporary_folder_raises_on_cluster():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.temporary_folder("yarn")


@pytest.mark.parametrize("name", ["rate_limit", "smote_oversample"])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, odd_dir, many_tasks, name
):
    result_df = cli.JOBS[name](spark, odd_dir)
    expected = collect_records(result_df)

    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)

    assert_same_rows(result_df, expected)


def test_upserts_replace_earlier_rows_and_reads_start_at_latest_snapshot(
    spark, tmp_path
):
    table = BatchedTable(
        "totals", "name string, total int", keys=("name",), snapshot_every=2
    )
    folder = OutputFolder(spark, str(tmp_path))
    batches = [
        (0, {"a": 1, None: 1}),
        (1, {"b": 2}),
        (2, {"x": 0}),
        (2, {None: 3}),
        (3, {"b": 4}),
    ]
    assert table.read(folder).isEmpty()
    for batch_id, rows in batches:
        table.write(folder, spark.createDataFrame(rows.items(), table.schema), batch_id)

    assert dict(table.read(folder, before=2).collect()) == {"a": 1, None: 1, "b": 2}
    for file in (tmp_path / "totals/batch_id=0").glob("*.parquet"):
        file.write_text("corrupted by the test, so that reading it would fail")
    assert dict(table.read(folder).collect()) == {"a": 1, None: 3, "b": 4}


def test_orders_per_customer_prunes_columns_and_pushes_down_filters(
    spark, tiny_dir, plan_of
):
    plan = plan_of(exploration.orders_per_customer(spark, tiny_dir))
    assert "description" not in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(customer_id\).*GreaterThan\(price,0.00\)", plan
    )


def test_clean_lines_deduplicates_before_shuffle_and_parses_dates_once(
    spark, tiny_dir, plan_of
):
    plan = plan_of(inputs.clean_lines(spark, tiny_dir))
    assert re.findall(r"Exchange \(\d+\)\s+\+- (\w+)", plan) == ["HashAggregate"]
    assert plan.count("gettimestamp") == 1


def test_request_scoring_avoids_shuffle_and_runs_each_model_once(
    spark, tiny_dir, plan_of
):
    trees = model_store.stored_trees(spark, tiny_dir)
    scorer = Scorer(trees, 50.0, model_store.stored_lifetime_models(spark, tiny_dir))
    plan = plan_of(score_request_batch(SCORE_REQUESTS.read(spark, tiny_dir), scorer))
    assert "Exchange" not in plan
    assert len(re.findall(r"ArrowEvalPython \(", plan)) == 2


def test_rate_limit_shuffles_normal_traffic_once(spark, tiny_dir, plan_of):
    assert (
        len(
            re.findall(r"Exchange \(", plan_of(cli.JOBS["rate_limit"](spark, tiny_dir)))
        )
        == 1
    )


def test_cli_writes_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = ["--output-dir", str(tmp_path), "--result", str(tmp_path / "result")]

    assert cli.main(["validate_requests", tiny_dir, *path_args]) == 0

    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, run_reference_sql("validate_requests", tiny_dir))
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine/rejected_requests"))
    assert rejected_df.count() == result_df.filter(F.isnotnull("error")).count()


def test_cli_logs_job_failure_reason(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["publish_dashboard", str(tmp_path)]) == 1
    assert "decision matrix" in caplog.text
