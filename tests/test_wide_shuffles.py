"""Tests that rows per task stay bounded even when the shuffle partition count looks sufficient.

Spark reads each Parquet row group in a single task and coalesces small shuffle partitions by
byte size, so a high partition count alone does not bound the rows per task.
"""

import re

import pytest

from patronage import cli
from patronage.operators import cleaning, customers
from patronage.sources.tables import INVOICE_LINES
from tests.test_narrow_shuffles import HISTORY, LINES_PER_TASK, SHUFFLE_SETTING
from tests.test_splits import count_rows_per_task

REPORTS = [
    "top_products",
    "monthly_revenue",
    "basic_facts",
]
PROFILING_JOBS = [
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


@pytest.fixture(scope="module")
def history_dir(spark, make_data_dir):
    """Return a data directory with synthetic invoice lines in a single row group."""
    data_dir = make_data_dir({INVOICE_LINES: HISTORY})
    assert count_rows_per_task(INVOICE_LINES.read(spark, data_dir)) == [len(HISTORY)]
    return data_dir


@pytest.fixture(autouse=True)
def wide_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", LINES_PER_TASK)
    original_partitions = spark.conf.get(SHUFFLE_SETTING)
    spark.conf.set(SHUFFLE_SETTING, "200")
    yield
    spark.conf.set(SHUFFLE_SETTING, original_partitions)


@pytest.mark.parametrize("job", REPORTS + PROFILING_JOBS)
def test_deduplication_splits_large_row_group_across_tasks(
    spark, history_dir, monkeypatch, job
):
    original_count_copies = cleaning._count_copies
    input_counts = []
    output_counts = []

    def record_counts_and_abort(lines, *args):
        input_counts.extend(count_rows_per_task(lines))
        output_counts.extend(count_rows_per_task(original_count_copies(lines, *args)))
        raise InterruptedError

    monkeypatch.setattr(cleaning, "_count_copies", record_counts_and_abort)
    with pytest.raises(InterruptedError):
        cli.JOBS[job](spark, history_dir)

    assert sum(input_counts) == sum(output_counts) == len(HISTORY)
    assert max(input_counts + output_counts) < 1.5 * LINES_PER_TASK


@pytest.mark.parametrize("job", PROFILING_JOBS)
def test_invoice_and_daily_aggregation_partitions_cannot_be_coalesced(
    spark, history_dir, monkeypatch, capsys, job
):
    def explain_and_abort(totals_df):
        totals_df.explain()
        raise InterruptedError

    monkeypatch.setattr(customers, "materialize", explain_and_abort)
    with pytest.raises(InterruptedError):
        cli.JOBS[job](spark, history_dir)

    plan = capsys.readouterr().out
    (final_keys, *_), *upstream_exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), (\w+)", plan
    )
    assert re.fullmatch(r"customer_id#\d+L", final_keys)
    assert [origin for *_, origin in upstream_exchanges] == ["REPARTITION_BY_NUM"] * 2
    assert all(
        int(num_partitions) >= len(HISTORY) / LINES_PER_TASK
        for _, num_partitions, _ in upstream_exchanges
    )
