"""Incremental export merges match a full recompute and are idempotent."""

from collections import Counter

import pytest

from patronage.operators import joins
from patronage.operators.cleaning import prepare_sales_for_storage
from patronage.plans import lifetime, merging
from patronage.sources import exports, model_store
from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import EXPORT_FILES, INVOICE_LINES, SCORE_REQUESTS
from tests import by_hand
from tests.samples import HEADER, make_export_file, make_line
from tests.support import (
    assert_same_rows,
    make_input_df,
    select_columns,
    read_table,
    collect_records,
    run_reference_sql,
)

HISTORY = [
    make_line(),
    make_line(customer_id=2, country=None),
    make_line(customer_id=3, invoice=None),
]
NEW_RECORDS = [
    "1001,00417,CORK TRIVET,2.0,3/7/24 9:05,1.5,1.0,Aldmark",
    "1001,00417,CORK TRIVET,2,03/07/24 09:05,1.50,1,Aldmark",
    "1001,00418,CORK MAT,1,5/7/24 9:05,1.50,1,Aldmark",
    "1001,00417,CORK TRIVET,2,3/7/24 9:05,1.50,2,",
    ",00418,CORK MAT,1,3/7/24 9:05,1.50,3,Aldmark",
    "1001,00418,CORK MAT,1,4/1/25 9:05,1.50,4,Aldmark",
    "1002,00418,CORK MAT, BOXED,1,4/1/25 9:05,1.50,4,Aldmark",
    "1003,00418,CORK MAT,1,4/31/25 9:05,1.50,4,Aldmark",
]
NEW_FILE = make_export_file(-1, "\n".join([HEADER, *NEW_RECORDS]))


def reference_merge(make_data_dir, history, files):
    before_dir = make_data_dir({INVOICE_LINES: history})
    after_dir = make_data_dir(
        {INVOICE_LINES: history + by_hand.parse_export_lines(files)}
    )
    counts_before = Counter(
        row["customer_id"]
        for row in run_reference_sql("clean_transactions", before_dir)
    )
    counts_after = Counter(
        row["customer_id"] for row in run_reference_sql("clean_transactions", after_dir)
    )
    customers = run_reference_sql("rfm_base", after_dir)
    for row in customers:
        del row["snapshot_date"]
        row["new_lines"] = (
            counts_after[row["customer_id"]] - counts_before[row["customer_id"]]
        )
        change_if_existing = "updated" if row["new_lines"] else "unchanged"
        row["change"] = (
            change_if_existing if row["customer_id"] in counts_before else "inserted"
        )
    return customers


def test_merge_matches_full_recompute_and_is_idempotent(
    spark, make_data_dir, tiny_dir, tmp_path, monkeypatch
):
    history = read_table(tiny_dir, INVOICE_LINES) + HISTORY
    files = read_table(tiny_dir, EXPORT_FILES) + [NEW_FILE]
    data_dir = make_data_dir({INVOICE_LINES: history, EXPORT_FILES: files})
    expected = reference_merge(make_data_dir, history, files)
    folder = OutputFolder(spark, str(tmp_path / "sales_store"))

    assert_same_rows(
        merging.merge_new_exports(spark, data_dir, str(tmp_path)), expected
    )
    tables = (merging.MERGED_LINES, merging.CUSTOMERS)
    snapshots = {table: collect_records(table.read(folder)) for table in tables}

    quarantine_path = folder.path(merging.OVERLONG_RECORDS)
    quarantined_count = spark.read.parquet(quarantine_path).count()
    monkeypatch.delattr(exports, "read_records")
    rerun_df = merging.merge_new_exports(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rerun_df, [row | {"new_lines": 0, "change": "unchanged"} for row in expected]
    )
    assert spark.read.parquet(quarantine_path).count() == quarantined_count
    for table, rows in snapshots.items():
        assert_same_rows(table.read(folder), rows)


def test_csv_folder_merge_matches_reference_without_broadcast(
    spark, make_data_dir, tmp_path, output_dir, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    first_file = make_export_file(-2, "\n".join([HEADER, *NEW_RECORDS[::2]]))
    for file in (first_file, NEW_FILE):
        (tmp_path / file["file_name"]).write_bytes(file["csv_bytes"])
        merged_df = merging.merge_new_exports(
            spark, str(tmp_path), output_dir, from_csv=True
        )

    expected = reference_merge(
        make_data_dir, by_hand.parse_export_lines([first_file]), [NEW_FILE]
    )
    assert_same_rows(merged_df, expected)


def test_interrupted_load_is_not_committed_and_can_be_retried(
    spark, make_data_dir, tmp_path, monkeypatch
):
    folder = OutputFolder(spark, str(tmp_path))
    exports_dir = make_data_dir({EXPORT_FILES: [NEW_FILE]})
    merging.SalesStore(folder).load(
        prepare_sales_for_storage(make_input_df(spark, INVOICE_LINES, HISTORY))
    )
    original_write = BatchedTable.write

    def fail_before_commit(table, *args):
        if table is merging.LOADS:
            raise InterruptedError
        return original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchedTable, "write", fail_before_commit)
        merging.SalesStore(folder).load_exports(exports_dir)

    store = merging.SalesStore(folder)
    assert store.read(merging.MERGED_LINES).count() == len(HISTORY)
    store.load_exports(exports_dir)
    assert_same_rows(
        store.customers(1), reference_merge(make_data_dir, HISTORY, [NEW_FILE])
    )
    assert spark.read.parquet(folder.path(merging.OVERLONG_RECORDS)).count() == 1
    assert (
        store.read(merging.MERGED_LINES).filter("status = 'quarantined'").count() == 1
    )


@pytest.fixture(scope="module")
def merged_dir(make_data_dir, tiny_dir):
    exported_lines = by_hand.parse_export_lines(read_table(tiny_dir, EXPORT_FILES))
    lines = read_table(tiny_dir, INVOICE_LINES) + exported_lines
    return make_data_dir({INVOICE_LINES: lines, SCORE_REQUESTS: []})


def test_refresh_reports_changed_actions_and_keeps_current_matrix_on_failure(
    spark, tiny_dir, merged_dir, output_dir, monkeypatch
):
    folder = OutputFolder(spark, output_dir)
    old_matrix, new_matrix = (
        run_reference_sql("rescore_decision_matrix", path)
        for path in (tiny_dir, merged_dir)
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(merging, "action_changes")
        merging.refresh_actions_from_exports(spark, tiny_dir, output_dir)
    assert_same_rows(model_store.load_matrix(folder.current()), old_matrix)

    changes_df = merging.refresh_actions_from_exports(spark, tiny_dir, output_dir)

    old_rows_by_customer = {row["customer_id"]: row for row in old_matrix}
    expected = select_columns(new_matrix, *changes_df.columns[:5])
    for row in expected:
        old_row = old_rows_by_customer.get(row["customer_id"], {})
        (
            row["previous_ltv"],
            row["previous_probability"],
            row["previous_action_code"],
        ) = map(old_row.get, changes_df.columns[2:5])
        change_if_existing = (
            "same" if row["action_code"] == old_row.get("action_code") else "changed"
        )
        row["action_change"] = change_if_existing if old_row else "new"
    assert_same_rows(changes_df, expected)
    assert_same_rows(model_store.load_matrix(folder.current()), new_matrix)
    written_changes_df = spark.read.parquet(
        folder.current().path(merging.CHANGED_ACTIONS)
    )
    assert_same_rows(
        written_changes_df, [row for row in expected if row["action_change"] != "same"]
    )
    assert written_changes_df.count() > 0

    rerun_df = merging.refresh_actions_from_exports(spark, tiny_dir, output_dir)
    assert {row.action_change for row in rerun_df.collect()} == {"same"}


def test_each_ltv_run_records_the_fit_for_its_own_input(spark, tiny_dir, merged_dir):
    runs = collect_records(
        lifetime.record_ltv_runs(spark, tiny_dir).orderBy("run_number")
    )

    assert [run["run_number"] for run in runs] == [1, 2]
    for run, data_dir in zip(runs, (tiny_dir, merged_dir)):
        summary, lines = run_reference_sql(
            "repeat_summary", data_dir
        ), run_reference_sql("clean_transactions", data_dir)
        assert run["customers"] == len(summary)
        assert run["returning_customers"] == sum(
            row["repeat_count"] > 0 for row in summary
        )
        assert run["observed_until"] == max(row["invoice_date"] for row in lines)
        assert (run["purchase_penalty"], run["spend_penalty"]) == (0.5, 0.01)
    standalone_fit = lifetime.fit_bgnbd(spark, tiny_dir).first()
    assert runs[0]["alpha"] == pytest.approx(standalone_fit.alpha, rel=1e-4)
    assert runs[0]["purchase_objective"] == pytest.approx(
        standalone_fit.objective, abs=1e-6
    )
    assert runs[1]["alpha"] != pytest.approx(standalone_fit.alpha, rel=1e-3)
