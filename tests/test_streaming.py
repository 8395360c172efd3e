"""Tests that streaming jobs match batch results despite late data, duplicates and failures."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage.cli import JOBS
from patronage.plans import inputs
from patronage.sources import tables
from patronage.sources.outputs import BatchedTable
from patronage.streaming import sales, service
from tests import by_hand
from tests.samples import make_line, make_edge_case_messages
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    read_table,
    collect_records,
    run_reference_sql,
)

STREAM_SOURCES = {
    "clean_lines_stream": tables.INVOICE_LINES,
    "rfm_stream": tables.INVOICE_LINES,
    "monthly_revenue_stream": tables.INVOICE_LINES,
    "rate_limit_stream": tables.SCORE_REQUESTS,
    "lookup_stream": tables.LOOKUP_REQUESTS,
}


def append_source_file(data_dir, table, records):
    source_dir = Path(table.path(data_dir))
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table.schema, records), source_dir / f"{uuid.uuid4()}.parquet"
    )


@pytest.fixture
def run_with_a_stop(spark, monkeypatch, output_dir):
    """Return a runner that injects a failure into a streaming job and restarts it.

    It adds two source files, fails just after the second micro-batch is written, and adds a
    third file before the restart.
    """
    original_write = BatchedTable.write

    def write_then_fail(target, folder, df, batch_id):
        original_write(target, folder, df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    def run(job, data_dir, table, records):
        records = random.Random(0).sample(records, len(records))
        append_source_file(data_dir, table, records[0::3])
        append_source_file(data_dir, table, records[1::3] + records[0::6])
        with monkeypatch.context() as patch:
            patch.setattr(BatchedTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(spark, data_dir, output_dir)
        append_source_file(data_dir, table, records[2::3] + records[0::5])
        return job(spark, data_dir, output_dir)

    return run


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_resumes_without_data_loss_or_duplicates(
    odd_dir, make_data_dir, run_with_a_stop, name
):
    records_by_table = {
        table: read_table(odd_dir, table) for table in set(STREAM_SOURCES.values())
    }
    records = records_by_table.pop(STREAM_SOURCES[name])
    result_df = run_with_a_stop(
        JOBS[name], make_data_dir(records_by_table), STREAM_SOURCES[name], records
    )
    assert_same_rows(result_df, run_reference_sql(name, odd_dir))


def test_predict_stream_responds_exactly_once_and_matches_batch(
    tiny_dir, make_data_dir, run_with_a_stop, written
):
    history = {tables.INVOICE_LINES: read_table(tiny_dir, tables.INVOICE_LINES)}
    messages = make_edge_case_messages(tiny_dir)
    for message in messages:
        fields = by_hand.parse_request_fields(message["payload"]) or {}
        message.update(fields, request_id=message["message_id"])
    # The reference SQL sums at least one term per order, so it cannot handle extreme order counts.
    sent_messages = [
        message for message in messages if message.get("total_orders", 0) < 1000
    ]
    batch_rows = run_reference_sql(
        "predict_batch", make_data_dir(history | {tables.SCORE_REQUESTS: sent_messages})
    )
    expected = [{"message_id": row.pop("request_id"), **row} for row in batch_rows]

    data_dir = make_data_dir(history)
    responses_df = run_with_a_stop(
        service.predict_stream, data_dir, tables.REQUEST_MESSAGES, sent_messages
    )

    assert_same_rows(responses_df, expected)
    payloads = {message["message_id"]: message["payload"] for message in sent_messages}
    errors = {row["message_id"]: row["error"] for row in expected if row["error"]}
    rejected_df = written(f"predict_stream/{service.REJECTED_MESSAGES.name}")
    rejected_rows = sorted(
        rejected_df.select("message_id", "payload", "error").collect()
    )
    assert rejected_rows == [
        (key, payloads[key], errors[key]) for key in sorted(errors)
    ]


def test_micro_batch_writes_only_changed_months(spark, tmp_path, output_dir, written):
    january = make_line(invoice_date="1/5/24 9:00")
    march = make_line(invoice_date="3/5/24 9:00")
    for batch in ([january, march], [march, january | {"invoice": "late"}]):
        append_source_file(str(tmp_path), tables.INVOICE_LINES, batch)
        monthly_df = sales.monthly_revenue_stream(spark, str(tmp_path), output_dir)

    assert column(monthly_df, "revenue", by="month_end") == [6.0, 0.0, 3.0]
    assert written("monthly_revenue_stream/months/batch_id=1").count() == 1


def test_stream_writes_periodic_snapshots(
    spark, tmp_path, output_dir, written, monkeypatch
):
    monkeypatch.setattr(sales, "MONTHS", sales.MONTHS._replace(snapshot_every=2))
    for i, month in enumerate([1, 2, 1, 3]):
        sale = make_line(invoice=str(i), invoice_date=f"{month}/5/24 9:00")
        append_source_file(str(tmp_path), tables.INVOICE_LINES, [sale])
        monthly_df = sales.monthly_revenue_stream(spark, str(tmp_path), output_dir)

    assert column(monthly_df, "revenue", by="month_end") == [6.0, 3.0, 3.0]
    assert written("monthly_revenue_stream/months/batch_id=2").count() == 2


def test_single_file_streams_in_micro_batches_and_quarantines_invalid_dates(
    spark, make_data_dir, output_dir, written
):
    lines = [make_line(invoice=str(i)) for i in range(100)] + [
        make_line(invoice_date="?")
    ] * 50
    data_dir = make_data_dir({tables.INVOICE_LINES: lines})
    original_conf = spark.conf.getAll

    for _ in range(2):
        assert sales.clean_lines_stream(spark, data_dir, output_dir).count() == 100

    assert len(list(Path(output_dir).glob("clean_lines_stream/lines/batch_id=*"))) >= 3
    stored_df = written("clean_lines_stream/lines")
    assert column(stored_df.filter("status = 'quarantined'"), "date_text") == ["?"]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["predict_stream", "lookup_stream"])
def test_rerun_without_new_data_writes_no_output_and_reads_no_history(
    spark, tiny_dir, output_dir, monkeypatch, name
):
    def get_file_mtimes():
        paths = filter(Path.is_file, Path(output_dir).rglob("*"))
        return {path: path.stat().st_mtime_ns for path in paths}

    responses = collect_records(
        JOBS[name](spark, tiny_dir, output_dir, state_partitions=2)
    )
    mtimes_before = get_file_mtimes()
    monkeypatch.delattr(inputs, "orders")

    assert_same_rows(JOBS[name](spark, tiny_dir, output_dir), responses)

    assert all(
        "state" in path.parts
        for path, _ in get_file_mtimes().items() - mtimes_before.items()
    )
    assert len(list(Path(output_dir, name).glob("progress/state/0/[0-9]*"))) == 2
