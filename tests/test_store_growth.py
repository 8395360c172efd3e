"""Tests that a merge shuffles only the stored history it needs."""

import pytest

from patronage.operators import cleaning, joins
from patronage.plans import merging
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import INVOICE_LINES
from tests.samples import make_line
from tests.support import assert_same_rows, make_input_df, collect_records

pytestmark = pytest.mark.usefixtures("many_tasks")

# Synthetic data: 30 orders of 10 lines each.
HISTORY = [make_line(invoice=str(i // 10), stock_code=str(i)) for i in range(300)]


@pytest.fixture
def store(spark, make_data_dir, output_dir):
    history_dir = make_data_dir({INVOICE_LINES: HISTORY})
    return merging.open_store(OutputFolder(spark, output_dir), history_dir)


@pytest.fixture
def compared(monkeypatch):
    """Record the incoming and existing row counts of each duplicate check."""
    row_counts = []

    def unseen_spy(incoming_df, existing_df, keys):
        row_counts.append((incoming_df.count(), existing_df.count()))
        return joins.unseen(incoming_df, existing_df, keys)

    monkeypatch.setattr(merging, "unseen", unseen_spy)
    return row_counts


def test_large_load_is_compared_only_with_candidate_duplicates(
    spark, store, compared, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    store.load(
        cleaning.prepare_sales_for_storage(
            make_input_df(spark, INVOICE_LINES, [*HISTORY[:2], make_line()])
        )
    )

    assert compared == [(3, 2)]
    assert store.read(merging.MERGED_LINES).count() == len(HISTORY) + 1


@pytest.mark.parametrize("words", [1, 16, 2_000_000])
def test_bloom_filter_keeps_each_match_once_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    table_df = spark.range(3000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    lookup_df = table_df.filter("id % 10 = 0")

    filtered_df = joins.prefilter_with_bloom(
        table_df, lookup_df, ["key"], joins.MAX_BROADCAST_KEYS + 1
    )

    assert_same_rows(filtered_df.filter("id % 10 = 0"), collect_records(lookup_df))


def test_each_order_is_stored_in_one_file(store):
    invoice_files_df = store.read(merging.MERGED_LINES).selectExpr(
        "invoice", "input_file_name() AS file"
    )
    assert invoice_files_df.distinct().count() == 30


def test_skewed_order_is_split_across_partitions_with_same_result(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 400)
    skewed_lines = [
        make_line(invoice=None, stock_code=str(i % 1000)) for i in range(3000)
    ]
    raw_df = make_input_df(
        spark,
        INVOICE_LINES,
        [*HISTORY, *HISTORY[:5], *skewed_lines, make_line(invoice_date=None)],
    )

    prepared_df = cleaning.prepare_sales_for_storage(raw_df, by_order=True)

    assert_same_rows(
        prepared_df, collect_records(cleaning.prepare_sales_for_storage(raw_df))
    )
    partition_counts_df = (
        prepared_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 400


def test_lines_newer_than_stored_history_skip_duplicate_check(spark, store, compared):
    newer_lines = [
        make_line(invoice_date="3/7/24 9:06", stock_code=str(i)) for i in range(50)
    ]
    incoming_lines = [HISTORY[0], make_line(invoice_date="########"), *newer_lines]
    store.load(
        cleaning.prepare_sales_for_storage(
            make_input_df(spark, INVOICE_LINES, incoming_lines)
        )
    )

    assert compared == [(2, 1)]
    assert store.read(merging.MERGED_LINES).count() == len(HISTORY) + 51
