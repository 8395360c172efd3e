"""Streaming jobs that incrementally update clean lines, customer metrics and monthly revenue."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.models.churn import LABEL
from patronage.models.segments import RFM_COLUMNS
from patronage.operators import cleaning
from patronage.operators.customers import with_recency
from patronage.operators.exploration import month_totals, fill_missing_months
from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import INVOICE_LINES, LINE_FIELDS, STORED_LINE_SCHEMA
from patronage.streaming.feeds import (
    run_available_now,
    deduplicate_stream,
    read_table_stream,
    build_upsert_writer,
)

LINES = BatchedTable("lines", STORED_LINE_SCHEMA, partition_by=("status",))
CUSTOMERS = BatchedTable(
    "customers",
    "customer_id bigint, last_purchase_date timestamp, frequency bigint, monetary double",
    keys=("customer_id",),
)
MONTHS = BatchedTable(
    "months", "month_end date, revenue decimal(38,5)", keys=("month_end",)
)

_HASH_BYTES = 16
_PREFIX_BYTES = 16


def clean_lines_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Clean the invoice lines received since the last run and return all clean lines."""
    folder = OutputFolder(spark, output_dir).subfolder("clean_lines_stream")
    stream = read_table_stream(INVOICE_LINES, data_dir, folder)
    run_available_now(append_lines(stream, folder), folder, state_partitions)
    return cleaning.drop_quarantined(LINES.read(folder))


def rfm_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update customer RFM metrics and churn labels from new invoice lines.

    Recency and churn change over time for every customer, so they are computed at read time.
    """
    folder = OutputFolder(spark, output_dir).subfolder("rfm_stream")
    stream = read_table_stream(INVOICE_LINES, data_dir, folder)
    run_available_now(upsert_customers(stream, folder), folder, state_partitions)
    customers = with_recency(CUSTOMERS.read(folder))
    return customers.select("customer_id", "last_purchase_date", *RFM_COLUMNS, LABEL)


def monthly_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update monthly revenue, attributing late-arriving lines to their invoice month."""
    folder = OutputFolder(spark, output_dir).subfolder("monthly_revenue_stream")
    stream = read_table_stream(INVOICE_LINES, data_dir, folder)
    run_available_now(upsert_months(stream, folder), folder, state_partitions)
    return fill_missing_months(MONTHS.read(folder))


def append_lines(raw: DataFrame, folder: OutputFolder) -> DataStreamWriter:
    """The job that appends each new sale to ``LINES``, in quarantine if its date is unreadable."""
    new_sales = deduplicate_stream(_sales_with_dedup_key(raw), "key")
    lines = cleaning.with_status(cleaning.with_total_price(new_sales))
    return lines.writeStream.foreachBatch(partial(LINES.write, folder))


def upsert_customers(raw: DataFrame, folder: OutputFolder) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated customer totals into ``CUSTOMERS``.

    Each line is exploded into a sale fact and an order fact, each deduplicated by its own key.
    """
    sale = F.struct(
        "key", F.col("total_price").alias("spend"), F.lit(0).alias("orders")
    )
    order = F.struct(
        _build_state_key("invoice", ["customer_id", "invoice"]).alias("key"),
        F.lit(None).alias("spend"),
        F.isnotnull("invoice").cast("int").alias("orders"),
    )
    lines = cleaning.parse_invoice_dates(
        cleaning.with_total_price(_sales_with_dedup_key(raw))
    )
    facts = lines.select("customer_id", "invoice_date", F.inline(F.array(sale, order)))
    by_customer = deduplicate_stream(facts, "key").groupBy("customer_id")
    totals = by_customer.agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.sum("orders").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
    )
    return build_upsert_writer(totals, CUSTOMERS, folder)


def upsert_months(raw: DataFrame, folder: OutputFolder) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated monthly totals into ``MONTHS``."""
    sales = cleaning.with_total_price(_sales_with_dedup_key(raw)).select(
        "key", "invoice_date", "total_price"
    )
    return build_upsert_writer(
        month_totals(cleaning.parse_invoice_dates(deduplicate_stream(sales, "key"))),
        MONTHS,
        folder,
    )


def _sales_with_dedup_key(raw: DataFrame) -> DataFrame:
    key = _build_state_key("invoice_date", LINE_FIELDS).alias("key")
    return cleaning.product_sales(raw).select(*LINE_FIELDS, key)


def _build_state_key(prefix_column: str, fields: Sequence[str]) -> Column:
    """Hash ``fields`` into a compact binary state key of bounded size.

    The key is prefixed with a time-correlated value so that a micro-batch's keys sort close
    together in the state store, which avoids recompacting its older files.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    prefix = F.coalesce(prefix_column, F.lit("")).cast("binary")
    return F.concat(
        F.substring(prefix, 1, _PREFIX_BYTES), F.substring(digest, 1, _HASH_BYTES)
    )
