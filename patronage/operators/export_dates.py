"""Cleaning for export files whose date format varies by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.parsing import (
    TIMESTAMP_FORMATS,
    evaluate_once,
    parse_invoice_time,
)
from patronage.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    with_total_price,
    product_sales,
)
from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize
from patronage.sources.tables import LINE_FIELDS


def infer_date_formats(lines: DataFrame) -> DataFrame:
    """Infer each file's ``date_format`` from its first parseable date and count mismatches.

    ``lines`` are raw invoice lines with ``file_id`` and ``record_number``. The result is
    materialized.
    """
    matched_format = F.coalesce(
        *(
            F.when(_parse_invoice_date(fmt).isNotNull(), fmt)
            for fmt in TIMESTAMP_FORMATS
        )
    )
    by_format = lines.groupBy("file_id", matched_format.alias("form")).agg(
        F.min("record_number").alias("first"), F.count("*").alias("records")
    )
    first_parseable = F.when(F.isnotnull("form"), F.col("first"))
    parsed_count = F.zeroifnull(F.min_by("records", first_parseable))
    return materialize(
        by_format.groupBy("file_id").agg(
            F.min_by("form", first_parseable).alias("date_format"),
            F.sum("records").alias("records"),
            (F.sum("records") - parsed_count).alias("unreadable_dates"),
        )
    )


def normalize_sales(
    lines: DataFrame, date_formats: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate product sales, keeping the smallest source ``file_id``, and add ``status``.

    Dates are parsed with each file's format, not the one in ``rules``, and compared as timestamps.
    """
    format_lookup = broadcast_if_small(
        date_formats.select("file_id", "date_format"), date_formats.count()
    )
    timestamps = (
        F.when(F.col("date_format") == fmt, _parse_invoice_date(fmt))
        for fmt in TIMESTAMP_FORMATS
    )
    sales = product_sales(lines, rules).join(format_lookup, "file_id")
    parsed = sales.withColumn("date_text", F.col("invoice_date"))
    parsed = parsed.withColumn("invoice_date", evaluate_once(F.coalesce(*timestamps)))
    parse_failed = F.isnull("invoice_date")
    unparsed_text = F.when(parse_failed, F.col("date_text")).alias("unreadable")
    deduplicated = parsed.groupBy(*LINE_FIELDS, unparsed_text).agg(
        F.min("file_id").alias("file_id"), F.min("date_text").alias("date_text")
    )
    status = F.when(parse_failed, "quarantined").otherwise("clean")
    return with_total_price(deduplicated.drop("unreadable")).withColumn(
        "status", status
    )


def file_report(
    files: DataFrame, date_formats: DataFrame, clean_lines: DataFrame
) -> DataFrame:
    """Report each file's date format, record counts, and clean line count, revenue and time range."""
    clean_stats = clean_lines.groupBy("file_id").agg(
        F.count("*").alias("clean_lines"),
        F.sum("total_price").cast("double").alias("revenue"),
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
    )
    report = (
        files.select("file_id")
        .join(date_formats, "file_id", "left")
        .join(clean_stats, "file_id", "left")
    )
    return report.fillna(0, ["records", "unreadable_dates", "clean_lines", "revenue"])


def _parse_invoice_date(date_format: str) -> Column:
    return parse_invoice_time(F.col("invoice_date"), date_format)
