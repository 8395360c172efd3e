"""Aggregate clean lines, or their order totals, to one row per customer.

Every metric uses partial aggregation, so even a heavily skewed customer contributes only a few
rows to the final aggregation task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import MICROS_PER_DAY, utc_date, whole_days_between
from patronage.models.churn import LABEL
from patronage.operators.cleaning import estimate_task_count
from patronage.runtime import materialize

# A customer has churned after more than this many whole days without a purchase.
CHURN_DAYS = 90

SUMMARY_COLUMNS = ("repeat_count", "repeat_recency", "age_days", "mean_value")


def order_counts(lines: DataFrame) -> DataFrame:
    """Count distinct invoices per customer."""
    return lines.groupBy("customer_id").agg(F.count_distinct("invoice").alias("orders"))


def daily_purchases(lines: DataFrame) -> DataFrame:
    """Sum spend by customer and day. The lifetime value models treat each row as one purchase."""
    grouped = lines.groupBy(
        "customer_id", utc_date("invoice_date").alias("purchase_day")
    )
    return grouped.agg(F.sum("total_price").cast("double").alias("day_value"))


def churn_labels(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each customer's last purchase date, recency and churn label."""
    last_purchases = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date")
    )
    return with_recency(materialize(last_purchases), churn_days)


def churn_rate(customers: DataFrame) -> DataFrame:
    """Count churned and active customers, and compute the churn rate as a percentage."""
    return customers.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col(LABEL) == 1).alias("churned_customers"),
        F.count_if(F.col(LABEL) == 0).alias("active_customers"),
        (100 * F.sum(LABEL) / F.count("*")).alias("churn_percent"),
    )


def customer_profiles(
    lines: DataFrame,
    churn_days: int = CHURN_DAYS,
    as_of: datetime | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Build all per-customer model inputs in a single pass over the lines.

    These are ``recency``, ``frequency`` and ``monetary``, the churn label, and the repeat-purchase
    summary: the number of purchase days after the first (``repeat_count``), the days from the first
    purchase to the last (``repeat_recency``) and to the end of the history (``age_days``), and the
    mean spend per repeat purchase day (``mean_value``). The history ends at ``as_of``, which
    defaults to the latest invoice time. The aggregates are materialized, so reuse is cheap.

    ``row_count`` is an upper bound on the number of lines, used to size the aggregation. Without
    it, the session's shuffle may have too few partitions or be coalesced into too few.
    """
    totals = materialize(_customer_totals(lines, estimate_task_count(row_count)))
    end_time = F.lit(as_of) if as_of else _latest_purchase(totals)
    repeat_spend = (F.col("spend") - F.col("first_spend")).cast("double")
    summary = {
        "monetary": F.col("spend").cast("double"),
        "repeat_recency": F.datediff(utc_date("last_purchase_date"), "first_day"),
        "age_days": F.datediff(utc_date(end_time), "first_day"),
        "mean_value": repeat_spend / F.greatest("repeat_count", F.lit(1)),
    }
    profiles = totals.withColumns({**_recency_columns(end_time, churn_days), **summary})
    return profiles.drop("spend", "first_spend", "first_day")


def with_recency(customers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add recency and churn columns, relative to the latest purchase in a materialized table."""
    return customers.withColumns(
        _recency_columns(_latest_purchase(customers), churn_days)
    )


def _customer_totals(lines: DataFrame, num_tasks: int) -> DataFrame:
    """Aggregate per customer. Invoices and days are many-to-many, so each is grouped separately."""
    keys = ["customer_id", "invoice", "day"]
    by_day = F.col("by_day")
    exploded = lines.withColumn("by_day", F.explode(F.lit([False, True]))).select(
        "customer_id",
        F.when(~by_day, F.col("invoice")).alias("invoice"),
        F.when(by_day, utc_date("invoice_date")).alias("day"),
        "invoice_date",
        "total_price",
    )
    if num_tasks > 1:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        exploded = exploded.repartition(max(num_tasks, cores), *keys)
    subtotals = exploded.groupBy(*keys).agg(
        F.max("invoice_date").alias("time"), F.sum("total_price").alias("spend")
    )
    return subtotals.groupBy("customer_id").agg(
        F.max("time").alias("last_purchase_date"),
        F.count("invoice").alias("frequency"),
        (F.count("day") - 1).alias("repeat_count"),
        F.sum(F.when(F.col("day").isNotNull(), F.col("spend"))).alias("spend"),
        F.min("day").alias("first_day"),
        F.min_by("spend", "day").alias("first_spend"),
    )


def _latest_purchase(customers: DataFrame) -> Column:
    micros = customers.select(F.unix_micros(F.max("last_purchase_date"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _recency_columns(end_time: Column, churn_days: int) -> dict[str, Column]:
    idle_days = whole_days_between("last_purchase_date", end_time)
    return {
        "snapshot_date": F.timestamp_micros(F.unix_micros(end_time) + MICROS_PER_DAY),
        "idle_days": idle_days,
        "recency": idle_days + 1,
        LABEL: (idle_days > churn_days).cast("int"),
    }
