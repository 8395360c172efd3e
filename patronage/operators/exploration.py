"""Exploratory analysis of clean invoice lines: summary stats, revenue and order counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import month_end
from patronage.operators.cleaning import ORDER_FIELDS
from patronage.operators.customers import order_counts
from patronage.operators.quantiles import exact_median
from patronage.operators.ranks import top
from patronage.runtime import materialize

TOP_N = 10
HISTOGRAM_BINS = 50

_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "products": "stock_code",
    "countries": "country",
}
# A theta sketch keeps the 2^14 smallest hashes. Its standard error is 0.8%, and its
# estimate does not depend on row order.
_SKETCH_BITS = 14
_SKETCH_GROUPS = 1000


def basic_facts(lines: DataFrame) -> DataFrame:
    """Return the time range, distinct customer, product and country counts, and total revenue."""
    counts = (
        F.count_distinct(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    revenue = F.zeroifnull(F.sum("total_price")).cast("double").alias("revenue")
    return lines.agg(*_time_range(), *counts, revenue)


def approximate_summary_stats(lines: DataFrame) -> DataFrame:
    """Return the time range and approximate distinct counts without shuffling the input rows.

    Duplicate lines do not affect the result. Each task builds its own sketches, which are merged
    in two stages because a single task could not merge the sketches of a million tasks.
    """

    def build_sketch(column: str) -> Column:
        # Theta sketches ignore empty strings, so prefix every value.
        return F.theta_sketch_agg(
            F.concat(F.lit("="), F.col(column).cast("string")), _SKETCH_BITS
        )

    grouped = lines.withColumn(
        "group", F.spark_partition_id() % _SKETCH_GROUPS
    ).groupBy("group")
    sketches = (
        build_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    unions = {
        name: F.theta_union_agg(name, _SKETCH_BITS) for name in _DISTINCT_COUNT_COLUMNS
    }
    return grouped.agg(*_time_range(), *sketches).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(F.theta_sketch_estimate(union).alias(name) for name, union in unions.items()),
    )


def month_totals(lines: DataFrame) -> DataFrame:
    """Return the exact revenue for each month present in ``lines``."""
    by_month = lines.groupBy(month_end("invoice_date").alias("month_end"))
    return by_month.agg(F.sum("total_price").alias("revenue"))


def fill_missing_months(monthly_totals: DataFrame) -> DataFrame:
    """Fill gaps between the first and last month with zero revenue.

    All months are collected into a single row, whose size is bounded by the date range.
    """
    summary = monthly_totals.agg(
        F.trunc(F.min("month_end"), "month").alias("first"),
        F.max("month_end").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month_end", "revenue"))).alias(
            "sold"
        ),
    )
    month_starts = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    date_spine = summary.select(
        F.explode(F.transform(month_starts, F.last_day)).alias("month_end"), "sold"
    )
    revenue = F.zeroifnull(F.col("sold")[F.col("month_end")])
    return date_spine.select("month_end", revenue.cast("double").alias("revenue"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return revenue by month-end date, with missing months filled with zero."""
    return fill_missing_months(month_totals(lines))


def top_by_revenue(lines: DataFrame, column: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` non-null values of ``column`` by revenue."""
    grouped = lines.filter(F.col(column).isNotNull()).groupBy(column)
    totals = grouped.agg(F.sum("total_price").alias("revenue"))
    top_df = top(totals, n, F.desc("revenue"), column)
    return top_df.withColumn("revenue", F.col("revenue").cast("double"))


def order_count_histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers in equal-width bins of ``orders``. The last bin includes its upper edge."""
    min_orders, max_orders = counts.agg(F.min("orders"), F.max("orders")).first()
    all_bins = counts.sparkSession.range(
        0 if min_orders is None else bins, numPartitions=1
    )
    # Use half-order units so the bounds are integers and binning has no rounding error.
    padding = int(min_orders == max_orders)
    low = 2 * (min_orders or 0) - padding
    high = 2 * (max_orders or 0) + padding
    bin_index = F.expr(
        f"least((2 * orders - {low}) * {bins} DIV {high - low}, {bins - 1})"
    )
    histogram = all_bins.join(
        counts.groupBy(bin_index.alias("id")).count(), "id", "left"
    )
    return histogram.select(
        F.col("id").cast("int").alias("bin"),
        ((low + F.col("id") * (high - low) / bins) / 2).alias("lower_edge"),
        ((low + (F.col("id") + 1) * (high - low) / bins) / 2).alias("upper_edge"),
        F.zeroifnull("count").alias("customers"),
    )


def order_count_stats(counts: DataFrame) -> DataFrame:
    """Return the median of ``orders`` and the single-order and total customer counts."""
    return counts.agg(
        F.lit(exact_median(counts, "orders")).cast("double").alias("median_orders"),
        F.count_if(F.col("orders") == 1).alias("one_order_customers"),
        F.count("*").alias("customers"),
    )


def exploration_report(lines: DataFrame) -> DataFrame:
    """Build the full report in long format, with ``section``, ``item`` and ``value`` columns.

    The input is scanned once to compute per-order and per-product totals shared by all sections.
    """
    order_keys = [*ORDER_FIELDS, "country"]
    product_keys = ["stock_code", "description"]
    grouped = lines.groupingSets([order_keys, product_keys], *order_keys, *product_keys)
    totals = materialize(grouped.agg(F.sum("total_price").alias("total_price")))
    is_order = F.col("customer_id").isNotNull()
    counts = materialize(order_counts(totals.filter(is_order)))
    summary = basic_facts(
        totals.withColumn("total_price", F.when(is_order, F.col("total_price")))
    )
    sections = {
        "facts": _unpivot_metrics(summary),
        "month": monthly_revenue(totals.filter(is_order)),
        "product": top_by_revenue(totals, "description").drop("position"),
        "country": top_by_revenue(totals, "country").drop("position"),
        "histogram": order_count_histogram(counts).select("bin", "customers"),
        "orders": _unpivot_metrics(order_count_stats(counts)),
    }
    report = reduce(
        DataFrame.union, (_to_report_section(*entry) for entry in sections.items())
    )
    return report.filter(F.col("value").isNotNull())


def _time_range() -> tuple[Column, Column]:
    return F.min("invoice_date").alias("first_time"), F.max("invoice_date").alias(
        "last_time"
    )


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    numeric_df = df.select(*(F.col(name).cast("double") for name in df.columns))
    return numeric_df.unpivot([], df.columns, "item", "value")


def _to_report_section(name: str, df: DataFrame) -> DataFrame:
    item, value = map(F.col, df.columns)
    return df.select(
        F.lit(name).alias("section"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )
