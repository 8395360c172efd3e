"""Exploratory reports on the sales history."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import exploration
from patronage.operators.customers import order_counts
from patronage.plans import inputs
from patronage.runtime import materialize


def basic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, customer, product and country counts, and total revenue."""
    return exploration.basic_facts(inputs.clean_lines(spark, data_dir))


def basic_facts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and approximate counts in one scan, to profile large inputs quickly."""
    return exploration.approximate_summary_stats(inputs.valid_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month, with 0 for months without sales."""
    return exploration.monthly_revenue(inputs.clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product descriptions by revenue."""
    return exploration.top_by_revenue(
        inputs.clean_lines(spark, data_dir), "description"
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten delivery countries by revenue."""
    return exploration.top_by_revenue(inputs.clean_lines(spark, data_dir), "country")


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer."""
    return order_counts(inputs.order_times(spark, data_dir))


def order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of orders per customer."""
    return exploration.order_count_histogram(
        materialize(orders_per_customer(spark, data_dir))
    )


def order_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median order count and the number of one-time customers."""
    return exploration.order_count_stats(
        materialize(orders_per_customer(spark, data_dir))
    )


def sales_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploratory reports as one long-format table.

    Includes summary statistics, monthly revenue, top products and countries, and order counts.
    """
    return exploration.exploration_report(inputs.clean_lines(spark, data_dir))
