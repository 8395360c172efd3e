"""Shared job inputs derived from a data directory.

The output directory of a cleaning, merge or build job can also be used as a data directory. Its
lines are already clean, so downstream jobs skip the largest shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cleaning, customers, decisions, lifetime
from patronage.operators.cleaning import DEFAULT_RULES, CleaningRules
from patronage.runtime import materialize
from patronage.sources.line_store import load_stored_sales
from patronage.sources.model_store import stored_lifetime_models, stored_trees
from patronage.sources.tables import INVOICE_LINES


def load_sales(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Load deduplicated product sales in storage format, including those with unparseable dates."""
    stored = load_stored_sales(spark, data_dir)
    return stored or cleaning.prepare_sales_for_storage(
        INVOICE_LINES.read(spark, data_dir), rules, by_order=True
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated product sales with line totals."""
    if stored := load_stored_sales(spark, data_dir):
        return cleaning.drop_quarantined(stored)
    return cleaning.clean_lines(INVOICE_LINES.read(spark, data_dir))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid product sales without a shuffle, so duplicates may remain."""
    if stored := load_stored_sales(spark, data_dir):
        return cleaning.drop_quarantined(stored)
    return cleaning.parse_invoice_dates(
        cleaning.product_sales(INVOICE_LINES.read(spark, data_dir))
    )


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean lines into order totals."""
    if stored := load_stored_sales(spark, data_dir):
        return cleaning.order_totals(cleaning.drop_quarantined(stored))
    return cleaning.clean_orders(INVOICE_LINES.read(spark, data_dir))


def order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers' order timestamps, the cheapest input when amounts are not needed."""
    if stored := load_stored_sales(spark, data_dir):
        return cleaning.drop_quarantined(stored).select(*cleaning.ORDER_FIELDS)
    return cleaning.order_times(INVOICE_LINES.read(spark, data_dir))


def line_count(spark: SparkSession, data_dir: str) -> int:
    """Count all lines in the directory, clean or not, reading only the file footers."""
    return (
        load_stored_sales(spark, data_dir) or INVOICE_LINES.read(spark, data_dir)
    ).count()


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with all features derived from the invoice lines."""
    row_count = line_count(spark, data_dir)
    return customers.customer_profiles(orders(spark, data_dir), row_count=row_count)


def customers_with_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer profiles with ``predicted_ltv`` from the current stored models."""
    models = stored_lifetime_models(spark, data_dir)
    return lifetime.with_lifetime_value(profiles(spark, data_dir), models)


def customers_with_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer profiles with LTV, churn risk and action from the stored models."""
    trees = stored_trees(spark, data_dir)
    return decisions.recommend_actions(
        materialize(customers_with_ltv(spark, data_dir)), trees
    )
