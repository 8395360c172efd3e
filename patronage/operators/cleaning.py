"""Clean raw invoice lines into validated, deduplicated product sales with line totals.

A valid line has a customer ID, a positive quantity and price, and a parseable date, and is neither
a fee nor a voucher. Only one copy of each duplicated line is kept.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.parsing import (
    DEFAULT_DATE_FORMAT,
    evaluate_once,
    parse_decimal,
    parse_invoice_time,
)
from patronage.sources.tables import LINE_FIELDS

# Stock codes for postage, fees, discounts, samples and manual entries.
JUNK_CODES = (
    "POST",
    "DOT",
    "M",
    "D",
    "C2",
    "S",
    "BANK CHARGES",
    "AMAZONFEE",
    "CRUK",
    "PADS",
)
# Stock code prefix for gift vouchers.
GIFT_PREFIX = "gift_"

ORDER_FIELDS = ("customer_id", "invoice", "invoice_date")

# Target number of raw lines per task when repartitioning.
LINES_PER_TASK = 750_000

# Lines sampled per task to detect skew from very large orders and heavily duplicated lines.
_SAMPLES_PER_TASK = 200
_LARGE_SHARE = 0.1

_QUANTITY_TYPE = "decimal(12,3)"


@dataclass(frozen=True)
class CleaningRules:
    """Per-shop cleaning rules. Junk codes are case-insensitive; the prefix is case-sensitive."""

    junk_codes: tuple[str, ...] = JUNK_CODES
    gift_prefix: str = GIFT_PREFIX
    date_format: str = DEFAULT_DATE_FORMAT

    def checks(self) -> dict[str, Column]:
        """Return the validation checks in order. They expect the parsed quantity in ``units``."""
        code = F.coalesce("stock_code", F.lit(""))
        return {
            "customer": F.isnotnull("customer_id"),
            "quantity": F.col("units") > 0,
            "price": F.col("price") > 0,
            "junk_code": ~F.upper(code).isin(
                [junk.upper() for junk in self.junk_codes]
            ),
            "gift_prefix": ~code.startswith(self.gift_prefix),
        }

    def invoice_time(self) -> Column:
        """Parse ``invoice_date`` as a timestamp, returning null if it is invalid."""
        return parse_invoice_time(F.col("invoice_date"), self.date_format)


DEFAULT_RULES = CleaningRules()


def clean_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid, deduplicated product sales, with line totals, that feed all analysis."""
    return parse_invoice_dates(deduplicate_sales(raw, rules), rules)


def clean_orders(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate clean lines into order totals, parsing dates once per order instead of per line."""
    non_skewed, *skewed = _deduplicate_parts(raw, rules)
    # Non-skewed lines are already partitioned by order; aggregate them separately to avoid a reshuffle.
    totals = order_totals(non_skewed)
    if skewed:
        totals = totals.union(order_totals(reduce(DataFrame.union, skewed)))
    return parse_invoice_dates(totals, rules)


def order_times(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return distinct order keys and times. Duplicates don't affect them, so no full rows shuffle."""
    return parse_invoice_dates(
        product_sales(raw, rules).select(*ORDER_FIELDS).distinct(), rules
    )


def product_sales(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return lines that pass all checks, with a numeric ``quantity`` and the date unparsed."""
    valid_lines = _with_units(raw).filter(
        reduce(operator.and_, rules.checks().values())
    )
    return _units_as_quantity(valid_lines)


def deduplicate_sales(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, by_order: bool = False
) -> DataFrame:
    """Deduplicate product sales and add line totals. ``by_order`` co-locates each order's lines."""
    return reduce(DataFrame.union, _deduplicate_parts(raw, rules, by_order))


def with_total_price(sales: DataFrame) -> DataFrame:
    """Add ``total_price`` as a decimal, so that sums do not depend on row order."""
    return sales.withColumn("total_price", F.col("quantity") * F.col("price"))


def parse_invoice_dates(
    sales: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``invoice_date`` as a timestamp and drop rows where parsing fails."""
    parsed = sales.withColumn("invoice_date", evaluate_once(rules.invoice_time()))
    return parsed.filter(F.isnotnull("invoice_date"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Sum ``total_price`` by customer, invoice and time. Can replace lines in customer rollups."""
    return lines.groupBy(*ORDER_FIELDS).agg(F.sum("total_price").alias("total_price"))


def with_status(sales: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse dates and add ``status``: ``clean``, or ``quarantined`` if the date is unparseable.

    Storing both as partitions of one table lets them be written in one pass and published together.
    """
    parsed = sales.withColumn("date_text", F.col("invoice_date"))
    parsed = parsed.withColumn("invoice_date", evaluate_once(rules.invoice_time()))
    status = F.when(F.isnull("invoice_date"), "quarantined").otherwise("clean")
    return parsed.withColumn("status", status)


def prepare_sales_for_storage(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, by_order: bool = False
) -> DataFrame:
    """Deduplicate product sales and add their status.

    ``by_order`` requires sampling ``raw``, but greatly reduces shuffle and table size, and lets
    downstream tasks aggregate complete orders locally.
    """
    return with_status(deduplicate_sales(raw, rules, by_order), rules)


def drop_quarantined(sales: DataFrame, *more: str) -> DataFrame:
    """Return the clean lines from stored sales, including any extra columns named in ``more``."""
    return sales.filter(F.col("status") == "clean").select(
        *LINE_FIELDS, "total_price", *more
    )


def rejected_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return invalid raw lines unchanged, with the first failed check added as ``reason``."""
    reason = _first_failed_check(
        {**rules.checks(), "date": rules.invoice_time().isNotNull()}
    )
    flagged = _with_units(raw).withColumn("reason", evaluate_once(reason)).drop("units")
    return flagged.filter(F.isnotnull("reason"))


def repeated_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return sales exported more than once, with the revenue their duplicates would add."""
    export_day_aggs = (
        F.min("export_day").alias("first_export_day"),
        F.max("export_day").alias("last_export_day"),
    )
    parts = _partition_lines(raw, partial(product_sales, rules=rules))
    counts = reduce(
        DataFrame.union,
        (_count_copies(part, LINE_FIELDS, *export_day_aggs) for part in parts),
    )
    surplus = F.expr("(copies - 1) * (quantity * price)").cast("double")
    return counts.filter(F.col("copies") > 1).withColumn("surplus_value", surplus)


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count the lines remaining and dropped at each cleaning step, in a single pass."""
    checks = rules.checks()

    def validate(lines: DataFrame) -> DataFrame:
        return _units_as_quantity(
            _with_units(lines).withColumn("failed", _first_failed_check(checks))
        )

    parts = (
        _count_copies(part, ["failed", *LINE_FIELDS])
        for part in _partition_lines(raw, validate)
    )
    counts = reduce(DataFrame.union, parts)

    failed, copies = F.col("failed"), F.col("copies")
    dropped_by_step = {
        "raw": F.lit(0),
        **{name: F.when(failed == name, copies) for name in checks},
        "duplicate": F.when(failed.isNull(), copies - 1),
        "date": F.when(failed.isNull() & rules.invoice_time().isNull(), 1),
    }
    metrics = {"lines": copies, **dropped_by_step}
    totals = counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )

    stack_args, remaining = [], F.col("lines")
    for step, name in enumerate(dropped_by_step):
        remaining = remaining - F.col(name)
        stack_args += [F.lit(step), F.lit(name), remaining, F.col(name)]
    steps = F.stack(F.lit(len(dropped_by_step)), *stack_args)
    return totals.select(steps.alias("step", "step_name", "rows_left", "rows_dropped"))


def estimate_task_count(row_count: int) -> int:
    """Estimate the tasks needed to fit ``row_count`` lines, or their order totals, in memory."""
    return math.ceil(row_count / LINES_PER_TASK)


def _deduplicate_parts(
    raw: DataFrame, rules: CleaningRules, by_order: bool = False
) -> list[DataFrame]:
    parts = _partition_lines(raw, partial(product_sales, rules=rules), by_order)
    return [
        with_total_price(_count_copies(part, LINE_FIELDS).drop("copies"))
        for part in parts
    ]


def _partition_lines(
    raw: DataFrame, transform: Callable[[DataFrame], DataFrame], by_order: bool = False
) -> list[DataFrame]:
    """Apply ``transform`` to ``raw`` and split the result by key skew, keeping duplicates together.

    Input that fits in one task is not repartitioned unless ``by_order`` is set. Otherwise lines are
    repartitioned by order across as many tasks as needed. Skewed orders that would overload a task
    go into a second DataFrame, repartitioned by all line fields. Lines whose duplicates alone would
    overload a task go into a third, which relies on partial aggregation before its shuffle.
    Sampling only affects how lines are routed, not the results.

    No shuffle partition setting bounds task size in this way: before the shuffle a task would hold
    its entire input, at least a full row group, and after it Spark coalesces partitions.
    """
    spark = raw.sparkSession
    row_count = raw.count()
    lines = transform(raw)
    if not by_order and row_count <= LINES_PER_TASK:
        return [lines]
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        estimate_task_count(row_count),
        min(cores, 1 + row_count * cores // LINES_PER_TASK),
    )
    if row_count <= LINES_PER_TASK:
        return [lines.repartition(num_tasks, *ORDER_FIELDS)]

    sample = transform(raw.sample(_SAMPLES_PER_TASK / LINES_PER_TASK, seed=0))
    is_hot = F.col("count") > _SAMPLES_PER_TASK * _LARGE_SHARE
    # These must match the grouping keys in ``_count_copies`` to avoid a second shuffle.
    line_keys = [
        _description_bytes() if name == "description" else name for name in LINE_FIELDS
    ]
    parts = []
    for keys in (ORDER_FIELDS, line_keys):
        key_hash = F.xxhash64(*keys)
        hot_keys = [
            value
            for value, _ in sample.groupBy(key_hash).count().filter(is_hot).collect()
        ]
        is_skewed = key_hash.isin(hot_keys)
        parts.append(lines.filter(~is_skewed).repartition(num_tasks, *keys))
        if not hot_keys:
            return parts
        lines, sample = lines.filter(is_skewed), sample.filter(is_skewed)
    return [*parts, lines]


def _count_copies(lines: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Count rows per key. Map-side partial aggregation handles any number of duplicates.

    Nearly every line is unique. With a binary column among the grouping keys, Spark skips its
    first-level fast hash map, which would only add overhead at this cardinality.
    """
    encoded = lines.withColumn("description", _description_bytes())
    counts = encoded.groupBy(*keys).agg(F.count("*").alias("copies"), *more)
    return counts.withColumn("description", F.col("description").cast("string"))


def _description_bytes() -> Column:
    return F.col("description").cast("binary")


def _with_units(raw: DataFrame) -> DataFrame:
    return raw.withColumn(
        "units", evaluate_once(parse_decimal(F.col("quantity"), _QUANTITY_TYPE))
    )


def _units_as_quantity(lines: DataFrame) -> DataFrame:
    return lines.withColumn("quantity", F.col("units")).drop("units")


def _first_failed_check(checks: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(check, None).otherwise(name) for name, check in checks.items())
    )
