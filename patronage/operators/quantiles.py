"""Distributed computation of exact quantiles.

Spark's built-in ``percentile`` collects every distinct value in one task. This module instead uses
a sketch to bracket each target position. Rows outside the brackets are only counted, rows inside
are sorted in one distributed pass for all measures, and only those adjacent to a target position
are collected.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranks import ranked
from patronage.runtime import run_concurrently

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


class Quantile(NamedTuple):
    """A zero-based position in the sorted values and its interpolated value.

    ``last_value`` and ``last_key`` come from the last row at or before the position.
    """

    position: Fraction
    value: Fraction
    last_value: float
    last_key: int


def exact_quantiles(
    df: DataFrame, measures: Sequence[str], num_bins: int, key: str = "customer_id"
) -> dict[str, list[Quantile]]:
    """Return ``num_bins + 1`` equal-frequency bin edges per measure, or no edges for empty input.

    Measures must be finite. Ties are broken by ``key``, which spreads them across tasks.
    """
    row_count, brackets = _estimate_brackets(df, measures, num_bins)
    if row_count == 0:
        return {name: [] for name in measures}
    bracket_structs = (
        _locate_in_brackets(index, name, brackets[index])
        for index, name in enumerate(measures)
    )
    values_df = df.select(key, F.inline(F.array(*bracket_structs)))
    bracketed_df = values_df.filter("inside").select("measure", "value", key)
    (ranked_df, _), zone_counts = run_concurrently(
        df.sparkSession,
        lambda: ranked(bracketed_df, *bracketed_df.columns),
        lambda: values_df.groupBy("measure", "zone", "inside").count().collect(),
    )
    zone_counts.sort(key=lambda row: (row.measure, row.zone, not row.inside))

    def get_bracketed_rank(measure_index: int, row_index: int) -> int:
        remaining = measure_index * row_count + row_index
        rank = 1
        for _, _, in_bracket, count in zone_counts:
            rank = rank + in_bracket * min(count, remaining)
            remaining = max(remaining - count, 0)
        return rank

    positions = [Fraction(i * (row_count - 1), num_bins) for i in range(num_bins + 1)]
    row_indices = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    targets_by_rank = {
        get_bracketed_rank(measure_index, row_index): (name, row_index)
        for measure_index, name in enumerate(measures)
        for row_index in row_indices
    }
    target_rows = {
        targets_by_rank[row.rank]: row
        for row in ranked_df.filter(F.col("rank").isin(*targets_by_rank)).collect()
    }

    def interpolate_quantile(name: str, position: Fraction) -> Quantile:
        lower = target_rows[name, math.floor(position)]
        upper = target_rows[name, math.ceil(position)]
        delta = (Fraction(upper.value) - Fraction(lower.value)) * (position % 1)
        return Quantile(
            position, Fraction(lower.value) + delta, lower.value, lower[key]
        )

    return {
        name: [interpolate_quantile(name, position) for position in positions]
        for name in measures
    }


def exact_median(df: DataFrame, measure: str, key: str = "customer_id") -> float | None:
    """Return the median, averaging the middle two values for an even count, or None if empty."""
    edges = exact_quantiles(df, [measure], 2, key)[measure]
    return float(edges[1].value) if edges else None


def approximate_median(df: DataFrame, measure: str) -> float | None:
    """Estimate the median in a single scan using a bounded-size sketch."""
    return df.select(F.approx_percentile(measure, 0.5, SKETCH_ACCURACY)).first()[0]


def _estimate_brackets(
    df: DataFrame, measures: Sequence[str], num_bins: int
) -> tuple[int, list[list]]:
    """Return the row count and, per measure, alternating lower and upper bounds for the edges."""
    margin = 3 / SKETCH_ACCURACY
    edges = (i / num_bins for i in range(num_bins + 1))
    percentiles = [
        min(max(edge + offset, 0.0), 1.0)
        for edge in edges
        for offset in (-margin, margin)
    ]
    percentiles_col = F.expr(
        f"array({', '.join(f'{percentile}D' for percentile in percentiles)})"
    )
    measure_cols = (F.col(name).cast("double") for name in measures)
    sketches = (
        F.approx_percentile(col, percentiles_col, SKETCH_ACCURACY)
        for col in measure_cols
    )
    row_count, *brackets = df.agg(F.count("*"), *sketches).first()
    if row_count < 2 * SKETCH_ACCURACY:
        # On small inputs the margin may not reach the adjacent row, so use one unbounded bracket.
        brackets = [[-math.inf, math.inf]] * len(measures)
    return row_count, brackets


def _locate_in_brackets(
    measure_index: int, measure: str, bounds: Sequence[float]
) -> Column:
    """Tag a value with the count of brackets starting at or below it and whether any contains it."""
    value = f"double({measure})"
    lows, highs = (
        [f"double('{bound}')" for bound in side] for side in (bounds[::2], bounds[1::2])
    )
    zone = " + ".join(f"int({value} >= {low})" for low in lows)
    predicates = (
        f"({value} >= {low} AND {value} <= {high})" for low, high in zip(lows, highs)
    )
    in_bracket = " OR ".join(predicates)
    fields = f"{measure_index} AS measure, {value} AS value, {zone} AS zone, {in_bracket} AS inside"
    return F.expr(f"struct({fields})")
