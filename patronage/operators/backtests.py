"""Backtest forecasts and recommended actions against actual customer behavior.

The churn models' test set covers the same period as their features, so its metrics are optimistic.
Backtests hold out the last 90 days of history so that outcomes cannot leak into the predictions.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.forecasts import FORECAST_DAYS
from patronage.functions.times import utc_date
from patronage.models.lifetime import LifetimeModels
from patronage.models.segments import ClusterCenter
from patronage.operators import segments
from patronage.operators.customers import customer_profiles, daily_purchases
from patronage.operators.lifetime import with_expected_purchases, with_lifetime_value
from patronage.runtime import run_concurrently, materialize

# The ``earlier_segment`` value for customers with no purchases as of the cutoff.
NEW_CUSTOMER = "New"


class SplitHistory(NamedTuple):
    """Invoice lines split into calibration and holdout periods at an end-of-day cutoff."""

    earlier: DataFrame
    later: DataFrame
    cut_off: datetime

    def profiles(self) -> DataFrame:
        """Build customer profiles as of the cutoff, even if that day had no purchases."""
        return customer_profiles(
            self.earlier, as_of=self.cut_off, row_count=self.earlier.count()
        )


def split_history(lines: DataFrame, holdout_days: int = FORECAST_DAYS) -> SplitHistory:
    """Hold out the last ``holdout_days`` calendar days of a materialized history."""
    last_day = lines.select(F.max(utc_date("invoice_date"))).first()[0] or date.today()
    cut_off = datetime.combine(last_day - timedelta(holdout_days), time.max, UTC)
    is_holdout = F.col("invoice_date") > cut_off
    return SplitHistory(lines.filter(~is_holdout), lines.filter(is_holdout), cut_off)


def profiles_with_outcomes(history: SplitHistory) -> DataFrame:
    """Join the profiles as of the cutoff with each customer's holdout purchases and spend."""
    purchases = daily_purchases(history.later).groupBy("customer_id")
    outcomes = purchases.agg(
        F.count("*").alias("later_purchases"), F.sum("day_value").alias("later_spend")
    )
    joined = history.profiles().join(outcomes, "customer_id", "left")
    return materialize(joined.fillna(0, ["later_purchases", "later_spend"]))


def forecast_accuracy(customers: DataFrame, models: LifetimeModels) -> DataFrame:
    """Compare predicted and actual purchases and revenue, by prior repeat purchase count."""
    forecast = with_lifetime_value(
        with_expected_purchases(customers, models.purchase), models
    )
    return forecast.groupBy("repeat_count").agg(
        F.count("*").alias("customers"),
        F.sum("predicted_purchases").alias("predicted_purchases"),
        F.sum("later_purchases").alias("actual_purchases"),
        *_revenue_columns(),
    )


def action_outcomes(recommendations: DataFrame) -> DataFrame:
    """Compare predicted churn risk with the share of customers who did not buy again, by action."""
    return recommendations.groupBy("action_code").agg(
        F.count("*").alias("customers"),
        (100 * F.avg("churn_probability")).alias("mean_risk_percent"),
        (100 * F.count_if(F.col("later_purchases") == 0) / F.count("*")).alias(
            "silent_percent"
        ),
        *_revenue_columns(),
    )


def segment_transitions(
    history: SplitHistory, centers: Sequence[ClusterCenter]
) -> DataFrame:
    """Count customers by their segment at the cutoff and their current segment.

    Clusters are labeled from their current members, and the same labels apply to both dates.
    """
    lines = history.earlier.union(history.later)
    profiles = run_concurrently(
        history.earlier.sparkSession,
        history.profiles,
        lambda: customer_profiles(lines, row_count=lines.count()),
    )
    earlier, current = (
        segments.with_nearest_center(customers, centers) for customers in profiles
    )
    names = dict.fromkeys(
        (center.cluster_id for center in centers), segments.UNCLASSIFIED
    )
    names |= segments.segment_names(segments.label_clusters(current))
    earlier = segments.with_segment(earlier, names)
    current = segments.with_segment(current, names)
    earlier_segments = earlier.select(
        "customer_id", F.col("segment").alias("earlier_segment")
    )
    joined = current.join(earlier_segments, "customer_id", "left").fillna(
        {"earlier_segment": NEW_CUSTOMER}
    )
    return joined.groupBy("earlier_segment", "segment").agg(
        F.count("*").alias("customers")
    )


def _revenue_columns() -> tuple[Column, Column]:
    predicted = F.sum("predicted_ltv")
    actual = F.sum("later_spend")
    return predicted.alias("predicted_revenue"), actual.alias("actual_revenue")
