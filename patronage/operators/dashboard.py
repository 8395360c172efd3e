"""The retention dashboard's figures, all from rows of the decision matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.actions import risk_tier
from patronage.operators.ranks import top, with_position

RETAIN_LIST_LENGTH = 20


def segment_counts(matrix: DataFrame) -> DataFrame:
    """Count customers per segment, ranked by descending count."""
    return _count_customers_by(matrix, "segment")


def action_counts(matrix: DataFrame) -> DataFrame:
    """Count customers per recommended action, ranked by descending count."""
    return _count_customers_by(matrix, "action_code", "action")


def retain_list(matrix: DataFrame, limit: int = RETAIN_LIST_LENGTH) -> DataFrame:
    """Return the top retention targets, ranked for outreach by descending predicted LTV."""
    return top(
        _filter_retention_targets(matrix), limit, F.desc("predicted_ltv"), "customer_id"
    ).select(
        "customer_id",
        "position",
        "frequency",
        "monetary",
        "predicted_ltv",
        "churn_probability",
        "segment",
        "action",
        "action_code",
    )


def retention_kpis(matrix: DataFrame, limit: int = RETAIN_LIST_LENGTH) -> DataFrame:
    """Compute revenue-at-risk KPIs for the top ``limit`` retention targets and for all targets."""
    total_customers = matrix.select(F.count("*")).scalar().alias("total_customers")

    def compute_kpis(scope: str, targets: DataFrame) -> DataFrame:
        totals = targets.agg(
            F.count("*").alias("retain_count"),
            F.zeroifnull(F.sum("predicted_ltv")).alias("revenue_at_risk"),
            _mean_risk_percent(),
        )
        tier = risk_tier(F.col("mean_risk_percent")).alias("risk_tier")
        return totals.select(F.lit(scope).alias("scope"), total_customers, "*", tier)

    top_kpis = compute_kpis(f"top{limit}", retain_list(matrix, limit))
    return top_kpis.union(compute_kpis("all", _filter_retention_targets(matrix)))


def value_by_segment_and_action(matrix: DataFrame) -> DataFrame:
    """Aggregate past revenue, predicted revenue and mean churn risk by segment and action."""
    return matrix.groupBy("segment", "action_code").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").alias("past_revenue"),
        F.sum("predicted_ltv").alias("predicted_revenue"),
        _mean_risk_percent(),
    )


def with_risk_tier(scored: DataFrame) -> DataFrame:
    """Add the churn risk percentage and its tier."""
    percent = 100 * F.col("churn_probability")
    return scored.withColumns(
        {"risk_percent": percent, "risk_tier": risk_tier(percent)}
    )


def _count_customers_by(matrix: DataFrame, key: str, *labels: str) -> DataFrame:
    counts = (
        matrix.dropna(subset=key)
        .groupBy(key, *labels)
        .agg(F.count("*").alias("customers"))
    )
    return with_position(counts, F.desc("customers"), key)


def _filter_retention_targets(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("action_code") == "retain")


def _mean_risk_percent() -> Column:
    return F.zeroifnull(100 * F.avg("churn_probability")).alias("mean_risk_percent")
