"""From value and risk to an action, and the decision matrix that holds it for every customer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.actions import RISK_THRESHOLD, action_label, choose_action
from patronage.functions.churn_scores import sigmoid, tree_margin
from patronage.models.churn import LABEL, TreeEnsemble
from patronage.models.segments import RFM_COLUMNS, ClusterCenter
from patronage.operators import rfm, segments
from patronage.operators.quantiles import exact_median, exact_quantiles
from patronage.runtime import run_concurrently

MATRIX_COLUMNS = (
    "customer_id",
    *RFM_COLUMNS,
    *rfm.SCORE_COLUMNS,
    "cluster_id",
    "segment",
    "predicted_ltv",
    "last_purchase_date",
    LABEL,
    "churn_probability",
    "action_code",
    "action_label",
    "action",
)


class PopulationStats(NamedTuple):
    """Population-level statistics needed to compute each row of the decision matrix."""

    cuts: rfm.CutPoints
    centers: Sequence[ClusterCenter]
    segment_names: dict[int, str]
    ltv_median: float | None


def with_churn_score(df: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Add ``margin`` (the log-odds of churn) and ``churn_probability``."""
    scored = df.withColumn("margin", tree_margin(trees))
    return scored.withColumn("churn_probability", sigmoid(F.col("margin")))


def with_action(scored: DataFrame, ltv_median: float | None) -> DataFrame:
    """Assign each row an LTV/risk quadrant and action. Values equal to a threshold count as low."""
    median = F.lit(ltv_median).cast("double")
    is_high_value = F.col("predicted_ltv") > median
    is_high_risk = F.col("churn_probability") > RISK_THRESHOLD
    classified = scored.withColumns(
        {
            "ltv_median": median,
            "ltv_segment": F.when(is_high_value, "High LTV").otherwise("Low LTV"),
            "churn_segment": F.when(is_high_risk, "High Risk").otherwise("Low Risk"),
            "action_code": choose_action(is_high_risk, is_high_value),
        }
    )
    label = action_label("action_code")
    return classified.withColumns({"action_label": label, "action": label})


def recommend_actions(customers: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Score churn risk and assign actions, using the input's median ``predicted_ltv`` as threshold."""
    return with_action(
        with_churn_score(customers, trees), exact_median(customers, "predicted_ltv")
    )


def compute_population_stats(
    customers: DataFrame, centers: Sequence[ClusterCenter]
) -> PopulationStats:
    """Compute population statistics. Deciles give both the quintiles and the median in one pass."""
    clustered = segments.with_nearest_center(customers, centers)
    deciles, names = run_concurrently(
        customers.sparkSession,
        lambda: exact_quantiles(
            customers, [*RFM_COLUMNS, "predicted_ltv"], 2 * rfm.NUM_BINS
        ),
        lambda: segments.segment_names(segments.label_clusters(clustered)),
    )
    cuts = rfm.cut_points_from_quantiles(
        {name: deciles[name][::2] for name in RFM_COLUMNS}
    )
    ltv_deciles = deciles["predicted_ltv"]
    return PopulationStats(
        cuts,
        centers,
        names,
        float(ltv_deciles[rfm.NUM_BINS].value) if ltv_deciles else None,
    )


def decision_matrix(
    customers: DataFrame, stats: PopulationStats, trees: TreeEnsemble
) -> DataFrame:
    """Return each customer's RFM scores, segment, LTV, risk and action in one pass, with no joins."""
    scored = rfm.with_scores(with_churn_score(customers, trees), stats.cuts)
    clustered = segments.with_nearest_center(scored, stats.centers)
    segmented = segments.with_segment(clustered, stats.segment_names)
    return with_action(segmented, stats.ltv_median).select(*MATRIX_COLUMNS)


def action_changes(matrix: DataFrame, previous_matrix: DataFrame) -> DataFrame:
    """Compare each customer's LTV, churn risk and action with those in ``previous_matrix``."""
    current = matrix.select(
        "customer_id", "segment", "predicted_ltv", "churn_probability", "action_code"
    )
    previous = previous_matrix.selectExpr(
        "customer_id",
        "predicted_ltv AS previous_ltv",
        "churn_probability AS previous_probability",
        "action_code AS previous_action_code",
    )
    has_changed = F.col("action_code") != F.col("previous_action_code")
    change_type = (
        F.when(has_changed.isNull(), "new")
        .when(has_changed, "changed")
        .otherwise("same")
    )
    return current.join(previous, "customer_id", "left").withColumn(
        "action_change", change_type
    )
