"""Churn labels, plus predictions, metrics and explanations for the stored churn model."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.churn_scores import EFFECTS
from patronage.models.churn import FEATURES, LABEL
from patronage.operators import customers, evaluation, explanation
from patronage.operators.dashboard import with_risk_tier
from patronage.operators.decisions import with_churn_score
from patronage.plans import inputs
from patronage.sources.model_store import stored_trees


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers as churned if they have gone more than 90 days without a purchase."""
    labels_df = customers.churn_labels(inputs.order_times(spark, data_dir))
    return labels_df.select("customer_id", "last_purchase_date", "idle_days", LABEL)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of churned customers."""
    return customers.churn_rate(churn_label(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn features (order count, spend and lifetime value) and the label."""
    return inputs.customers_with_ltv(spark, data_dir).select(
        "customer_id", *FEATURES, LABEL
    )


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn log-odds and probability with the stored tree model."""
    return _load_churn_scores(spark, data_dir).select(
        "customer_id", "margin", "churn_probability"
    )


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk percentage and tier (low, medium or high)."""
    tiers_df = with_risk_tier(_load_churn_scores(spark, data_dir))
    return tiers_df.select("customer_id", "risk_percent", "risk_tier")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored tree model's precision, recall, F1 and accuracy against observed churn."""
    return evaluation.classification_report(
        _load_churn_scores(spark, data_dir), "churn_probability"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored tree model."""
    return evaluation.roc_auc(_load_churn_scores(spark, data_dir), "churn_probability")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored tree model's ROC AUC to within 0.005 with no sort, for routine checks."""
    return evaluation.approximate_roc_auc(
        _load_churn_scores(spark, data_dir), "churn_probability"
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions of orders, spend and LTV to each customer's churn log-odds."""
    trees = stored_trees(spark, data_dir)
    shapley_df = explanation.with_shapley_values(churn_features(spark, data_dir), trees)
    return shapley_df.select("customer_id", "base_value", *EFFECTS)


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored tree model's features by Shapley importance."""
    trees = stored_trees(spark, data_dir)
    return explanation.feature_importance(churn_features(spark, data_dir), trees)


def _load_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    trees = stored_trees(spark, data_dir)
    return with_churn_score(churn_features(spark, data_dir), trees)
