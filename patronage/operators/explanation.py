"""SHAP explanations for the churn tree ensemble."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.churn_scores import EFFECTS, tree_shap_values, tree_margin
from patronage.models.churn import FEATURES, TreeEnsemble
from patronage.operators.ranks import with_position


def with_shapley_values(customers: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Add ``base_value`` and each feature's SHAP value, which together sum to the log-odds."""
    shap_df = customers.withColumn("_effects", tree_shap_values(trees))
    return shap_df.select(*customers.columns, "_effects.*")


def feature_importance(customers: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Rank features by mean absolute SHAP value, in log-odds."""
    importance_exprs = (
        F.avg(F.abs(shap_col)).alias(name) for name, shap_col in zip(FEATURES, EFFECTS)
    )
    means = with_shapley_values(customers, trees).agg(*importance_exprs)
    importance_df = means.unpivot([], list(FEATURES), "feature", "importance").dropna()
    return with_position(importance_df, F.desc("importance"), "feature")


def importance_with_signed_means(
    customers: DataFrame, trees: TreeEnsemble
) -> DataFrame:
    """Return ``feature_importance`` with each feature's mean signed SHAP value.

    The base value plus the signed means equals the mean margin.
    """
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(F.abs(shap_col)).alias("importance"),
            F.avg(shap_col).alias("mean_effect"),
        )
        for name, shap_col in zip(FEATURES, EFFECTS)
    )
    global_metrics = {
        "test_customers": F.count("*"),
        "base_value": F.max("base_value"),
        "mean_margin": F.avg("margin"),
    }
    shap_df = with_shapley_values(
        customers.withColumn("margin", tree_margin(trees)), trees
    )
    global_exprs = (expr.alias(name) for name, expr in global_metrics.items())
    means = shap_df.agg(F.array(*feature_structs).alias("features"), *global_exprs)
    importance_df = means.select(F.inline("features"), *global_metrics)
    ranked = with_position(importance_df, F.desc("importance"), "feature")
    return ranked.select(
        "feature", "importance", "mean_effect", "position", *global_metrics
    )
