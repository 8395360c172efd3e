"""Train both churn models on the same split and use them to score customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.churn_scores import logistic_margin, sigmoid, tree_margin
from patronage.models.churn import LABEL, ChurnModels, TreeEnsemble
from patronage.operators.boosting import (
    DEFAULT_BOOSTING_CONFIG,
    BoostingConfig,
    fit_boosted_trees,
)
from patronage.operators.logistic import fit_logistic
from patronage.operators.oversampling import balance_classes
from patronage.runtime import run_concurrently, materialize


def train_models(
    split_df: DataFrame, config: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> ChurnModels:
    """Balance the training set and fit both models on it. The test set is never used."""
    balanced_df = materialize(balance_classes(training_rows(split_df), config.seed))
    fit_jobs = (
        lambda: fit_logistic(balanced_df),
        lambda: fit_boosted_trees(balanced_df, config),
    )
    return ChurnModels(*run_concurrently(split_df.sparkSession, *fit_jobs))


def train_trees(
    split_df: DataFrame, config: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> TreeEnsemble:
    """Train only the boosted trees, in the same way as ``train_models``."""
    return fit_boosted_trees(
        materialize(balance_classes(training_rows(split_df), config.seed)), config
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the customers in the training split."""
    return split_df.filter(F.col("split") == "train")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the customers in the test split."""
    return split_df.filter(F.col("split") == "test")


def with_probabilities(customers: DataFrame, models: ChurnModels) -> DataFrame:
    """Add each model's predicted churn probability."""
    return customers.withColumns(
        {
            "logistic_probability": sigmoid(logistic_margin(models.logistic)),
            "tree_probability": sigmoid(tree_margin(models.trees)),
        }
    )


def held_out_scores(split_df: DataFrame, models: ChurnModels) -> DataFrame:
    """Return the label and churn ``probability``, with one row per test customer and ``model``."""
    scores_df = with_probabilities(held_out_rows(split_df), models).selectExpr(
        LABEL, "logistic_probability AS logistic", "tree_probability AS boosted_trees"
    )
    return materialize(scores_df.unpivot(LABEL, None, "model", "probability"))
