"""Training and cross-validation of the baseline MLlib logistic regression churn model."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.functions.churn_scores import logistic_margin
from patronage.functions.likelihoods import log1p_exp
from patronage.models.churn import FEATURES, LABEL, LogisticModel
from patronage.models.scaling import Scaling
from patronage.operators.evaluation import roc_auc
from patronage.operators.sampling import NUM_FOLDS, class_sizes
from patronage.operators.scaling import fit_scaling
from patronage.runtime import run_concurrently

MAX_ITERATIONS = 1000
# L2 regularization strength: L2_PENALTY * sum(weights^2) / 2 is added to the total log loss.
L2_PENALTY = 1.0


def fit_logistic(rows: DataFrame, scaled: bool = True) -> LogisticModel:
    """Fit an L2-regularized logistic regression, standardizing the features if ``scaled``."""
    class_counts = class_sizes(rows)
    if not all(class_counts):
        raise InsufficientDataError(
            "a churn model needs both churned and active customers"
        )
    scaling = fit_scaling(rows, FEATURES) if scaled else Scaling.identity(FEATURES)
    estimator = LogisticRegression(
        labelCol=LABEL,
        maxIter=MAX_ITERATIONS,
        regParam=L2_PENALTY / sum(class_counts),
        standardization=False,
    )
    features = array_to_vector(F.array(*scaling.columns())).alias("features")
    model = estimator.fit(rows.select(features, LABEL))
    return LogisticModel(
        scaling, model.intercept, tuple(model.coefficients.toArray().tolist())
    )


def describe_logistic(rows: DataFrame, model: LogisticModel) -> DataFrame:
    """Return one row with the model's weights and its penalized mean log loss on ``rows``."""
    wrong_class_logit = logistic_margin(model) * (1 - 2 * F.col(LABEL))
    penalty = L2_PENALTY * sum(weight**2 for weight in model.weights) / 2
    return rows.agg(
        F.count("*").alias("customers"),
        F.lit(model.intercept).alias("intercept"),
        *(
            F.lit(weight).alias(f"{name}_weight")
            for name, weight in zip(FEATURES, model.weights)
        ),
        ((F.sum(log1p_exp(wrong_class_logit)) + penalty) / F.count("*")).alias(
            "objective"
        ),
    )


def cross_validate(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the held-out ROC AUC for each ``fold`` and the mean across folds."""
    if min(class_sizes(df)) < num_folds:
        raise InsufficientDataError(
            f"{num_folds} folds need {num_folds} customers in each class"
        )
    fit_tasks = (
        partial(fit_logistic, df.filter(F.col("fold") != fold))
        for fold in range(num_folds)
    )
    margins = F.array(
        *map(logistic_margin, run_concurrently(df.sparkSession, *fit_tasks))
    )
    auc_by_fold = roc_auc(
        df.withColumn("margin", margins[F.col("fold")]), "margin", by=["fold"]
    )
    return auc_by_fold.select(
        "fold",
        (F.col("positives") + F.col("negatives")).alias("customers"),
        F.col("positives").alias("churned_customers"),
        "roc_auc",
        F.avg("roc_auc").over(Window.partitionBy()).alias("mean_roc_auc"),
    )
