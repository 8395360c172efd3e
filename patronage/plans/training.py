"""Churn model training: data splitting, class balancing, fitting, evaluation and persistence."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.models.churn import FEATURES, LABEL, ChurnModels
from patronage.operators import evaluation, logistic, oversampling, training
from patronage.operators.boosting import DEFAULT_BOOSTING_CONFIG, BoostingConfig
from patronage.operators.explanation import (
    feature_importance,
    importance_with_signed_means,
)
from patronage.operators.neighbors import NEIGHBORS, nearest_neighbors, neighbor_pairs
from patronage.operators.sampling import TEST_FRACTION, assign_splits_and_folds
from patronage.plans.churn import churn_features, churn_label
from patronage.runtime import run_concurrently, materialize
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder
from patronage.sources.runs import Run


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to a deterministic 80/20 train/test split, stratified by churn label."""
    return assign_splits_and_folds(
        churn_label(spark, data_dir).select("customer_id", LABEL)
    ).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five deterministic, equal-sized cross-validation folds, stratified by churn label."""
    return assign_splits_and_folds(
        churn_label(spark, data_dir).select("customer_id", LABEL)
    ).drop("split")


def smote_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's five nearest neighbors within that class."""
    return neighbor_pairs(nearest_neighbors(_load_minority_class(spark, data_dir)))


def smote_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors within the minority class, using fewer shuffles."""
    return neighbor_pairs(
        nearest_neighbors(_load_minority_class(spark, data_dir), exact=False)
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test rows, plus the SMOTE rows that balance the training set."""
    split_df = assign_splits_and_folds(churn_features(spark, data_dir))
    smote_rows = oversampling.generate_smote_rows(training.training_rows(split_df))
    original_df = split_df.withColumnRenamed("split", "kind").drop("fold")
    synthetic_df = smote_rows.select(F.lit("synthetic").alias("kind"), "*")
    return synthetic_df.unionByName(original_df, allowMissingColumns=True)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic baseline weights fitted on all customers, with and without scaling."""
    features_df = materialize(churn_features(spark, data_dir))

    def fit_variant(name: str) -> DataFrame:
        model = logistic.fit_logistic(features_df, scaled=name == "scaled")
        return logistic.describe_logistic(features_df, model).select(
            F.lit(name).alias("variant"), "*"
        )

    unscaled, scaled = run_concurrently(
        spark, partial(fit_variant, "unscaled"), partial(fit_variant, "scaled")
    )
    return unscaled.union(scaled)


def cv_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic baseline's ROC AUC on each of five folds to assess its stability."""
    return logistic.cross_validate(
        assign_splits_and_folds(churn_features(spark, data_dir))
    )


def train_churn_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Train, evaluate and save both churn models, then reload them and score all customers."""
    folder = OutputFolder(spark, output_dir)
    split_df = assign_splits_and_folds(churn_features(spark, data_dir))
    models = training.train_models(split_df, boosting)
    run_concurrently(
        spark,
        lambda: model_store.save_churn_models(folder, models),
        lambda: report_held_out(folder, split_df, models),
    )
    scored_df = training.with_probabilities(
        split_df, model_store.load_churn_models(folder)
    )
    return scored_df.drop(*FEATURES, "fold")


def compare_churn_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Compare both churn models on the same test set, saving and logging each as a run."""
    folder = OutputFolder(spark, output_dir)
    split_df = assign_splits_and_folds(churn_features(spark, data_dir))
    models = training.train_models(split_df, boosting)
    run = Run.begin(folder)
    model_store.save_churn_models(run.models, models)
    scores = training.held_out_scores(split_df, models)
    metrics = materialize(
        evaluation.summary_metrics(scores, "probability", by=["model"])
    )
    run.record(
        "Churn models", _run_settings(run.models, boosting).join(metrics, "model")
    )
    return metrics


def held_out_importance(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Retrain the tree model and rank its features by importance on the test set."""
    split_df = assign_splits_and_folds(churn_features(spark, data_dir))
    trees = training.train_trees(split_df, boosting)
    return importance_with_signed_means(training.held_out_rows(split_df), trees)


def report_held_out(
    folder: OutputFolder, split_df: DataFrame, models: ChurnModels
) -> None:
    """Report test-set class metrics and ROC AUC for both models, plus tree feature importance."""
    scores = training.held_out_scores(split_df, models)
    folder.report(
        held_out_classes=evaluation.classification_report(
            scores, "probability", by=["model"]
        ),
        held_out_roc_auc=evaluation.roc_auc(scores, "probability", by=["model"]),
        held_out_importance=feature_importance(
            training.held_out_rows(split_df), models.trees
        ),
    )


def _load_minority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(oversampling.minority_class(churn_features(spark, data_dir)))


def _run_settings(run_folder: OutputFolder, boosting: BoostingConfig) -> DataFrame:
    shared_settings = {"test_share": float(TEST_FRACTION), "smote_neighbors": NEIGHBORS}
    logistic_settings = {
        "max_iterations": logistic.MAX_ITERATIONS,
        "l2_penalty": logistic.L2_PENALTY,
    }

    def make_row(model_name: str, settings: dict, relative_path: str) -> tuple:
        string_settings = {
            key: str(value) for key, value in (settings | shared_settings).items()
        }
        return model_name, string_settings, FEATURES, run_folder.path(relative_path)

    rows = [
        make_row("logistic", logistic_settings, model_store.LOGISTIC_MODEL),
        make_row("boosted_trees", asdict(boosting), model_store.TREE_MODEL),
    ]
    schema = "model string, settings map<string,string>, features array<string>, model_path string"
    return create_local_dataframe(run_folder.spark, rows, schema)
