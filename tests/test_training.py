"""Tests for churn model training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.functions.churn_scores import EFFECTS, logistic_margin
from patronage.models.churn import FEATURES
from patronage.operators import logistic
from patronage.operators.boosting import BoostingConfig, fit_boosted_trees
from patronage.operators.decisions import with_churn_score
from patronage.operators.explanation import with_shapley_values
from patronage.operators.sampling import assign_splits_and_folds
from patronage.operators.training import (
    held_out_rows,
    train_models,
    train_trees,
    with_probabilities,
)
from patronage.plans import training
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder
from patronage.sources.runs import RUNS, Run
from tests import by_hand
from tests.samples import make_labelled_customers
from tests.support import assert_same_rows, collect_as_map, collect_records


def log_loss(weights, design_matrix, labels):
    losses = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights))
    return (losses.sum() + weights[1:] @ weights[1:] / 2) / len(labels)


def min_log_loss(design_matrix, labels):
    weights = np.zeros(4)
    ridge = np.diag([0, 1, 1, 1])
    for _ in range(40):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + ridge @ weights
        weights -= np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix + ridge, gradient
        )
    return log_loss(weights, design_matrix, labels)


def test_both_logistic_variants_minimise_regularised_loss(spark, data_dir, customers):
    values = np.array(customers.select(*FEATURES, "churned").collect())
    features, labels = values[:, :3], values[:, 3]
    variants = {
        "unscaled": features,
        "scaled": (features - features.mean(axis=0)) / features.std(axis=0),
    }

    for variant, _, *weights, objective in training.fit_logistic(
        spark, data_dir
    ).collect():
        design_matrix = np.column_stack([np.ones(len(labels)), variants.pop(variant)])
        assert objective == pytest.approx(
            log_loss(np.array(weights), design_matrix, labels), rel=1e-9
        )
        assert objective == pytest.approx(min_log_loss(design_matrix, labels), rel=1e-5)
    assert not variants


def test_cross_validation_uses_out_of_fold_predictions(spark, data_dir, customers):
    folds = sorted(training.cv_roc_auc(spark, data_dir).collect())
    split_df = assign_splits_and_folds(customers)
    margin = logistic_margin(logistic.fit_logistic(split_df.where("fold != 3")))
    labels, margins = zip(
        *split_df.where("fold = 3").select("churned", margin).collect()
    )

    assert folds[3][:3] == (3, len(labels), sum(labels))
    assert folds[3].roc_auc == pytest.approx(by_hand.roc_auc(labels, margins))
    assert sum(fold.customers for fold in folds) == customers.count()
    assert folds[0].mean_roc_auc == pytest.approx(
        np.mean([fold.roc_auc for fold in folds])
    )


def test_training_raises_when_a_class_has_too_few_customers(spark):
    with pytest.raises(InsufficientDataError):
        logistic.fit_logistic(make_labelled_customers(spark, 20, 0))
    with pytest.raises(InsufficientDataError):
        logistic.cross_validate(
            assign_splits_and_folds(make_labelled_customers(spark, 20, 4))
        )


def test_trees_learn_known_rule_and_child_covers_sum_to_parent(spark):
    train_df = spark.range(3000).selectExpr(
        "id % 7 AS frequency",
        "id % 11 / 2 AS monetary",
        "0D AS predicted_ltv",
        "int(frequency < 3 AND monetary >= 2) AS churned",
    )
    trees = fit_boosted_trees(train_df, BoostingConfig(trees=1))

    margins_df = with_churn_score(train_df, trees).select("churned", "margin")
    assert set(margins_df.collect()) == {(0, -2.0), (1, 2.0)}
    (root,) = trees.roots
    assert root.cover == 3000
    for split in trees.splits(root):
        assert split.cover == sum(child.cover for child in trees.children(split))


def test_held_out_data_does_not_leak_into_either_model(customers):
    split_df = assign_splits_and_folds(customers)
    config = BoostingConfig(trees=2)
    one_if_test = F.when(F.col("split") == "test", 1)
    overrides = {
        name: one_if_test.otherwise(F.col(name)) for name in (*FEATURES, "churned")
    }

    baseline_models = train_models(split_df, config)
    perturbed_models = train_models(split_df.withColumns(overrides), config)

    assert baseline_models.trees.nodes == perturbed_models.trees.nodes
    assert baseline_models.logistic.weights == pytest.approx(
        perturbed_models.logistic.weights, rel=1e-4
    )


def test_trained_models_beat_frequency_baseline_and_reload_unchanged(
    spark, data_dir, customers, output_dir, written
):
    scored_df = training.train_churn_models(
        spark, data_dir, output_dir, BoostingConfig(trees=8)
    )
    test_pdf = (
        held_out_rows(scored_df)
        .join(customers.drop("churned"), "customer_id")
        .toPandas()
    )
    reported_auc = collect_as_map(
        written("reports/held_out_roc_auc"), "model", "roc_auc"
    )

    assert reported_auc == {
        "logistic": pytest.approx(
            by_hand.roc_auc(test_pdf.churned, test_pdf.logistic_probability)
        ),
        "boosted_trees": pytest.approx(
            by_hand.roc_auc(test_pdf.churned, test_pdf.tree_probability)
        ),
    }
    assert min(reported_auc.values()) > by_hand.roc_auc(
        test_pdf.churned, -test_pdf.frequency
    )
    reloaded_models = model_store.load_churn_models(OutputFolder(spark, output_dir))
    rescored_df = with_probabilities(
        assign_splits_and_folds(customers), reloaded_models
    ).select(scored_df.columns)
    assert_same_rows(rescored_df, collect_records(scored_df))


def test_each_comparison_is_logged_as_a_run_with_its_models(
    spark, odd_dir, output_dir, written
):
    training.compare_churn_models(spark, odd_dir, output_dir, BoostingConfig(trees=1))
    metrics = training.compare_churn_models(
        spark, odd_dir, output_dir, BoostingConfig(trees=2)
    ).collect()

    assert len({row.true_positives + row.false_negatives for row in metrics}) == 1
    for row in metrics:
        assert sum(row[2:6]) == row.test_customers
        assert (
            row.accuracy
            == (row.true_positives + row.true_negatives) / row.test_customers
        )
    runs = written(RUNS).collect()
    assert sorted(run.settings.get("trees", "none") for run in runs) == [
        "1",
        "2",
        "none",
        "none",
    ]
    assert all(spark.read.parquet(run.model_path).count() for run in runs)

    latest_run = max(runs, key=lambda run: run.run_number)
    run_folder = Run(OutputFolder(spark, output_dir), latest_run.run_id).models
    saved_models = model_store.load_churn_models(run_folder)
    split_df = assign_splits_and_folds(training.churn_features(spark, odd_dir))
    test_pdf = with_probabilities(held_out_rows(split_df), saved_models).toPandas()
    assert sorted(run.run_number for run in runs) == [1, 1, 2, 2]
    for row in metrics:
        probs = (
            test_pdf.logistic_probability
            if row.model == "logistic"
            else test_pdf.tree_probability
        )
        assert row.test_customers == -(-split_df.count() // 5)
        assert row.roc_auc == pytest.approx(by_hand.roc_auc(test_pdf.churned, probs))
        assert row.churn_recall == pytest.approx(
            (probs[test_pdf.churned == 1] > 0.5).mean()
        )


def test_held_out_shapley_values_match_test_split_and_are_additive(spark, odd_dir):
    config = BoostingConfig(trees=2)
    split_df = assign_splits_and_folds(training.churn_features(spark, odd_dir))
    rows = (
        training.held_out_importance(spark, odd_dir, config)
        .orderBy("position")
        .collect()
    )
    test_pdf = with_shapley_values(
        held_out_rows(split_df), train_trees(split_df, config)
    ).toPandas()

    assert rows[0].importance >= rows[1].importance >= rows[2].importance
    for row in rows:
        shapley_values = test_pdf[EFFECTS[FEATURES.index(row.feature)]]
        assert row[1:3] == pytest.approx(
            (shapley_values.abs().mean(), shapley_values.mean())
        )
        assert row.test_customers == len(test_pdf)
        total_effect = sum(feature_row.mean_effect for feature_row in rows)
        assert row.base_value + total_effect == pytest.approx(row.mean_margin)
