"""Tests for tree ensemble scoring, Shapley values and evaluation metrics."""

import numpy as np
import pytest

from patronage.models.churn import FEATURES, LEAF, TreeEnsemble, TreeNode
from patronage.operators.decisions import with_churn_score
from patronage.operators.evaluation import (
    approximate_roc_auc,
    classification_report,
    roc_auc,
)
from patronage.operators.explanation import with_shapley_values
from patronage.plans.churn import roc_auc_approx
from tests import by_hand
from tests.samples import FEATURES_SCHEMA
from tests.support import column, collect_records, run_reference_sql

SCORES_SCHEMA = "churned int, score double"


@pytest.mark.parametrize(
    ("spread", "decimals"), [(0.2, 1), (0.2, 9), (1e-7, 12), (0, 1)]
)
def test_roc_auc_matches_pairwise_reference_with_close_or_tied_scores(
    spark, many_tasks, spread, decimals
):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 900)
    scores = (0.30005 + spread * (labels * 0.3 + rng.random(900))).round(decimals)
    scored_df = spark.createDataFrame(
        zip(labels.tolist(), scores.tolist()), SCORES_SCHEMA
    )
    num_churned = labels.sum()
    expected_auc = by_hand.roc_auc(labels.tolist(), scores.tolist())

    assert roc_auc(scored_df, "score").first() == (
        num_churned,
        900 - num_churned,
        pytest.approx(expected_auc),
    )
    assert approximate_roc_auc(scored_df, "score").first().roc_auc == pytest.approx(
        expected_auc, abs=0.005
    )


def test_approximate_roc_auc_of_stored_trees_is_close_to_exact(spark, odd_dir):
    (exact,) = run_reference_sql("roc_auc", odd_dir)
    assert collect_records(roc_auc_approx(spark, odd_dir)) == [
        pytest.approx(exact, abs=0.005)
    ]


@pytest.mark.parametrize("area", [roc_auc, approximate_roc_auc])
def test_roc_auc_is_null_for_single_class(spark, area):
    scored_df = spark.createDataFrame([(1, 0.2), (1, 0.9)], SCORES_SCHEMA)
    assert area(scored_df, "score").first() == (2, 0, None)


def test_score_at_threshold_predicts_no_churn_and_undefined_metrics_are_zero(spark):
    report_df = classification_report(
        spark.createDataFrame([(1, 0.5)], SCORES_SCHEMA), "score"
    )
    assert {(row.precision, row.recall, row.f1) for row in report_df.collect()} == {
        (0.0, 0.0, 0.0)
    }
    assert column(report_df, "support", by="entry") == [0, 1, 1, 1, 1]


def test_value_at_split_threshold_goes_right_and_unused_features_have_zero_shap(spark):
    ensemble = TreeEnsemble(
        [
            TreeNode(0, 0, 0, "monetary", 5.0, 1, 2, 0.0, 4.0),
            TreeNode(1, 0, 1, LEAF, 0.0, 1, 1, 2.0, 1.0),
            TreeNode(2, 0, 1, LEAF, 0.0, 2, 2, -2.0, 3.0),
            TreeNode(3, 1, 0, LEAF, 0.0, 3, 3, 0.5, 4.0),
        ]
    )
    features_df = spark.createDataFrame(
        [(1, 1.0, 4.99, 0.0), (2, 1.0, 5.0, 0.0)], FEATURES_SCHEMA
    )

    assert column(with_churn_score(features_df, ensemble), "margin") == [2.5, -1.5]
    shapley_values = sorted(
        with_shapley_values(features_df, ensemble).drop(*FEATURES).collect()
    )
    assert shapley_values == [(1, -0.5, 0.0, 3.0, 0.0), (2, -0.5, 0.0, -1.0, 0.0)]
