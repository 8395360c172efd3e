"""Train/test splits, folds, nearest neighbors and oversampling."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.functions import boxes
from patronage.functions.boxes import find_nearest_neighbours
from patronage.functions.literals import create_local_dataframe
from patronage.models.churn import FEATURES
from patronage.operators import neighbors, oversampling
from patronage.operators.neighbors import nearest_neighbors, neighbor_pairs
from patronage.operators.sampling import assign_splits_and_folds
from patronage.plans import training
from tests import by_hand
from tests.samples import FEATURES_SCHEMA, make_labelled_customers
from tests.support import (
    assert_same_rows,
    select_columns,
    collect_records,
    run_reference_sql,
)

POINTS = st.lists(
    st.tuples(*[st.sampled_from([0, 1e-7, 0.5, 1, 2, 1e9])] * 3), max_size=200
)


def make_edge_case_points(size):
    """Generate heavy-tailed, tied lattice, collinear, near-duplicate, duplicate and outlier points."""
    rng = np.random.default_rng(size)
    parts = [
        rng.lognormal([0, 5, 3], [1, 1, 2], (size, 3)).round(2),
        rng.integers(0, 7, (size, 3)),
        [1, 0, 0] + rng.lognormal(4, 1, (size, 1)).round(2) * [0, 1, 0],
        [2, 30, 0] + rng.random((size, 3)) * 1e-6,
        np.tile([1, 9.95, 0], (2 * size, 1)),
        rng.lognormal(14, 1, (3, 3)),
    ]
    return rng.permutation(np.vstack(parts))


def make_features_df(spark, points):
    rows = [(customer_id, *point) for customer_id, point in enumerate(points.tolist())]
    return create_local_dataframe(spark, rows, FEATURES_SCHEMA)


def find_neighbor_pairs(spark, points, **options):
    return neighbor_pairs(nearest_neighbors(make_features_df(spark, points), **options))


@pytest.mark.parametrize("sizes", [(0, 1), (3, 3), (6, 13), (1204, 777)])
def test_splits_and_folds_are_stratified(spark, many_tasks, sizes):
    rows = collect_records(
        assign_splits_and_folds(make_labelled_customers(spark, *sizes))
    )
    test_size = math.ceil(sum(sizes) / 5)

    test_counts = Counter(row["churned"] for row in rows if row["split"] == "test")
    assert test_counts.total() == test_size
    assert all(
        abs(test_counts[label] - test_size * sizes[label] / sum(sizes)) < 1
        for label in (0, 1)
    )
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = np.bincount(
            [row["fold"] for row in rows if row["churned"] in labels], minlength=5
        )
        assert fold_sizes.max() - fold_sizes.min() <= 1


def test_fold_assignment_is_independent_of_id_patterns_and_row_order(spark):
    customers_df = make_labelled_customers(spark, 1000, 1000)
    rows = collect_records(assign_splits_and_folds(customers_df))

    assert_same_rows(
        assign_splits_and_folds(
            customers_df.orderBy(F.desc("customer_id")).repartition(3)
        ),
        rows,
    )
    for id_subset in (range(500), range(0, 2000, 4), range(0, 2000, 5)):
        fold_sizes = Counter(
            row["fold"] for row in rows if row["customer_id"] in id_subset
        )
        assert all(0.14 < fold_sizes[fold] / len(id_subset) < 0.26 for fold in range(5))


def test_split_and_fold_jobs_label_every_customer(spark, odd_dir):
    labels = select_columns(
        run_reference_sql("churn_label", odd_dir), "customer_id", "churned"
    )
    assert_same_rows(training.stratified_split(spark, odd_dir).drop("split"), labels)
    assert_same_rows(training.stratified_folds(spark, odd_dir).drop("fold"), labels)


@settings(deadline=None, derandomize=True, database=None)
@given(queries=POINTS, points=POINTS)
def test_local_knn_returns_top_k_by_distance_then_id(queries, points):
    queries, points = (
        np.array(rows, float).reshape(-1, 3) for rows in (queries, points)
    )
    ids = -np.arange(len(points))

    neighbor_indices, distances = find_nearest_neighbours(
        queries, np.full(len(queries), np.inf), points, ids, 3
    )

    for query, indices, valid_mask in zip(
        queries, neighbor_indices, np.isfinite(distances)
    ):
        reference_distances = np.linalg.norm(points - query, axis=1).round(6)
        assert (
            indices[valid_mask].tolist()
            == np.lexsort((ids, reference_distances))[:3].tolist()
        )


@pytest.mark.parametrize(
    ("rows", "box_places"), [(1, None), (4, None), (3000, None), (3000, 40)]
)
def test_exact_neighbors_are_independent_of_spatial_partitioning(
    spark, many_tasks, rows, box_places
):
    points = make_edge_case_points(500)[:rows]
    expected = by_hand.brute_force_neighbor_pairs(range(rows), points)
    assert_same_rows(
        find_neighbor_pairs(spark, points, box_places=box_places), expected
    )


@pytest.mark.parametrize("spread", [[0, 0, 1e-30], [0, 0, 3e-6], [2e-6, 2e-6, 2e-6]])
def test_knn_avoids_quadratic_cost_on_near_duplicate_points(monkeypatch, spread):
    call_sizes, original_lengths = [], boxes._lengths
    monkeypatch.setattr(
        boxes,
        "_lengths",
        lambda deltas: call_sizes.append(deltas.size) or original_lengths(deltas),
    )

    def measure_search_cost(size):
        points = [1, 9.95, 0] + np.random.default_rng(0).random((size, 3)) * spread
        call_sizes.clear()
        find_nearest_neighbours(
            points[:300], np.full(300, np.inf), points, np.arange(size), 6
        )
        return sum(call_sizes)

    assert measure_search_cost(128_000) < 2.5 * measure_search_cost(16_000)


def test_distance_ties_across_cells_resolve_to_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_MAX_VISITORS", 10_000)
    points = [1, 9.95, 0] + np.random.default_rng(0).random((50_000, 1)) * [0, 0, 1e-7]
    grouped_pairs = (
        find_neighbor_pairs(spark, points)
        .where("customer_id > 4")
        .groupBy("position", "neighbor_id")
    )
    assert sorted(grouped_pairs.count().collect()) == [
        (n + 1, n, 49_995) for n in range(5)
    ]


def test_oversized_cells_are_split_recursively(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_LEVELS_PER_TASK", 3)
    points_df = make_features_df(spark, np.unique(make_edge_case_points(3000), axis=0))
    assigned_df = neighbors.assign_cells(
        points_df, FEATURES, neighbors.partition_space(points_df, FEATURES, 250)
    )
    assert max(size for _, size in assigned_df.groupBy("box").count().collect()) <= 300


@pytest.mark.parametrize("size", [2_001, 5_700, 20_000])
def test_approximate_neighbors_have_high_recall(spark, size):
    points = np.random.default_rng(0).random((size, 3))
    sq_norms = (points**2).sum(axis=1)
    blocks = np.array_split(points, size // 50)
    partial_sq_distances = [
        np.partition(sq_norms - 2 * block @ points.T, 5)[:, 5].copy()
        for block in blocks
    ]
    kth_distances = np.sqrt(sq_norms + np.hstack(partial_sq_distances))

    query_ids, _, neighbor_ids, distances = (
        find_neighbor_pairs(spark, points, exact=False)
        .toPandas()
        .to_dict("list")
        .values()
    )

    assert len(set(zip(query_ids, neighbor_ids))) == len(query_ids) == 5 * len(points)
    assert np.not_equal(query_ids, neighbor_ids).all()
    assert np.allclose(
        distances, np.linalg.norm(points[query_ids] - points[neighbor_ids], axis=1)
    )
    assert 0.92 < np.mean(distances <= kth_distances[query_ids] + 1e-6) < 1


def test_approximate_job_returns_exact_neighbors_for_small_class(spark, odd_dir):
    expected = run_reference_sql("smote_neighbors", odd_dir)
    assert_same_rows(training.smote_neighbors_approx(spark, odd_dir), expected)


def test_minority_class_is_empty_for_single_class_and_churned_on_tie(spark):
    assert oversampling.minority_class(make_labelled_customers(spark, 9, 0)).isEmpty()
    assert (
        oversampling.minority_class(make_labelled_customers(spark, 4, 4))
        .first()
        .churned
        == 1
    )


def test_smote_balances_classes_by_interpolating_between_training_neighbors(
    spark, data_dir
):
    rows = collect_records(training.smote_oversample(spark, data_dir))
    real_rows = [row for row in rows if row["kind"] in ("train", "test")]
    train_by_id = {row["customer_id"]: row for row in rows if row["kind"] == "train"}
    synthetic_rows = [row for row in rows if row["kind"] == "synthetic"]

    features = run_reference_sql("churn_features", data_dir)
    expected = [row | {"frequency": float(row["frequency"])} for row in features]
    assert_same_rows(select_columns(real_rows, *features[0]), expected)
    class_counts = Counter(
        row["churned"] for row in [*train_by_id.values(), *synthetic_rows]
    )
    assert class_counts[0] == class_counts[1]

    minority_ids = [
        key
        for key, row in train_by_id.items()
        if row["churned"] == synthetic_rows[0]["churned"]
    ]
    points = np.array(
        [[train_by_id[key][name] for name in FEATURES] for key in minority_ids]
    )
    pairs = by_hand.brute_force_neighbor_pairs(minority_ids, points)
    positions = {
        (pair["customer_id"], pair["neighbor_id"]): pair["position"] for pair in pairs
    }
    sampled_positions = {
        positions[row["customer_id"], row["neighbor_id"]] for row in synthetic_rows
    }
    assert sampled_positions == {1, 2, 3, 4, 5}
    gaps = [row["gap"] for row in synthetic_rows]
    assert np.quantile(gaps, [0, 0.5, 1]) == pytest.approx([0, 0.5, 1], abs=0.1)
    for row in synthetic_rows:
        base = train_by_id[row["customer_id"]]
        neighbor = train_by_id[row["neighbor_id"]]
        for name in FEATURES:
            assert row[name] == pytest.approx(
                base[name] + row["gap"] * (neighbor[name] - base[name])
            )


def test_smote_output_is_unchanged_without_broadcast(
    customers, many_tasks, monkeypatch
):
    expected = collect_records(oversampling.generate_smote_rows(customers))
    monkeypatch.setattr(oversampling, "MAX_BROADCAST_CUSTOMERS", 0)
    assert_same_rows(
        oversampling.generate_smote_rows(customers.repartition(3)), expected
    )


def test_smote_skips_balanced_classes_and_duplicates_identical_customers(spark):
    features = dict.fromkeys(FEATURES, F.lit(2.0))
    assert oversampling.generate_smote_rows(
        make_labelled_customers(spark, 6, 6).withColumns(features)
    ).isEmpty()

    synthetic_df = oversampling.generate_smote_rows(
        make_labelled_customers(spark, 6, 106).withColumns(features)
    )
    assert (
        synthetic_df.select(*FEATURES, "churned").collect()
        == [(2.0, 2.0, 2.0, 0)] * 100
    )


def test_smote_requires_six_customers_per_class(spark):
    with pytest.raises(InsufficientDataError, match="5 churned"):
        oversampling.generate_smote_rows(make_labelled_customers(spark, 50, 5))
