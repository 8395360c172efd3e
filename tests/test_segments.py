"""Clustering checked against a multi-start NumPy k-means reference, and cluster labelling."""

import numpy as np
import pytest

from patronage.functions.literals import create_local_dataframe
from patronage.models.segments import RFM_COLUMNS, ClusterCenter
from patronage.operators import kmeans, segments
from patronage.plans import segmentation
from tests.samples import MEASURES_SCHEMA
from tests.support import assert_same_rows, column, collect_records, run_reference_sql


def squared_distances(points, centers):
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def min_inertia(points, k):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(15):
        centers = rng.choice(points, 1)
        while len(centers) < k:
            min_sq_distances = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(40):
            labels = squared_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centers).min(axis=1).sum())
    return min(inertias)


def standardise(values, reference=None):
    reference = values if reference is None else reference
    return (values - reference.mean(axis=0)) / reference.std(axis=0)


def test_elbow_curve_is_close_to_reference_inertia(
    spark, data_dir, customers, many_tasks
):
    points = standardise(np.array(customers.select(*RFM_COLUMNS).collect()))
    curve = sorted(segmentation.elbow_curve(spark, data_dir).collect())

    assert [(row.k, row.customers) for row in curve] == [
        (k, len(points)) for k in range(2, 11)
    ]
    for row in curve:
        assert row.inertia == pytest.approx(min_inertia(points, row.k), rel=0.05)


def test_cluster_summaries_match_nearest_center_assignments(spark, data_dir, customers):
    values = np.array(customers.select(*RFM_COLUMNS).collect())
    clusters = np.array(sorted(segmentation.kmeans_centers(spark, data_dir).collect()))
    ids = clusters[:, 0]
    sizes = clusters[:, 1]
    means = clusters[:, 2:5]
    inertia = clusters[:, 5]

    assert ids.tolist() == [0, 1, 2, 3]
    assert sizes @ means == pytest.approx(values.sum(axis=0))
    labels = squared_distances(standardise(values), standardise(means, values)).argmin(
        axis=1
    )
    assert np.bincount(labels) == pytest.approx(sizes, abs=0.005 * len(values))
    assert inertia.sum() == pytest.approx(min_inertia(standardise(values), 4), rel=0.02)


@pytest.mark.parametrize("different", [0, 1, 3, 6])
def test_cluster_count_never_exceeds_distinct_points(spark, different):
    rows = [(n, 1 + min(n, different - 1), 1, 5.0) for n in range(500 * different)]
    customers_df = spark.createDataFrame(rows, MEASURES_SCHEMA).coalesce(1)

    assert column(segments.elbow_curve(customers_df), "k", by="k") == list(
        range(2, different + 1)
    )
    clusters_df = segments.describe_clusters(
        customers_df, segments.fit_centers(customers_df)
    )
    assert clusters_df.count() == min(different, 4)


def test_nearest_center_breaks_ties_by_lowest_id(spark):
    centers = [
        ClusterCenter(9, (0, 1, 5), (1, 1, 1)),
        ClusterCenter(4, (6, 1, 5), (2, 1, 1)),
    ]
    customer_df = spark.createDataFrame([(1, 2, 1, 5.0)], MEASURES_SCHEMA)
    assigned_df = segments.with_nearest_center(customer_df, centers)
    assert assigned_df.select("cluster_id", "squared_distance").first() == (4, 4.0)


def test_tied_clusters_are_labelled_in_id_order_and_fifth_is_unclassified(spark):
    rows = [
        (0, 9, 1, 1.0),
        (1, 5, 2, 2.0),
        (2, 5, 2, 2.0),
        (3, 1, 7, 9.0),
        (4, 9, 1, 0.5),
    ]
    assigned_df = spark.createDataFrame(rows, ["cluster_id", *RFM_COLUMNS])
    labelled_df = segments.label_clusters(assigned_df).orderBy("cluster_id")
    assert labelled_df.select("rank_score", "segment").collect() == [
        (-1.0, "Hibernating"),
        (4.5, "Loyal Customers"),
        (4.5, "At Risk"),
        (9.0, "Champions"),
        (-2.0, "Unclassified"),
    ]


def test_segment_job_is_deterministic_and_writes_result(
    spark, odd_dir, output_dir, written
):
    first_run_rows = collect_records(
        segmentation.build_rfm_segments(spark, odd_dir, output_dir)
    )
    rerun_df = segmentation.build_rfm_segments(spark, odd_dir, output_dir)

    assert_same_rows(written(segmentation.RFM_SEGMENTS), first_run_rows)
    assert_same_rows(
        rerun_df.drop("cluster_id", "segment"), run_reference_sql("rfm_scores", odd_dir)
    )
    report_df = written("reports/segments")
    assert_same_rows(report_df, collect_records(segments.label_clusters(rerun_df)))
    cluster_labels = {(row["cluster_id"], row["segment"]) for row in first_run_rows}
    assert cluster_labels == segments.segment_names(report_df).items()
    assert {row["segment"] for row in first_run_rows} == set(segments.SEGMENT_NAMES)


def test_kmeans_selects_best_initialization_by_final_inertia(
    spark, monkeypatch, caplog
):
    coordinates = [0.0, 1.0, 10.0, 11.0, 20.0, 21.0]
    points_df = create_local_dataframe(
        spark, enumerate(coordinates), "customer_id bigint, x double"
    )
    local_minimum_init = np.array([[0], [1], [15.5]])
    slow_init = np.array([[-8.0], [19], [22]])

    first_pass_fits = kmeans.run_lloyd(
        points_df.select("x"), [local_minimum_init, slow_init], max_passes=1
    )
    assert first_pass_fits[0].inertia < first_pass_fits[1].inertia
    assert "1 k-means starts still moved after 1 passes" in caplog.text

    initial_centers = iter([local_minimum_init, slow_init])
    monkeypatch.setattr(kmeans, "_seed_centers", lambda *_: next(initial_centers))
    assert kmeans.fit_kmeans(points_df, [3], starts=2)[3].centers.ravel().tolist() == [
        0.5,
        10.5,
        20.5,
    ]
