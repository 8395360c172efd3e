"""Jobs for recency, frequency and monetary (RFM) scoring and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.literals import map_lookup
from patronage.models.segments import RFM_COLUMNS
from patronage.operators import rfm, segments
from patronage.operators.customers import order_counts
from patronage.operators.scaling import fit_scaling
from patronage.plans import inputs
from patronage.runtime import run_concurrently
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder

RFM_SEGMENTS = "rfm_segments"

_SCORED_COLUMNS = ("customer_id", *RFM_COLUMNS, *rfm.SCORE_COLUMNS)


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics as of one day after the latest sale."""
    profiles = inputs.profiles(spark, data_dir)
    return profiles.select(
        "customer_id", "snapshot_date", "last_purchase_date", *RFM_COLUMNS
    )


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by ascending order count."""
    counts = order_counts(inputs.order_times(spark, data_dir))
    return rfm.with_frequency_rank(counts.withColumnRenamed("orders", "frequency"))


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM quintile edges, which show which metric caused a scoring failure."""
    return rfm.quintile_edges(inputs.profiles(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM scores from 1 to 5 using exact quintiles."""
    profiles = inputs.profiles(spark, data_dir)
    return rfm.with_scores(profiles, rfm.exact_cut_points(profiles)).select(
        *_SCORED_COLUMNS
    )


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quintiles to avoid a sort."""
    profiles = inputs.profiles(spark, data_dir)
    return rfm.with_scores(profiles, rfm.approximate_cut_points(profiles)).select(
        *_SCORED_COLUMNS
    )


def scaled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized RFM features (z-scores) used for clustering."""
    profiles = inputs.profiles(spark, data_dir)
    return profiles.select("customer_id", *fit_scaling(profiles, RFM_COLUMNS).columns())


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost for k from 2 to 10; more clusters add little once it levels off."""
    return segments.elbow_curve(inputs.profiles(spark, data_dir))


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters and return each cluster's size, means and dispersion."""
    profiles = inputs.profiles(spark, data_dir)
    return segments.describe_clusters(profiles, segments.fit_centers(profiles))


def assign_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's nearest stored cluster and its manually assigned label."""
    fixed_label = map_lookup("cluster_id", segments.FIXED_SEGMENT_NAMES).alias(
        "fixed_label"
    )
    assigned = _assign_stored_clusters(spark, data_dir)
    return assigned.select("customer_id", "cluster_id", "squared_distance", fixed_label)


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's size, means and derived segment name."""
    return segments.label_clusters(_assign_stored_clusters(spark, data_dir))


def build_rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute RFM scores and clusters, and save the segments, cluster centers and a summary."""
    folder = OutputFolder(spark, output_dir)
    profiles = inputs.profiles(spark, data_dir)
    cut_points, centers = run_concurrently(
        spark,
        lambda: rfm.exact_cut_points(profiles),
        lambda: segments.fit_centers(profiles),
    )
    assigned = segments.with_nearest_center(profiles, centers)
    (clusters,), _ = run_concurrently(
        spark,
        lambda: folder.report(segments=segments.label_clusters(assigned)),
        lambda: model_store.save_centers(folder, centers),
    )
    segmented = segments.with_segment(
        rfm.with_scores(assigned, cut_points), segments.segment_names(clusters)
    )
    return folder.replace(
        RFM_SEGMENTS, segmented.select(*_SCORED_COLUMNS, "cluster_id", "segment")
    )


def _assign_stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = model_store.stored_centers(spark, data_dir)
    return segments.with_nearest_center(inputs.profiles(spark, data_dir), centers)
