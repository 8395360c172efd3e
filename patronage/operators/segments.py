"""Cluster customers by recency, frequency and spend (RFM) and label the clusters as segments."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.literals import map_lookup, create_local_dataframe
from patronage.models import DEFAULT_SEED
from patronage.models.segments import RFM_COLUMNS, ClusterCenter
from patronage.operators.kmeans import fit_kmeans
from patronage.operators.ranks import with_position
from patronage.operators.scaling import fit_scaling

# Segment names from the best cluster to the worst, and the fallback for any additional clusters.
SEGMENT_NAMES = ("Champions", "Loyal Customers", "At Risk", "Hibernating")
UNCLASSIFIED = "Unclassified"
# Manually assigned names for the stored clusters, keyed by cluster id.
FIXED_SEGMENT_NAMES = {
    0: "At Risk",
    1: "Hibernating",
    2: "Champions",
    3: "Loyal Customers",
}

ELBOW_COUNTS = range(2, 11)


def fit_centers(
    customers: DataFrame,
    num_clusters: int = len(SEGMENT_NAMES),
    seed: int = DEFAULT_SEED,
) -> list[ClusterCenter]:
    """Fit k-means on the standardised RFM measures and return the centres in original units.

    Fewer than ``num_clusters`` centres are returned only if there are too few distinct points.
    """
    scaling = fit_scaling(customers, RFM_COLUMNS)
    fits = fit_kmeans(
        customers.select("customer_id", *scaling.columns()), [num_clusters], seed=seed
    )
    centers = (
        fits[num_clusters].centers * scaling.scales + scaling.means if fits else []
    )
    return [
        ClusterCenter(i, tuple(center.tolist()), scaling.scales)
        for i, center in enumerate(centers)
    ]


def elbow_curve(
    customers: DataFrame,
    cluster_counts: Iterable[int] = ELBOW_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the k-means inertia for each k, skipping any k that yields fewer than k clusters."""
    scaled_df = customers.select(
        "customer_id", *fit_scaling(customers, RFM_COLUMNS).columns()
    )
    rows = [
        (k, int(fit.sizes.sum()), fit.inertia)
        for k, fit in fit_kmeans(scaled_df, cluster_counts, seed=seed).items()
        if k == len(fit.centers)
    ]
    return create_local_dataframe(
        customers.sparkSession, rows, "k int, customers bigint, inertia double"
    )


def with_nearest_center(
    customers: DataFrame, centers: Sequence[ClusterCenter]
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``squared_distance``. Ties go to the lower id."""

    def build_distance_struct(center: ClusterCenter) -> Column:
        dimensions = zip(RFM_COLUMNS, center.location, center.scales)
        squared_diffs = (
            f"pow(({name} - {coord}D) / {scale}D, 2)"
            for name, coord, scale in dimensions
        )
        return F.expr(f"struct({' + '.join(squared_diffs)}, {center.cluster_id}L)")

    distances = F.array(*map(build_distance_struct, centers))
    nearest = F.array_min(
        distances.cast("array<struct<squared_distance double, cluster_id bigint>>")
    )
    return customers.withColumn("_best", nearest).select(*customers.columns, "_best.*")


def cluster_summary(clustered_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each cluster's size, RFM means and any ``extra_aggs``."""
    # Use exact decimal sums so that clusters with equal means tie regardless of row order.
    sums = {
        name: F.sum(F.col(name).cast("decimal(38,5)")).cast("double")
        for name in RFM_COLUMNS
    }
    means = (
        (total / F.count("*")).alias(f"mean_{name}") for name, total in sums.items()
    )
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("customers"), *means, *extra_aggs
    )


def describe_clusters(
    customers: DataFrame, centers: Sequence[ClusterCenter]
) -> DataFrame:
    """Summarise the fitted clusters, including their ``inertia`` in standardised units."""
    scales = centers[0].scales if centers else (1.0,) * len(RFM_COLUMNS)
    variance = sum(
        F.var_pop(F.col(name) / scale) for name, scale in zip(RFM_COLUMNS, scales)
    )
    inertia = (F.count("*") * variance).alias("inertia")
    return cluster_summary(with_nearest_center(customers, centers), inertia)


def label_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the cluster summary with a segment name for each cluster.

    Clusters are ranked by each RFM mean and named in descending order of frequency rank plus
    monetary rank minus recency rank. The unpartitioned windows hold only one row per cluster.
    """

    def rank_by_mean(measure: str) -> Column:
        window = Window.orderBy(f"mean_{measure}")
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    score = (
        rank_by_mean("frequency") + rank_by_mean("monetary") - rank_by_mean("recency")
    )
    scored_df = cluster_summary(clustered_df).withColumn("rank_score", score)
    segment = F.coalesce(
        map_lookup("position", dict(enumerate(SEGMENT_NAMES, 1))), F.lit(UNCLASSIFIED)
    )
    ranked_df = with_position(scored_df, F.desc("rank_score"), "cluster_id")
    return ranked_df.withColumn("segment", segment).drop("position")


def segment_names(labelled_clusters: DataFrame) -> dict[int, str]:
    """Return a mapping from cluster id to segment name."""
    return dict(labelled_clusters.select("cluster_id", "segment").collect())


def with_segment(
    clustered_df: DataFrame, names_by_cluster: Mapping[int, str]
) -> DataFrame:
    """Add the ``segment`` name for each row's ``cluster_id``."""
    return clustered_df.withColumn(
        "segment", map_lookup("cluster_id", names_by_cluster)
    )


def assign_segments(
    customers: DataFrame, centers: Sequence[ClusterCenter]
) -> DataFrame:
    """Add each customer's nearest cluster and a segment name based on the cluster's RFM means."""
    clustered_df = with_nearest_center(customers, centers)
    return with_segment(clustered_df, segment_names(label_clusters(clustered_df)))
