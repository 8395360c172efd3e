"""Balance the churn classes by oversampling with SMOTE (Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.functions.randomness import random_int, uniform
from patronage.models import DEFAULT_SEED
from patronage.models.churn import FEATURES, LABEL
from patronage.operators.neighbors import NEIGHBORS, nearest_neighbors
from patronage.operators.ranks import ranked
from patronage.operators.sampling import class_sizes

# Broadcast the neighbour table when the minority class has at most this many customers.
MAX_BROADCAST_CUSTOMERS = 100_000


def minority_class(customers: DataFrame) -> DataFrame:
    """Return the customers in the minority class, choosing the churned class on a tie."""
    active_count, churned_count = class_sizes(customers)
    return customers.filter(F.col(LABEL) == int(churned_count <= active_count))


def generate_smote_rows(
    train_df: DataFrame, num_neighbors: int = NEIGHBORS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate enough synthetic minority-class rows to balance the classes.

    Each row is interpolated between a minority-class customer and one of its nearest neighbours in
    the same class, with ``gap`` as the interpolation factor.
    """
    active_count, churned_count = class_sizes(train_df)
    minority_label = int(churned_count <= active_count)
    if min(active_count, churned_count) <= num_neighbors:
        raise InsufficientDataError(
            f"oversampling needs {num_neighbors + 1} training customers in each class,"
            f" but there are {active_count} active and {churned_count} churned"
        )
    minority_df = train_df.filter(F.col(LABEL) == minority_label).select(
        "customer_id", *FEATURES
    )
    ranked_df, minority_count = ranked(minority_df, "customer_id")
    neighbors_df = nearest_neighbors(ranked_df, FEATURES, num_neighbors)
    if minority_count <= MAX_BROADCAST_CUSTOMERS:
        neighbors_df = F.broadcast(neighbors_df)

    samples_df = train_df.sparkSession.range(abs(active_count - churned_count)).select(
        random_int(minority_count, "id", seed, "customer").alias("rank"),
        random_int(num_neighbors, "id", seed, "neighbor").cast("int").alias("position"),
        uniform("id", seed, "gap").alias("gap"),
    )
    neighbor = F.element_at("neighbors", F.col("position"))
    gap = F.col("gap")
    interpolated_features = (
        (F.col(name) + gap * (neighbor[name] - F.col(name))).alias(name)
        for name in FEATURES
    )
    return samples_df.join(neighbors_df, "rank").select(
        "customer_id",
        neighbor["neighbor_id"].alias("neighbor_id"),
        "gap",
        *interpolated_features,
        F.lit(minority_label).alias(LABEL),
    )


def balance_classes(train_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Union the training rows with SMOTE rows, keeping only the feature and label columns."""
    columns = [*FEATURES, LABEL]
    return train_df.select(columns).union(
        generate_smote_rows(train_df, seed=seed).select(columns)
    )
