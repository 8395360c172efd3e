"""Batched k-means that shares data passes across restarts and cluster counts.

MLlib fits one run at a time, so ten restarts for nine cluster counts would scan the customers
thousands of times. Here all runs draw their initial centers from one set of k-means|| candidates
(Bahmani et al., 2012). Each subsequent pass performs one Lloyd iteration for every run that has
not converged, and the best run is selected once all have converged.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.randomness import uniform
from patronage.functions.vectorized import apply_kernel, as_matrix
from patronage.models import DEFAULT_SEED
from patronage.operators.sums import tree_sum_partitions

NUM_STARTS = 10

_SEEDING_PASSES = 3
_CANDIDATES_PER_PASS = 200
_TRIES_PER_CENTER = 3
_MAX_ITERATIONS = 300
# A run has converged when updating its centers would reduce inertia by at most this fraction.
_TOLERANCE = 1e-4
_CHUNK_ROWS = 1024

logger = logging.getLogger(__name__)


class Clustering(NamedTuple):
    """Cluster centers, the size and mean of each cluster, and the total inertia."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_tally(cls, centers: np.ndarray, stats: np.ndarray) -> "Clustering":
        """Build from per-cluster statistics. An empty cluster uses its center as its mean."""
        sizes = stats[:, :1]
        squared_errors = stats[:, 1]
        sums = stats[:, 2:]
        means = np.divide(sums, sizes, out=centers.copy(), where=sizes > 0)
        return cls(centers, sizes[:, 0], means, float(squared_errors.sum()))

    def is_settled(self) -> bool:
        """Return whether the run has converged, based on the gain from another center update."""
        gain = self.sizes @ ((self.means - self.centers) ** 2).sum(axis=1)
        return gain <= _TOLERANCE * self.inertia

    def merit(self) -> tuple[bool, float]:
        """Return a sort key that prefers no empty clusters, then lower inertia.

        Inertia is compared as float32 to ignore rounding errors.
        """
        return bool(self.sizes.all()), -float(np.float32(self.inertia))


def fit_kmeans(
    points: DataFrame,
    cluster_counts: Iterable[int],
    key: str = "customer_id",
    starts: int = NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit k-means for each cluster count and return the best of ``starts`` runs for each.

    All columns except ``key`` are features. Counts are capped at the number of distinct points.
    """
    k_values = sorted(cluster_counts)
    features_df = points.drop(key)
    candidates = _sample_candidates(points, key, k_values[-1], seed)
    if len(candidates) == 0:
        return {}
    (clusters,) = _evaluate_centers(features_df, [candidates])
    centroids = clusters.means[clusters.sizes > 0]
    weights = clusters.sizes[clusters.sizes > 0]

    effective_k = {k: min(k, len(centroids)) for k in k_values}
    initial_centers = [
        _seed_centers(centroids, weights, k, np.random.default_rng([seed, k, run]))
        for k in sorted(set(effective_k.values()))
        for run in range(starts)
    ]
    worst_first = sorted(run_lloyd(features_df, initial_centers), key=Clustering.merit)
    best_by_k = {len(result.centers): result for result in worst_first}
    return {k: best_by_k[effective_k[k]] for k in k_values}


def run_lloyd(
    df: DataFrame, starts: Sequence[np.ndarray], max_passes: int = _MAX_ITERATIONS
) -> list[Clustering]:
    """Run Lloyd's algorithm on all rows from each set of initial centers."""
    results: dict[int, Clustering] = {}
    active_runs = dict(enumerate(starts))
    for _ in range(max_passes):
        results |= zip(active_runs, _evaluate_centers(df, list(active_runs.values())))
        active_runs = {
            run: result.means
            for run, result in results.items()
            if not result.is_settled()
        }
        if not active_runs:
            break
    else:
        logger.warning(
            "%d k-means starts still moved after %d passes",
            len(active_runs),
            max_passes,
        )
    return list(results.values())


def _sample_candidates(
    points: DataFrame, key: str, min_candidates: int, seed: int
) -> np.ndarray:
    """Sample candidate centers, weighted by squared distance to the nearest existing candidate.

    Each row draws an exponential variate with its weight as the rate; the smallest are selected.
    """
    columns = points.drop(key).columns
    candidates = np.empty((0, len(columns)))
    rate = F.lit(1.0)
    for iteration in range(1, max(_SEEDING_PASSES, min_candidates) + 1):
        sampling_key = -F.log1p(-uniform(key, seed, f"candidate {iteration}")) / F.col(
            "rate"
        )
        eligible = points.withColumn("rate", rate).filter(F.col("rate") > 0)
        sample = eligible.orderBy(sampling_key).limit(_CANDIDATES_PER_PASS)
        new_candidates = as_matrix(
            sample.select(*columns).distinct().toArrow(), columns
        )
        candidates = np.unique(np.vstack([candidates, new_candidates]), axis=0)
        if len(new_candidates) == 0 or (
            iteration >= _SEEDING_PASSES and len(candidates) >= min_candidates
        ):
            break
        rate = apply_kernel(partial(_squared_distances, candidates), columns)
    return candidates


def _seed_centers(
    candidates: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose one run's initial centers from the weighted candidates using k-means++."""
    centers = []
    sampling_weights = weights
    sq_distances = np.inf
    for _ in range(count):
        trials = rng.choice(
            candidates, _TRIES_PER_CENTER, p=sampling_weights / sampling_weights.sum()
        )
        trial_sq_distances = np.minimum(
            sq_distances, ((candidates - trials[:, None]) ** 2).sum(axis=2)
        )
        best = np.argmin(trial_sq_distances @ weights)
        centers.append(trials[best])
        sq_distances = trial_sq_distances[best]
        sampling_weights = trial_sq_distances[best] * weights
    return np.unique(centers, axis=0)


def _evaluate_centers(
    df: DataFrame, center_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Evaluate all sets of centers in one pass. Tasks return only per-cluster aggregates."""
    columns = df.columns
    end_offsets = np.cumsum([len(centers) for centers in center_sets])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        stats = np.zeros((end_offsets[-1], 2 + len(columns)))
        for batch in batches:
            points = as_matrix(batch, columns)
            stats += np.vstack(
                [_compute_cluster_stats(points, centers) for centers in center_sets]
            )
        return stats

    totals = tree_sum_partitions(df, aggregate_partition).reshape(end_offsets[-1], -1)
    return list(
        map(Clustering.from_tally, center_sets, np.split(totals, end_offsets[:-1]))
    )


def _compute_cluster_stats(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's point count, sum of squared distances and coordinate sums."""
    labels, sq_distances = _find_nearest_centers(points, centers)
    stat_weights = (None, sq_distances, *points.T)
    return np.column_stack(
        [np.bincount(labels, weights, len(centers)) for weights in stat_weights]
    )


def _squared_distances(centers: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    return _find_nearest_centers(np.column_stack(columns), centers)[1]


def _find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it."""
    labels = np.empty(len(points), int)
    half_sq_norms = (centers**2).sum(axis=1) / 2
    for offset in range(0, len(points), _CHUNK_ROWS):
        chunk = slice(offset, offset + _CHUNK_ROWS)
        labels[chunk] = (half_sq_norms - points[chunk] @ centers.T).argmin(axis=1)
    residuals = points - centers[labels]
    return labels, np.einsum("ij,ij->i", residuals, residuals)
