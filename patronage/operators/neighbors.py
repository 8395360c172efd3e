"""Distributed k-nearest-neighbor search over customers, without an all-pairs comparison.

Customers with identical features share a single query point. A k-d tree partitions the feature
space into cells (the ``box`` column) with similar numbers of distinct points. Each query searches
its own cell first, and is sent to another cell only if that cell could contain a better neighbor.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from patronage.errors import ConfigurationError
from patronage.functions.boxes import (
    KDTree,
    Outline,
    build_kd_tree,
    find_nearest_neighbours,
    rounded,
    find_candidate_leaves,
)
from patronage.functions.randomness import uniform
from patronage.functions.vectorized import apply_kernel, as_matrix, double_fields
from patronage.models import DEFAULT_SEED
from patronage.models.churn import FEATURES
from patronage.operators.joins import salted_lookup
from patronage.runtime import materialize, share, shuffle_tasks

NEIGHBORS = 5

# Maximum fraction of true nearest neighbors that an approximate search may miss.
MAX_MISS_RATE = 0.08

# Every task holds the splits and bounding boxes of all cells, at 200 bytes per cell.
MAX_CELLS = 1 << 21

# The target cell size is about a sixth of the distinct points, clamped to these bounds.
_SMALL_CELL_COUNT = 6
_MIN_CELL_POINTS = 2_000
_MAX_CELL_POINTS = 32_000
# Points sampled per cell to choose splits, and the maximum tree levels built by one task.
_SAMPLES_PER_CELL = 48
_LEVELS_PER_TASK = 12
_MAX_VISITORS = 200_000


def nearest_neighbors(
    customers: DataFrame,
    features: Sequence[str] = FEATURES,
    count: int = NEIGHBORS,
    exact: bool = True,
    box_places: int | None = None,
) -> DataFrame:
    """Add ``neighbors``: an array of ``neighbor_id``, ``distance`` and features, nearest first.

    Uses Euclidean distance, breaking ties by smallest id. If ``exact`` is false, cross-cell
    searches are skipped as long as the worst-case miss rate stays within ``MAX_MISS_RATE``.
    """
    typed_df = customers.withColumns(
        {name: F.col(name).cast("double") for name in features}
    )
    # Fetch one extra neighbor, since the results can include the customer itself.
    search_count = count + 1
    points = materialize(_limit_customers_per_point(typed_df, features, search_count))
    tree = partition_space(points.filter(F.col("copy") == 1), features, box_places)
    search = _CellSearch(features, search_count, 0 if exact else MAX_MISS_RATE)
    point_neighbors = _search_cells(
        assign_cells(points, features, tree), 2 ** len(tree.levels), search
    )

    joined = salted_lookup(typed_df, point_neighbors, features, "customer_id")
    without_self = F.filter(
        "neighbors", lambda neighbor: neighbor.neighbor_id != F.col("customer_id")
    )
    return joined.select(
        *customers.columns, F.slice(without_self, 1, count).alias("neighbors")
    )


def neighbor_pairs(customers: DataFrame) -> DataFrame:
    """Explode ``neighbors`` into one row per customer and neighbor, with a 1-based ``position``."""
    pairs = customers.select("customer_id", F.posexplode_outer("neighbors")).dropna()
    return pairs.selectExpr(
        "customer_id", "pos + 1 AS position", "col.neighbor_id", "col.distance"
    )


def partition_space(
    points: DataFrame, features: Sequence[str], box_places: int | None = None
) -> KDTree:
    """Build a k-d tree with up to about ``box_places`` points per cell.

    Larger cells are repeatedly subdivided in Spark tasks. Sampling affects only how the work is
    partitioned, not the results of an exact search.
    """
    num_points = points.count()
    cell_size = box_places or min(
        max(num_points // _SMALL_CELL_COUNT, _MIN_CELL_POINTS), _MAX_CELL_POINTS
    )
    depth = (max(num_points - 1, 0) // cell_size).bit_length()
    tree = KDTree([])
    if 2**depth > MAX_CELLS:
        raise ConfigurationError(
            f"{num_points} places need boxes of more than {cell_size}"
        )
    while extra_levels := min(depth - len(tree.levels), _LEVELS_PER_TASK):
        fraction = (
            _SAMPLES_PER_CELL * 2 ** (len(tree.levels) + extra_levels) / num_points
        )
        sample = points.filter(uniform("customer_id", DEFAULT_SEED, "boxes") < fraction)
        tree = _subdivide_cells(
            assign_cells(sample, features, tree), features, tree, extra_levels
        )
    return tree


def assign_cells(points: DataFrame, features: Sequence[str], tree: KDTree) -> DataFrame:
    """Add a ``box`` column with the id of the cell containing each row."""
    if not tree.levels:
        return points.withColumn("box", F.lit(0).cast("bigint"))
    shared_tree = share(points.sparkSession, tree)

    def find_cell_ids(*columns: np.ndarray) -> np.ndarray:
        return shared_tree.value.home(np.column_stack(columns)).astype(float)

    return points.withColumn(
        "box", apply_kernel(find_cell_ids, features).cast("bigint")
    )


def _limit_customers_per_point(
    df: DataFrame, features: Sequence[str], count: int
) -> DataFrame:
    """Keep the ``count`` lowest customer ids per point, since only those can be neighbors.

    Spark applies the limit before the shuffle, so heavily duplicated points do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*features).orderBy("customer_id")
    )
    ranked = df.select("customer_id", *features, row_number.alias("copy"))
    return ranked.filter(F.col("copy") <= count)


def _subdivide_cells(
    sample: DataFrame, features: Sequence[str], tree: KDTree, depth: int
) -> KDTree:
    def split_cell(cell_rows: pa.Table) -> pa.Table:
        points = np.unique(as_matrix(cell_rows, features), axis=0)
        padded_points = np.repeat(points, math.ceil(2**depth / len(points)), axis=0)
        axes, splits = map(
            np.concatenate, zip(*build_kd_tree(padded_points, depth)[0].levels)
        )
        return pa.table({"box": cell_rows["box"][:1], "axes": [axes], "cuts": [splits]})

    schema = "box bigint, axes array<bigint>, cuts array<double>"
    axes = np.zeros((2 ** len(tree.levels), 2**depth - 1), int)
    splits = np.full(axes.shape, np.inf)
    for cell_id, cell_axes, cell_splits in (
        sample.groupBy("box").applyInArrow(split_cell, schema).collect()
    ):
        axes[cell_id], splits[cell_id] = cell_axes, cell_splits
    level_slices = (slice(2**level - 1, 2 ** (level + 1) - 1) for level in range(depth))
    return KDTree(
        [
            *tree.levels,
            *(
                (axes[:, nodes].ravel(), splits[:, nodes].ravel())
                for nodes in level_slices
            ),
        ]
    )


@dataclass(frozen=True)
class _CellSearch:
    """Per-cell search that returns each query's ``count`` nearest points as ``neighbors``.

    ``at_home`` handles the cell's own points, and ``abroad`` handles queries from other cells.
    """

    features: Sequence[str]
    count: int
    missed_share: float

    @property
    def schema(self) -> str:
        feature_fields = double_fields(self.features)
        neighbor_type = f"struct<rounded double, neighbor_id bigint, distance double, {feature_fields}>"
        return f"{feature_fields}, neighbors array<{neighbor_type}>"

    def at_home(self, cell_rows: pa.Table, bounds: list[Outline]) -> pa.Table:
        queries = cell_rows.filter(np.asarray(cell_rows["copy"]) == 1)
        results, distances = self._neighbors(
            queries, np.full(len(queries), np.inf), cell_rows
        )
        query_indices, cell_ids = self._visits(queries, distances, bounds)
        probe_cells = pa.ListArray.from_arrays(
            np.searchsorted(query_indices, range(len(queries) + 1)), cell_ids
        )
        return results.append_column("limit", [distances.max(axis=1)]).append_column(
            "visits", probe_cells
        )

    def abroad(self, queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        return self._neighbors(queries, np.asarray(queries["limit"]), cell_rows)[0]

    def _visits(
        self, queries: pa.Table, distances: np.ndarray, bounds: list[Outline]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and target cell ids for this cell's cross-cell searches.

        A neighbor is a potential miss if another cell is closer to the query. In approximate mode,
        single-customer points skip cross-cell search, fewest potential misses first, until the
        cell's miss budget is exhausted.
        """
        if not bounds:
            return np.empty(0, int), np.empty(0, int)
        points = as_matrix(queries, self.features)
        query_indices, cell_ids, cell_distances = find_candidate_leaves(
            bounds, points, distances.max(axis=1)
        )
        should_probe = cell_ids != queries["box"][0].as_py()
        if self.missed_share:
            min_cell_distance = np.full(len(queries), np.inf)
            np.minimum.at(
                min_cell_distance,
                query_indices[should_probe],
                cell_distances[should_probe],
            )
            potential_misses = (rounded(distances) > min_cell_distance[:, None]).sum(
                axis=1
            )
            can_skip = (rounded(distances[:, 1]) > 0) & np.isfinite(distances[:, -1])
            costs = np.where(
                can_skip | (potential_misses == 0), potential_misses, np.inf
            )
            order = np.lexsort((np.asarray(queries["customer_id"]), costs))
            miss_budget = self.missed_share * (self.count - 1) * len(queries)
            should_probe &= np.isin(
                query_indices, order[np.cumsum(costs[order]) > miss_budget]
            )
        return query_indices[should_probe], cell_ids[should_probe]

    def _neighbors(
        self, queries: pa.Table, max_distances: np.ndarray, cell_rows: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        query_points = as_matrix(queries, self.features)
        points = as_matrix(cell_rows, self.features)
        ids = np.asarray(cell_rows["customer_id"])
        indices, distances = find_nearest_neighbours(
            query_points, max_distances, points, ids, self.count
        )
        is_valid = np.isfinite(distances)
        fields = {
            "rounded": rounded(distances[is_valid]),
            "neighbor_id": ids[indices[is_valid]],
            "distance": distances[is_valid],
            **dict(zip(self.features, points[indices[is_valid]].T.copy())),
        }
        neighbors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        neighbor_lists = pa.ListArray.from_arrays(
            np.append(0, is_valid.sum(axis=1).cumsum()), neighbors
        )
        return (
            queries.select(self.features).append_column("neighbors", neighbor_lists),
            distances,
        )


def _search_cells(
    assigned_points: DataFrame, num_cells: int, search: _CellSearch
) -> DataFrame:
    if num_cells == 1:
        return _search_own_cells(assigned_points, [], search).drop("limit", "visits")
    assigned_points = materialize(assigned_points)
    features = search.features
    bounds = _compute_cell_bounds(assigned_points, num_cells, search).with_parents()
    local_results = materialize(_search_own_cells(assigned_points, bounds, search))
    queries = local_results.select(F.explode("visits").alias("box"), "limit", *features)
    is_complete = F.size("visits") == 0
    complete, pending = (
        local_results.filter(cond).drop("limit", "visits")
        for cond in (is_complete, ~is_complete)
    )
    by_point = pending.union(
        _search_other_cells(queries, assigned_points, search)
    ).groupBy(*features)
    merged = F.sort_array(F.flatten(F.collect_list("neighbors")))
    return complete.union(by_point.agg(F.slice(merged, 1, search.count)))


def _compute_cell_bounds(
    assigned_points: DataFrame, num_cells: int, search: _CellSearch
) -> Outline:
    corners = (F.array(*map(agg_fn, search.features)) for agg_fn in (F.min, F.max))
    smallest_ids = F.slice(F.sort_array(F.collect_list("customer_id")), 1, search.count)
    cell_stats = assigned_points.groupBy("box").agg(*corners, smallest_ids).toArrow()
    cell_ids, lows, highs, ids = (column.to_numpy() for column in cell_stats.columns)
    empty = np.full((num_cells, len(search.features)), np.inf)
    bounds = Outline(empty, -empty, np.full((num_cells, search.count), np.inf))
    bounds.lows[cell_ids], bounds.highs[cell_ids] = np.stack(lows), np.stack(highs)
    row, slot = np.nonzero(
        np.arange(search.count) < np.array(list(map(len, ids)))[:, None]
    )
    bounds.ids[cell_ids[row], slot] = np.argsort(np.argsort(np.concatenate(ids)))
    return bounds


def _search_own_cells(
    assigned_points: DataFrame, bounds: list[Outline], search: _CellSearch
) -> DataFrame:
    shared_bounds = share(assigned_points.sparkSession, bounds)
    schema = f"{search.schema}, limit double, visits array<bigint>"
    by_cell = _repartition_and_group(assigned_points, "box")
    return by_cell.applyInArrow(
        lambda cell_rows: search.at_home(cell_rows, shared_bounds.value), schema
    )


def _search_other_cells(
    queries: DataFrame, assigned_points: DataFrame, search: _CellSearch
) -> DataFrame:
    """Run cross-cell searches, salting heavily queried cells to spread them across tasks."""
    num_salts = F.ceil(F.count("*") / _MAX_VISITORS).alias("shifts")
    salt_counts = F.broadcast(queries.groupBy("box").agg(num_salts))
    query_salt = F.pmod(F.xxhash64(*search.features), "shifts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    salted_queries = queries.join(salt_counts, "box").select(
        *queries.columns, query_salt.alias("shift")
    )
    replicated = assigned_points.join(salt_counts, "box").select(
        *assigned_points.columns, all_salts.alias("shift")
    )
    cogrouped = _repartition_and_group(salted_queries, "box", "shift").cogroup(
        _repartition_and_group(replicated, "box", "shift")
    )
    return cogrouped.applyInArrow(
        lambda query_rows, cell_rows: search.abroad(query_rows, cell_rows),
        search.schema,
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count.

    Cells are small but compute-heavy, so Spark must not coalesce them into a single task.
    """
    return df.repartition(shuffle_tasks(df.sparkSession), *keys).groupBy(*keys)
