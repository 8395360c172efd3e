"""Balanced k-d tree construction and nearest-neighbour search with bounding-box pruning.

Neighbours are ordered by rounded distance, then by id. This sort key, called a *rank*, is encoded
as a single complex number because NumPy sorts those by real part, then by imaginary part.
"""

from typing import NamedTuple

import numpy as np

# Distances are rounded to this many decimals for ranking. Ties are broken by id.
DISTANCE_DECIMALS = 6

_LEAF_SIZE = 12
_QUERY_BATCH_SIZE = 1024


class KDTree(NamedTuple):
    """A complete k-d tree, stored as the split axis and threshold of each node at each level.

    Splits use rotated axes so that points sharing a feature value (common for integers and zeros)
    get distinct coordinates, which lets every split divide its node evenly.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rotated = _rotate_points(points)
        node = np.zeros(len(points), int)
        for axes, thresholds in self.levels:
            node = 2 * node + (
                rotated[np.arange(len(points)), axes[node]] >= thresholds[node]
            )
        return node


class Outline(NamedTuple):
    """The bounding box and sorted smallest point ids of each node in a set of tree nodes.

    Ids are stored as positions in the overall id order, padded with infinity for small nodes.
    """

    lows: np.ndarray
    highs: np.ndarray
    ids: np.ndarray

    def with_parents(self) -> list["Outline"]:
        """Return the bounds for every level of a complete tree with these leaves, root first."""
        if len(self.ids) == 1:
            return [self]
        count = self.ids.shape[1]
        parents = Outline(
            np.minimum(self.lows[::2], self.lows[1::2]),
            np.maximum(self.highs[::2], self.highs[1::2]),
            np.sort(self.ids.reshape(-1, 2 * count))[:, :count],
        )
        return [*parents.with_parents(), self]


def build_kd_tree(points: np.ndarray, depth: int) -> tuple[KDTree, np.ndarray]:
    """Build a k-d tree and return it with each leaf's point indexes, padded with -1.

    The tree has ``2 ** depth`` leaves, which must not exceed the number of points.
    """
    rotated = _rotate_points(points)
    count = len(points)
    levels = []
    order = np.arange(count)
    bounds = np.array([0, count])
    for num_children in 2 ** np.arange(1, depth + 1):
        sorted_points = rotated[order]
        starts = bounds[:-1]
        widths = np.maximum.reduceat(sorted_points, starts) - np.minimum.reduceat(
            sorted_points, starts
        )
        axes = widths.argmax(axis=1)
        node = np.repeat(np.arange(len(starts)), np.diff(bounds))
        order = order[np.lexsort((sorted_points[np.arange(count), axes[node]], node))]
        bounds = np.arange(num_children + 1) * count // num_children
        median_idx = bounds[1::2]
        levels.append(
            (
                axes,
                (
                    rotated[order[median_idx - 1], axes]
                    + rotated[order[median_idx], axes]
                )
                / 2,
            )
        )
    slots = bounds[:-1, None] + np.arange(np.diff(bounds).max())
    return KDTree(levels), np.where(
        slots < bounds[1:, None], order.take(slots, mode="clip"), -1
    )


def find_candidate_leaves(
    levels: list[Outline], queries: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, leaf index and minimum distance of each candidate query/leaf pair.

    A neighbour must lie within the query's radius and cannot rank after any node's upper bound
    (its farthest corner and last stored id). When many points are equidistant, this prunes all but
    the few nodes with the smallest ids.
    """
    max_rank = _ranks(radii, np.inf)
    query_idx = np.arange(len(queries))
    node = np.zeros(len(queries), int)
    for depth, (lows, highs, ids) in enumerate(levels):
        if depth:
            query_idx = np.repeat(query_idx, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
        below = lows[node] - queries[query_idx]
        above = queries[query_idx] - highs[node]
        lower_bound = _ranks(
            _lengths(np.maximum(np.maximum(below, above), 0)), ids[node, 0]
        )
        max_distance = np.where(
            np.isinf(ids[node, -1]), np.inf, _lengths(np.minimum(below, above))
        )
        upper_bound = _ranks(max_distance, ids[node, -1])
        is_tighter = upper_bound < max_rank[query_idx]
        np.minimum.at(max_rank, query_idx[is_tighter], upper_bound[is_tighter])
        is_candidate = (lower_bound <= max_rank[query_idx]) & np.isfinite(lower_bound)
        query_idx = query_idx[is_candidate]
        node = node[is_candidate]
        lower_bound = lower_bound[is_candidate]
    return query_idx, node, lower_bound.real


def find_nearest_neighbours(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of the ``count`` nearest points within each query's radius.

    Missing neighbours have an infinite distance.
    """
    indexes = np.zeros((len(queries), count), int)
    distances = np.full((len(queries), count), np.inf)
    if not len(points):
        return indexes, distances
    depth = (len(points) // max(_LEAF_SIZE, count) // 2).bit_length()
    tree, members = build_kd_tree(points, depth)
    leaf_points = np.where(members[..., None] >= 0, points[members], np.nan)
    id_positions = np.where(members >= 0, np.argsort(np.argsort(ids))[members], np.inf)
    smallest_ids = np.sort(
        np.pad(id_positions, [(0, 0), (0, count)], constant_values=np.inf)
    )[:, :count]
    corners = np.nanmin(leaf_points, axis=1), np.nanmax(leaf_points, axis=1)
    levels = Outline(*corners, smallest_ids).with_parents()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_queries = queries[batch]
        batch_radii = radii[batch]
        if len(points) >= count:
            leaf_distances = _lengths(
                leaf_points[tree.home(batch_queries)] - batch_queries[:, None]
            )
            batch_radii = np.minimum(batch_radii, np.sort(leaf_distances)[:, count - 1])

        query_idx, leaf_idx, _ = find_candidate_leaves(
            levels, batch_queries, batch_radii
        )
        pair_distances = _lengths(
            leaf_points[leaf_idx] - batch_queries[query_idx, None]
        )
        pair, slot = np.nonzero(
            rounded(pair_distances) <= rounded(batch_radii)[query_idx, None]
        )
        query_idx = query_idx[pair]
        point_idx = members[leaf_idx[pair], slot]
        pair_distances = pair_distances[pair, slot]

        order = np.lexsort((ids[point_idx], rounded(pair_distances), query_idx))
        position = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[position < count]
        position = position[position < count]
        indexes[batch][query_idx[top_k], position] = point_idx[top_k]
        distances[batch][query_idx[top_k], position] = pair_distances[top_k]
    return indexes, distances


def rounded(distances: np.ndarray) -> np.ndarray:
    """Round distances to the precision used for ranking neighbours."""
    return distances.round(DISTANCE_DECIMALS)


def _ranks(distances: np.ndarray, ids: np.ndarray | float) -> np.ndarray:
    ranks = rounded(distances).astype(complex)
    ranks.imag = ids
    return ranks


def _lengths(gaps: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, summing in a fixed order to keep them monotonic in the gap sizes."""
    return np.sqrt(sum(gaps[..., axis] ** 2 for axis in range(gaps.shape[-1])))


def _rotate_points(points: np.ndarray) -> np.ndarray:
    """Apply a fixed rotation that is unlikely to align with the data.

    The original coordinates are appended at a much smaller scale, so they are only chosen as split
    axes when the differences between points are lost to rounding in the rotation.
    """
    num_dims = points.shape[1]
    rotation = np.linalg.qr(
        np.cos(np.arange(1, num_dims * num_dims + 1) ** 2).reshape(num_dims, num_dims)
    ).Q
    return np.hstack(
        [np.einsum("pd,de->pe", points.round(9), rotation), points * 2.0**-10]
    )
