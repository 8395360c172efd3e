"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

For each possible element, a hash function generates points (darts) at unit density in a plane of
height against rank. A dart hits a weighted set if its height is below its element's weight. Each
dart is also hashed to one signature bucket, and the signature keeps the minimum-rank hit per bucket.
Two sets match in a bucket with probability equal to their weighted Jaccard similarity.

A signature of length ``k`` needs only about ``k ln k`` of the lowest-ranked darts. Sketching time is
therefore proportional to the number of darts plus the number of elements, not their product.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronage.llm.texts import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_ids,
    iter_batch_ranges,
    scramble,
    split_words,
    expand_segments,
)

_MAX_DARTS_PER_BATCH = 1 << 16

# CDF of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


class WeightedSets(NamedTuple):
    """A batch of weighted sets stored as flat arrays with offsets.

    Set ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``elements`` and ``weights``. Each set is
    non-empty, with elements in ascending order and positive weights.
    """

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def pick(self, indices: np.ndarray) -> "WeightedSets":
        """Return the sets at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        set_idx, position = expand_segments(sizes)
        entry_idx = self.bounds[indices][set_idx] + position
        return WeightedSets(
            self.elements[entry_idx], self.weights[entry_idx], sizes_to_offsets(sizes)
        )

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the weighted Jaccard similarity of two sets: sum of minima over sum of maxima."""
        left, right = (slice(*self.bounds[i : i + 2]) for i in (left_idx, right_idx))
        positions = np.searchsorted(self.elements[right], self.elements[left])
        is_shared = (
            self.elements[right].take(positions, mode="clip") == self.elements[left]
        )
        intersection = np.minimum(
            self.weights[left][is_shared], self.weights[right][positions[is_shared]]
        ).sum()
        return intersection / (
            self.weights[left].sum() + self.weights[right].sum() - intersection
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``shingle_size`` lowercased words, weighted by count.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    shingles = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in zip(starts, shingle_counts)]
    )
    offsets = sizes_to_offsets(shingle_counts)
    is_run_start = np.r_[True, shingles[1:] != shingles[:-1], True]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts).astype(float)
    return WeightedSets(
        shingles[run_starts[:-1]], weights, np.searchsorted(run_starts, offsets)
    )


def compute_signatures(sets: WeightedSets, signature_length: int) -> np.ndarray:
    """Return the minimum dart rank per set and bucket. The rank also identifies the dart."""
    ranks = np.full((len(sets.bounds) - 1, signature_length), np.inf)
    pending_idx = np.arange(len(ranks))
    expected_darts = signature_length * (math.log(signature_length) + 2)
    while pending_idx.size:
        cumulative_cost = sizes_to_offsets(
            np.diff(sets.bounds)[pending_idx] + int(expected_darts)
        )
        for start, end in iter_batch_ranges(cumulative_cost, _MAX_DARTS_PER_BATCH):
            set_idx = pending_idx[start:end]
            ranks[set_idx] = _min_dart_ranks(
                sets.pick(set_idx), expected_darts, signature_length
            )
        pending_idx = pending_idx[np.isinf(ranks[pending_idx]).any(axis=1)]
        expected_darts *= 2
    return ranks


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Keys from different bands collide only by chance."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = scramble(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def _min_dart_ranks(
    sets: WeightedSets, expected_darts: float, signature_length: int
) -> np.ndarray:
    """Return the minimum rank per set and bucket, up to a rank limit giving ``expected_darts`` hits.

    Each plane is divided into strips of height 1, 2, 4 and so on, and each strip into unit-area
    cells. A cell contains a Poisson-distributed number of darts, positioned by its seed alone.
    """
    entry_idx, strip_level = expand_segments(
        np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
    )
    set_idx = segment_ids(sets.bounds)[entry_idx]
    strip_height = 2.0**strip_level
    scaled_rank_limit = (expected_darts / sets.totals())[set_idx] * strip_height
    strip_coverage = (sets.weights[entry_idx] + 1) / strip_height - 1
    strip_seeds = scramble(
        scramble(sets.elements[entry_idx]) + strip_level.view(np.uint64)
    )

    strip_idx, cell_position = expand_segments(
        np.ceil(scaled_rank_limit).astype(np.int64)
    )
    cell_seeds = scramble(strip_seeds[strip_idx] + cell_position.view(np.uint64))
    cell_idx, dart_number = expand_segments(
        np.searchsorted(_POISSON_CDF, _bits_to_uniform(cell_seeds), "right")
    )
    dart_seeds = scramble(cell_seeds[cell_idx] + dart_number.view(np.uint64))
    strip_idx = strip_idx[cell_idx]
    dart_hashes = scramble(dart_seeds)
    scaled_ranks = cell_position[cell_idx] + _bits_to_uniform(dart_seeds)
    below_rank_limit = scaled_ranks < scaled_rank_limit[strip_idx]
    below_weight = _bits_to_uniform(dart_hashes) < strip_coverage[strip_idx]
    hit_idx = np.flatnonzero(below_rank_limit & below_weight)

    strip_idx = strip_idx[hit_idx]
    bucket = (dart_hashes[hit_idx].view(np.int64) & 0xFFFFFF) * signature_length >> 24
    min_ranks = np.full((len(sets.bounds) - 1) * signature_length, np.inf)
    ranks = scaled_ranks[hit_idx] / strip_height[strip_idx]
    np.minimum.at(min_ranks, set_idx[strip_idx] * signature_length + bucket, ranks)
    return min_ranks.reshape(-1, signature_length)


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (bits >> np.uint64(11)).view(np.int64) * 2.0**-53
