"""Recency, frequency and monetary (RFM) scores from 1 to 5.

Each measure is binned into quintiles. Most customers share a few order counts, so frequency is
binned by rank, with ties broken by customer id. Given the cut points, scoring needs no shuffle.
"""

import bisect
import itertools
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import DuplicateBinEdgeError
from patronage.functions.literals import create_local_dataframe
from patronage.models.segments import RFM_COLUMNS
from patronage.operators.quantiles import SKETCH_ACCURACY, Quantile, exact_quantiles
from patronage.operators.ranks import ranked

NUM_BINS = 5
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_score")


class CutPoints(NamedTuple):
    """Upper bounds of all bins but the last. Frequency bounds are (order count, customer id)."""

    recency: list[float]
    frequency: list[tuple[float, int]]
    monetary: list[float]

    def bins(self) -> dict[str, Column]:
        """Return a bin number expression per measure, starting at 1 for the lowest values."""
        order_count = F.col("frequency")
        customer_id = F.col("customer_id")
        exceeds_cuts = (
            (order_count > n) | ((order_count == n) & (customer_id > key))
            for n, key in self.frequency
        )
        return {
            "recency": _bin_number(F.col("recency") > cut for cut in self.recency),
            "frequency_rank": _bin_number(exceeds_cuts),
            "monetary": _bin_number(F.col("monetary") > cut for cut in self.monetary),
        }


def with_scores(customers: DataFrame, cut_points: CutPoints) -> DataFrame:
    """Add the R, F and M scores (higher is better) and their concatenation, ``rfm_score``."""
    recency_bin, frequency_bin, monetary_bin = cut_points.bins().values()
    num_bins = len(cut_points.recency) + 1
    scores = {
        "r_score": num_bins + 1 - recency_bin,
        "f_score": frequency_bin,
        "m_score": monetary_bin,
    }
    return customers.withColumns(scores).withColumn(
        "rfm_score", F.concat_ws("", *scores)
    )


def with_frequency_rank(customers: DataFrame) -> DataFrame:
    """Add a unique rank by ascending frequency, breaking ties by customer id."""
    ranked_df = ranked(customers, "frequency", "customer_id").table
    return ranked_df.withColumnRenamed("rank", "frequency_rank")


def exact_cut_points(
    customers: DataFrame, num_bins: int = NUM_BINS, allow_repeats: bool = False
) -> CutPoints:
    """Compute cut points from exact quantiles.

    Duplicate edges leave a score unused, so they are rejected unless ``allow_repeats`` is set.
    """
    return cut_points_from_quantiles(
        exact_quantiles(customers, RFM_COLUMNS, num_bins), allow_repeats
    )


def cut_points_from_quantiles(
    quantiles: Mapping[str, list[Quantile]], allow_repeats: bool = False
) -> CutPoints:
    """Build the same cut points as ``exact_cut_points`` from precomputed quantiles."""
    edges = _edges(quantiles)
    measures_with_duplicates = [
        name for name in edges if len({e.value for e in edges[name]}) < len(edges[name])
    ]
    if measures_with_duplicates and not allow_repeats:
        raise DuplicateBinEdgeError(
            f"two score edges are equal for {', '.join(measures_with_duplicates)}"
        )
    return _cut_points_from_edges(edges)


def approximate_cut_points(customers: DataFrame, num_bins: int = NUM_BINS) -> CutPoints:
    """Estimate cut points from sketches in two scans with no sort. Duplicate edges are allowed."""
    frequency_cuts = _frequency_sketches(customers, num_bins)
    if not frequency_cuts:
        return CutPoints([], [], [])
    percentiles = [i / num_bins for i in range(1, num_bins)]
    cut_points_df = customers.agg(
        F.approx_percentile("recency", percentiles, SKETCH_ACCURACY),
        F.array(*frequency_cuts),
        F.approx_percentile("monetary", percentiles, SKETCH_ACCURACY),
    )
    return CutPoints(*cut_points_df.first())


def quintile_edges(customers: DataFrame) -> DataFrame:
    """Return each bin's lower and upper edges, customer count and duplicate-edge flag."""
    edges = _edges(exact_quantiles(customers, RFM_COLUMNS, NUM_BINS))
    rows = [
        (
            measure,
            bin_number,
            float(lower.value),
            float(upper.value),
            lower.value == upper.value,
        )
        for measure in edges
        for bin_number, (lower, upper) in enumerate(
            itertools.pairwise(edges[measure]), start=1
        )
    ]
    schema = "measure string, bin int, lower_edge double, upper_edge double, repeated_edge boolean"
    edges_df = create_local_dataframe(customers.sparkSession, rows, schema)

    bins = _cut_points_from_edges(edges).bins()
    binned_df = customers.withColumns(bins).unpivot([], list(bins), "measure", "bin")
    counts_df = edges_df.join(
        binned_df.groupBy("measure", "bin").count(), ["measure", "bin"], "left"
    )
    customer_count = F.zeroifnull("count").alias("customers")
    return counts_df.select(
        "measure", "bin", "lower_edge", "upper_edge", customer_count, "repeated_edge"
    )


def _edges(quantiles: Mapping[str, list[Quantile]]) -> dict[str, list[Quantile]]:
    recency, frequency, monetary = (quantiles[name] for name in RFM_COLUMNS)
    rank_edges = [edge._replace(value=edge.position + 1) for edge in frequency]
    return {"recency": recency, "frequency_rank": rank_edges, "monetary": monetary}


def _cut_points_from_edges(edges: dict[str, list[Quantile]]) -> CutPoints:
    """Use the last row at or before each inner edge as its cut point; no value lies between them."""
    recency, frequency, monetary = (
        measure_edges[1:-1] for measure_edges in edges.values()
    )
    return CutPoints(
        [edge.last_value for edge in recency],
        [(edge.last_value, edge.last_key) for edge in frequency],
        [edge.last_value for edge in monetary],
    )


def _frequency_sketches(customers: DataFrame, num_bins: int) -> list[Column]:
    """Build an aggregate of (order count, tie-breaking customer id) for each frequency cut point.

    The frequency histogram is exact: n orders yield at most sqrt(2n) + 1 distinct order counts.
    Sketches store doubles, so ids are centred on their approximate median to avoid losing precision
    on large ids.
    """
    aggregates = F.count("*").alias("size"), F.approx_percentile(
        "customer_id", 0.5, 100
    )
    histogram = sorted(customers.groupBy("frequency").agg(*aggregates).collect())
    cumulative_counts = list(itertools.accumulate(row.size for row in histogram))

    def build_cut_point_agg(position: int) -> Column:
        index = bisect.bisect_right(cumulative_counts, position)
        order_count, group_size, median_id = histogram[index]
        offset = F.try_subtract("customer_id", F.lit(median_id))
        offset_in_group = F.when(F.col("frequency") == order_count, offset)
        percentile = 1 - (cumulative_counts[index] - position - 0.5) / group_size
        cut_id = median_id + F.approx_percentile(
            offset_in_group, percentile, SKETCH_ACCURACY
        )
        return F.struct(F.lit(order_count), cut_id)

    return (
        [
            build_cut_point_agg(i * (cumulative_counts[-1] - 1) // num_bins)
            for i in range(1, num_bins)
        ]
        if histogram
        else []
    )


def _bin_number(exceeds_cuts: Iterable[Column]) -> Column:
    return sum((exceeds_cut.cast("int") for exceeds_cut in exceeds_cuts), F.lit(1))
