"""Cluster centers that define customer segments."""

from typing import NamedTuple

RFM_COLUMNS = ("recency", "frequency", "monetary")


class ClusterCenter(NamedTuple):
    """A centroid in raw RFM units (days, orders, spend), with scales for normalizing distances."""

    cluster_id: int
    location: tuple[float, ...]
    scales: tuple[float, ...]
