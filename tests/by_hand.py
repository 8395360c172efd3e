"""Naive reference implementations used to verify the library's results."""

import csv
import io
import json
import math
import re
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np

from patronage.operators.requests import REQUEST_FIELDS
from patronage.sources.tables import LINE_FIELDS
from tests.support import Record


def parse_export_lines(files: list[Record]) -> list[Record]:
    """Parse export files into raw invoice lines using Python's csv module."""
    lines = []
    for file in files:
        records = list(
            csv.reader(io.StringIO(file["csv_bytes"].decode("latin-1"), newline=""))
        )
        for fields in (
            fields for fields in records[1:] if 0 < len(fields) <= len(LINE_FIELDS)
        ):
            line = {
                name: value or None
                for name, value in zip(LINE_FIELDS, fields + [""] * 8)
            }
            price = re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)(e\d)?", (line["price"] or "").strip()
            )
            customer = re.fullmatch(r"(\d{1,18})(\.0)?", line["customer_id"] or "")
            line["price"] = price and Decimal(price[0]).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            line["customer_id"] = customer and int(customer[1])
            lines.append({"file_id": file["file_id"], **line})
    return lines


def parse_request_fields(payload: str | None) -> Record | None:
    """Parse a request payload using Python's json module, or return None if it is malformed."""

    def parse_number(value):
        if not isinstance(value, Decimal | str) or not math.isfinite(Decimal(value)):
            raise ValueError(value)
        return Decimal(value)

    try:
        body = json.loads(
            payload, parse_int=Decimal, parse_float=Decimal, parse_constant=parse_number
        )
        first_date, last_date, orders, spent = (body[name] for name in REQUEST_FIELDS)
        orders, spent = parse_number(orders), parse_number(spent)
    except (TypeError, KeyError, ValueError, InvalidOperation):
        return None
    is_int64 = orders == int(orders) and -(2**63) <= orders < 2**63
    if isinstance(first_date, str) and isinstance(last_date, str) and is_int64:
        return dict(
            zip(REQUEST_FIELDS, (first_date, last_date, int(orders), float(spent)))
        )
    return None


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def brute_force_neighbor_pairs(ids: Sequence[int], points: np.ndarray) -> list[Record]:
    """Find each point's five nearest neighbors from all pairwise Euclidean distances."""
    pairs = []
    for query_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbors = [
            n for n in np.lexsort((ids, distances.round(6)))[:6] if ids[n] != query_id
        ][:5]
        pairs += [
            {
                "customer_id": query_id,
                "position": rank,
                "neighbor_id": ids[n],
                "distance": distances[n],
            }
            for rank, n in enumerate(neighbors, start=1)
        ]
    return pairs
