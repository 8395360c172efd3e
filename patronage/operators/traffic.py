"""Rate limiting and daily outcome metrics for scoring requests.

Callers are identified by exact ``client_address``. Requests without one count as a single caller.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.times import utc_date, window_start
from patronage.operators.ranks import distinct_with_row_number
from patronage.operators.scoring import Scorer, score_request_batch

REQUESTS_PER_MINUTE = 10
RATE_LIMITED = "rate_limited"

RATE_LIMIT_KEY = ("client_address", "minute_start")

_ARRIVAL_ORDER = ("received_at", "request_id")


def rate_limit(requests: DataFrame, limit: int = REQUESTS_PER_MINUTE) -> DataFrame:
    """Return each request's ``position`` per caller and clock minute, with an ``allowed`` flag.

    Redelivered requests are deduplicated. Large bursts from one caller are expected, so a single
    minute may span many tasks.
    """
    numbered_df = distinct_with_row_number(
        _with_minute(requests), "position", RATE_LIMIT_KEY, _ARRIVAL_ORDER
    )
    is_allowed = (F.col("position") <= limit).alias("allowed")
    return numbered_df.select("request_id", *RATE_LIMIT_KEY, "position", is_allowed)


def rate_limit_violations(
    requests: DataFrame, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return each caller and minute that exceeded the limit, with the rejected request count."""
    counts_df = (
        _with_minute(requests)
        .groupBy(*RATE_LIMIT_KEY)
        .agg(F.count("*").alias("requests"))
    )
    return counts_df.withColumn("refused", F.col("requests") - limit).filter(
        F.col("refused") > 0
    )


def daily_outcomes(
    requests: DataFrame, scorer: Scorer, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Count requests and callers by day and outcome (rate limited, validation error or action).

    Only the first ``limit`` requests per caller and minute are scored, and each task drops the rest
    before the shuffle. Rate-limited requests are only counted.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*RATE_LIMIT_KEY).orderBy(*_ARRIVAL_ORDER)
    )
    allowed_df = (
        _with_minute(requests)
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
    )
    outcome = F.coalesce("error", "action_code").alias("outcome")
    scored_df = score_request_batch(allowed_df, scorer).select(
        *RATE_LIMIT_KEY, outcome, F.lit(1).alias("requests")
    )
    rate_limited_df = rate_limit_violations(requests, limit).select(
        *RATE_LIMIT_KEY,
        F.lit(RATE_LIMITED).alias("outcome"),
        F.col("refused").alias("requests")
    )
    outcomes_df = scored_df.unionByName(rate_limited_df)
    return outcomes_df.groupBy(
        utc_date("minute_start").alias("request_day"), "outcome"
    ).agg(
        F.sum("requests").alias("requests"),
        F.count_distinct(F.struct("client_address")).alias("callers"),
    )


def _with_minute(requests: DataFrame) -> DataFrame:
    return requests.withColumn("minute_start", window_start("received_at", 60))
