"""Ad hoc queries against a saved build."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.forecasts import round_to_cents
from patronage.functions.literals import create_local_dataframe
from patronage.operators.scoring import (
    RESPONSE_COLUMNS,
    score_lookup_batch,
    score_request_batch,
)
from patronage.plans.startup import load_build
from patronage.sources.model_store import load_matrix, load_trees
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import LOOKUP_REQUESTS, SCORE_REQUESTS


def check_health(spark: SparkSession, build_dir: str) -> DataFrame:
    """Report a saved build's readiness to serve, fallback status and missing artifacts."""
    return load_build(OutputFolder(spark, build_dir)).health(spark)


def show_customer(spark: SparkSession, build_dir: str, customer_id: int) -> DataFrame:
    """Return an existing customer's decision matrix row with a recomputed churn score."""
    build = OutputFolder(spark, build_dir).current()
    lookup = create_local_dataframe(
        spark, [(0, None, customer_id)], LOOKUP_REQUESTS.schema
    )
    customer_df = load_matrix(build).filter(F.col("customer_id") == customer_id)
    return score_lookup_batch(lookup, customer_df, load_trees(build)).drop("lookup_id")


def score_customer(
    spark: SparkSession,
    build_dir: str,
    first_purchase_date: str,
    last_purchase_date: str,
    total_orders: int,
    total_spent: float,
    today: date | None = None,
) -> DataFrame:
    """Return LTV, churn risk and action for a new customer, or the error that prevents scoring."""
    scorer = load_build(OutputFolder(spark, build_dir)).require_scorer()
    received_at = datetime.combine(today, time(), UTC) if today else datetime.now(UTC)
    row = (
        0,
        received_at,
        None,
        first_purchase_date,
        last_purchase_date,
        total_orders,
        total_spent,
    )
    scored = score_request_batch(
        create_local_dataframe(spark, [row], SCORE_REQUESTS.schema), scorer
    )
    response = scored.select("error", *RESPONSE_COLUMNS)
    return response.withColumn("predicted_ltv", round_to_cents(F.col("predicted_ltv")))
