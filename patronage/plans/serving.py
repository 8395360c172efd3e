"""Batch jobs for the scoring service. Redelivered messages are deduplicated.

When given a ``build_dir``, a job serves only from that build and does not read the sales history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.forecasts import fallback_value, round_to_cents
from patronage.operators import scoring, traffic
from patronage.operators.customers import SUMMARY_COLUMNS
from patronage.operators.lifetime import with_lifetime_value
from patronage.operators.quantiles import exact_median
from patronage.operators.requests import REQUEST_FIELDS, check_requests, parse_messages
from patronage.plans import inputs
from patronage.plans.decisions import build_decision_matrix
from patronage.plans.startup import start_lookups, start_scorer, load_stored_scorer
from patronage.runtime import materialize
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import LOOKUP_REQUESTS, REQUEST_MESSAGES, SCORE_REQUESTS

ANSWERS = "answers"
LOOKUP_ANSWERS = "lookup_answers"
MALFORMED_MESSAGES = "quarantine/malformed_messages"
REJECTED_REQUESTS = "quarantine/rejected_requests"
FAILED_LOOKUPS = "quarantine/failed_lookups"


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build_dir: str | None = None,
) -> DataFrame:
    """Return the LTV, churn risk and action for each request, or its error."""
    scored = _score_and_write_requests(
        OutputFolder(spark, output_dir), data_dir, build_dir
    )
    return scored.select("request_id", "error", *scoring.RESPONSE_COLUMNS)


def build_and_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save new models and a matrix, then score the requests using the saved build."""
    folder = OutputFolder(spark, output_dir)
    build_decision_matrix(spark, data_dir, folder.root)
    return _score_and_write_requests(folder, data_dir, build_dir=folder.root).select(
        "request_id",
        "error",
        "frequency",
        "monetary",
        "ltv_source",
        "predicted_ltv",
        "churn_probability",
        "ltv_median",
        "action_code",
    )


def predict_without_ltv_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate missing LTV models and return the fallback responses clients would receive.

    Requests are scored against a build containing only the churn trees and customer LTVs.
    """
    folder = OutputFolder(spark, output_dir)
    build = folder.subfolder("build_without_ltv_models")
    model_store.save_trees(build, model_store.stored_trees(spark, data_dir))
    customers = inputs.customers_with_ltv(spark, data_dir)
    ltv_df = materialize(customers.select("customer_id", "predicted_ltv"))
    model_store.save_matrix(build, ltv_df, exact_median(ltv_df, "predicted_ltv"))
    return predict_batch(spark, data_dir, folder.root, build.root)


def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build_dir: str | None = None,
) -> DataFrame:
    """Each lookup's row of the decision matrix. Lookups of unknown customers are recorded."""
    folder = OutputFolder(spark, output_dir)
    lookups = LOOKUP_REQUESTS.read_once(spark, data_dir)
    matrix, trees = start_lookups(folder, data_dir, build_dir)
    responses = folder.replace(
        LOOKUP_ANSWERS, scoring.score_lookup_batch(lookups, matrix, trees)
    )
    failed = responses.filter(F.isnotnull("error")).select(
        "lookup_id", "customer_id", "error"
    )
    folder.replace(FAILED_LOOKUPS, failed)
    return responses


def parse_request_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each JSON payload into four typed fields; flag and quarantine malformed messages."""
    parsed = parse_messages(REQUEST_MESSAGES.read_once(spark, data_dir))
    is_malformed = ~F.col("well_formed")
    messages = materialize(
        parsed.withColumn("payload", F.when(is_malformed, F.col("payload")))
    )
    malformed = messages.filter(is_malformed).drop("well_formed", *REQUEST_FIELDS)
    OutputFolder(spark, output_dir).replace(MALFORMED_MESSAGES, malformed)
    return messages.select("message_id", "well_formed", *REQUEST_FIELDS)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's first validation error, if any, and quarantine rejected requests."""
    validated = check_requests(SCORE_REQUESTS.read(spark, data_dir))
    OutputFolder(spark, output_dir).replace(
        REJECTED_REQUESTS, _select_rejected_requests(validated).distinct()
    )
    return validated.select("request_id", "error").distinct()


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LTV and churn model features for each valid request."""
    valid = check_requests(SCORE_REQUESTS.read(spark, data_dir)).filter(
        F.isnull("error")
    )
    return valid.select(
        "request_id", "frequency", "monetary", *SUMMARY_COLUMNS
    ).distinct()


def fallback_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate LTV for each valid request using the fallback heuristic, which needs no model."""
    estimate = round_to_cents(fallback_value()).alias("fallback_ltv")
    return request_features(spark, data_dir).select("request_id", estimate)


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against the limit of ten per client per fixed one-minute window."""
    return traffic.rate_limit(SCORE_REQUESTS.read(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily requests by outcome: rate-limited, rejection reason or assigned action."""
    requests = SCORE_REQUESTS.read_once(spark, data_dir)
    return traffic.daily_outcomes(requests, load_stored_scorer(spark, data_dir))


def live_versus_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether live scoring of each customer's history gives the same action as the matrix."""
    trees = model_store.stored_trees(spark, data_dir)
    models = model_store.stored_lifetime_models(spark, data_dir)
    ltv_df = materialize(with_lifetime_value(inputs.profiles(spark, data_dir), models))
    scorer = scoring.Scorer(trees, exact_median(ltv_df, "predicted_ltv"), models)
    return scoring.compare_live_with_matrix(ltv_df, scorer)


def _score_and_write_requests(
    folder: OutputFolder, data_dir: str, build_dir: str | None
) -> DataFrame:
    """Write responses (LTV rounded to cents) and rejected requests; return all rows unrounded."""
    scorer = start_scorer(folder, data_dir, build_dir)
    requests = SCORE_REQUESTS.read_once(folder.spark, data_dir)
    scored = materialize(scoring.score_request_batch(requests, scorer))
    responses = scored.select("request_id", "error", *scoring.RESPONSE_COLUMNS)
    rounded = responses.withColumn(
        "predicted_ltv", round_to_cents(F.col("predicted_ltv"))
    )
    folder.replace_all(
        {ANSWERS: rounded, REJECTED_REQUESTS: _select_rejected_requests(scored)}
    )
    return scored


def _select_rejected_requests(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(F.isnotnull("error"))
    return rejected.select(
        "request_id", "received_at", "client_address", *REQUEST_FIELDS, "error"
    )
