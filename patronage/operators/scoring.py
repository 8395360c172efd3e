"""Score new-customer requests and existing-customer lookups in batch or streaming mode."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.actions import action_code
from patronage.functions.forecasts import fallback_value, round_to_cents
from patronage.models.churn import FEATURES, TreeEnsemble
from patronage.models.lifetime import LifetimeModels
from patronage.operators.decisions import with_action, with_churn_score
from patronage.operators.joins import salted_lookup
from patronage.operators.lifetime import ltv_expression
from patronage.operators.requests import check_requests, with_request_features

NOT_FOUND = "Customer not found"

RESPONSE_COLUMNS = (
    *FEATURES,
    "ltv_source",
    "churn_probability",
    "action_code",
    "action_label",
)


@dataclass(frozen=True)
class Scorer:
    """Models and median LTV for scoring. Without lifetime models, LTV is a closed-form estimate."""

    trees: TreeEnsemble
    ltv_median: float
    lifetime: LifetimeModels | None = None


def score_request_batch(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each request or set its ``error``. Rows are independent, so no shuffle is needed."""
    scored_df = _score_histories(
        check_requests(requests), scorer, round_to_cents(fallback_value())
    )
    response_cols = _null_on_error([*RESPONSE_COLUMNS, "ltv_median"])
    return scored_df.select(*requests.columns, "error", *response_cols)


def score_lookup_batch(
    lookups: DataFrame, matrix: DataFrame, trees: TreeEnsemble
) -> DataFrame:
    """Join lookups to the decision matrix, rescoring churn but keeping the stored action."""
    lookup_keys_df = lookups.select("lookup_id", "customer_id")
    flagged_matrix_df = matrix.withColumn("known", F.lit(True))
    joined_df = salted_lookup(
        lookup_keys_df, flagged_matrix_df, ["customer_id"], "lookup_id"
    )
    responses_df = with_churn_score(joined_df, trees).withColumns(
        {
            "error": F.when(F.isnull("known"), NOT_FOUND),
            "action_code": action_code("action"),
        }
    )
    response_cols = _null_on_error(matrix.drop("customer_id").columns)
    return responses_df.select(*lookup_keys_df.columns, "error", *response_cols)


def compare_live_with_matrix(ltv_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare each customer's LTV and action in the decision matrix with live scoring results.

    They differ because live scoring counts orders rather than purchase days, includes the first
    order in the mean spend, and returns an estimate instead of 0 for single-order customers.
    """
    buyers_df = with_churn_score(ltv_df.filter(F.col("frequency") > 0), scorer.trees)
    matrix_df = with_action(buyers_df, scorer.ltv_median).withColumnsRenamed(
        {"predicted_ltv": "matrix_ltv", "action_code": "matrix_action"}
    )
    return _score_histories(
        with_request_features(matrix_df), scorer, fallback_value()
    ).selectExpr(
        "customer_id",
        "matrix_ltv",
        "predicted_ltv AS live_ltv",
        "matrix_action",
        "action_code AS live_action",
        "matrix_action = action_code AS same_action",
    )


def _score_histories(
    histories: DataFrame, scorer: Scorer, fallback_ltv: Column
) -> DataFrame:
    model_ltv = (
        ltv_expression(scorer.lifetime)
        if scorer.lifetime
        else F.lit(None).cast("double")
    )
    ltv_df = histories.withColumn("_modelled", model_ltv).withColumns(
        {
            "predicted_ltv": F.coalesce("_modelled", fallback_ltv),
            "ltv_source": F.when(F.isnull("_modelled"), "fallback").otherwise("model"),
        }
    )
    return with_action(with_churn_score(ltv_df, scorer.trees), scorer.ltv_median)


def _null_on_error(columns: Sequence[str]) -> list[Column]:
    return [F.when(F.isnull("error"), F.col(name)).alias(name) for name in columns]
