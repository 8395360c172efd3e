"""Fit, evaluate and apply the customer lifetime value models.

All functions operate on the repeat-purchase summary returned by ``customer_profiles``.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.functions import likelihoods
from patronage.functions.forecasts import discounted_value, expected_purchases
from patronage.functions.literals import array_literal, create_local_dataframe
from patronage.functions.parsing import is_finite
from patronage.functions.vectorized import double_fields
from patronage.models.lifetime import (
    FitResult,
    LifetimeFitResults,
    LifetimeModels,
    PurchaseModel,
    SpendModel,
)
from patronage.operators.newton import MAX_ITERATIONS, minimize
from patronage.runtime import run_concurrently, materialize

# L2 penalty coefficients, applied to the sum of squared parameters in each model's objective.
PURCHASE_PENALTY = 0.5
SPEND_PENALTY = 0.01
# The purchase model is fitted with the maximum customer age rescaled to this value, so its
# penalty is independent of the time unit.
SCALED_AGE = 10

_Model = PurchaseModel | SpendModel

logger = logging.getLogger(__name__)


class WeightedHistories:
    """Distinct customer histories, weighted by count and materialized for repeated passes."""

    def __init__(
        self,
        histories: DataFrame,
        terms: Column,
        gamma_terms: Callable[[_Model, int], float],
    ):
        self.terms, self.gamma_terms = terms, gamma_terms
        self.histories = materialize(histories.groupBy(*histories.columns).count())
        # Safe to collect: at most one purchase counts per day, so the date range bounds the
        # number of distinct repeat counts.
        self.repeat_counts = dict(self.histories.groupBy("x").sum("count").collect())
        self.customers = sum(self.repeat_counts.values())

    def mean_logliks(self, models: Sequence[_Model]) -> np.ndarray:
        """Compute the mean log-likelihood of every model in a single pass."""
        fields = double_fields(models[0]._fields)
        model_array = array_literal(
            [model._asdict() for model in models], f"struct<{fields}>"
        )
        exploded = self.histories.select(
            "*", F.posexplode(model_array).alias("number", "model")
        )
        by_model = exploded.select("*", "model.*").groupBy("number")
        sums = dict(by_model.agg(F.sum(F.col("count") * self.terms)).collect())
        totals = [
            sums[index] + self._gamma_sum(model) for index, model in enumerate(models)
        ]
        return np.array(totals) / self.customers

    def _gamma_sum(self, model: _Model) -> float:
        counts = self.repeat_counts.items()
        return math.fsum(
            num_customers * self.gamma_terms(model, x) for x, num_customers in counts
        )


def filter_repeat_customers(customers: DataFrame) -> DataFrame:
    """Keep customers who purchased on multiple days, as only they inform the spend estimate."""
    return customers.filter(F.col("repeat_count") > 0)


def aggregate_purchase_histories(
    customers: DataFrame, time_scale: float = 1.0
) -> WeightedHistories:
    """Aggregate customers by frequency, recency and age, multiplying days by ``time_scale``."""
    histories = customers.select(
        F.col("repeat_count").alias("x"),
        (F.col("repeat_recency") * time_scale).alias("tx"),
        (F.col("age_days") * time_scale).alias("age"),
    )
    return WeightedHistories(
        histories,
        likelihoods.purchase_log_likelihood(),
        likelihoods.purchase_gamma_terms,
    )


def aggregate_spend_histories(customers: DataFrame) -> WeightedHistories:
    """Aggregate repeat customers by frequency and mean spend."""
    histories = filter_repeat_customers(customers).selectExpr(
        "repeat_count AS x", "mean_value AS m"
    )
    return WeightedHistories(
        histories, likelihoods.spend_log_likelihood(), likelihoods.spend_gamma_terms
    )


def evaluate_models(
    data: WeightedHistories, models: Mapping[int, _Model], penalty: float
) -> DataFrame:
    """Return each model's mean log-likelihood and penalized objective, or nulls for empty input."""
    rows = [(model_id, 0, None, None) for model_id in models]
    if data.customers:
        logliks = data.mean_logliks(list(models.values()))
        rows = [
            (
                model_id,
                data.customers,
                loglik,
                penalty * np.square(model).sum() - loglik,
            )
            for (model_id, model), loglik in zip(models.items(), logliks)
        ]
    schema = "model_id bigint, customers bigint, mean_loglik double, objective double"
    return create_local_dataframe(data.histories.sparkSession, rows, schema)


def fit_models(customers: DataFrame) -> LifetimeFitResults:
    """Fit the purchase and spend models concurrently."""
    fit_tasks = (
        lambda: fit_purchase_model(customers),
        lambda: fit_spend_model(customers),
    )
    return LifetimeFitResults(*run_concurrently(customers.sparkSession, *fit_tasks))


def fit_purchase_model(
    customers: DataFrame,
    penalty: float = PURCHASE_PENALTY,
    max_passes: int = MAX_ITERATIONS,
) -> FitResult:
    """Fit a BG/NBD model by penalized maximum likelihood. ``alpha`` is returned in days."""
    max_age, max_repeats = customers.agg(
        F.max("age_days"), F.max("repeat_count")
    ).first()
    if not max_repeats:
        raise InsufficientDataError(
            "the purchase model needs a customer with a repeat purchase"
        )
    time_scale = SCALED_AGE / max_age
    result = _fit(
        PurchaseModel,
        aggregate_purchase_histories(customers, time_scale),
        penalty,
        max_passes,
    )
    model_in_days = result.model._replace(alpha=result.model.alpha / time_scale)
    return replace(result, model=model_in_days, time_scale=time_scale)


def fit_spend_model(
    customers: DataFrame,
    penalty: float = SPEND_PENALTY,
    max_passes: int = MAX_ITERATIONS,
) -> FitResult:
    """Fit a Gamma-Gamma model to unscaled monetary values by penalized maximum likelihood."""
    data = aggregate_spend_histories(customers)
    if not data.customers:
        raise InsufficientDataError(
            "the spend model needs a customer with a repeat purchase"
        )
    return _fit(SpendModel, data, penalty, max_passes)


def with_expected_purchases(customers: DataFrame, model: PurchaseModel) -> DataFrame:
    """Add ``predicted_purchases`` for the next 90 days."""
    return customers.withColumn("predicted_purchases", expected_purchases(model))


def with_lifetime_value(customers: DataFrame, models: LifetimeModels) -> DataFrame:
    """Add ``predicted_ltv``, defaulting to 0 when there is no prediction."""
    return customers.withColumn(
        "predicted_ltv", F.coalesce(ltv_expression(models), F.lit(0.0))
    )


def ltv_expression(models: LifetimeModels) -> Column:
    """Return the predicted lifetime value, or null for non-repeat customers or non-finite values."""
    ltv = discounted_value(models)
    return F.when((F.col("repeat_count") > 0) & is_finite(ltv), ltv)


def _fit(
    model_cls: type, data: WeightedHistories, penalty: float, max_passes: int
) -> FitResult:
    """Fit a model, optimizing in log space to keep its parameters positive."""

    def objective(log_params: np.ndarray) -> np.ndarray:
        params = np.exp(log_params)
        models = [model_cls(*row) for row in params.tolist()]
        return penalty * np.square(params).sum(axis=1) - data.mean_logliks(models)

    result = minimize(objective, np.zeros(len(model_cls._fields)), max_passes)
    model = model_cls(*np.exp(result.point).tolist())
    if not result.converged:
        logger.warning(
            "the fit did not converge in %d passes and ended at %s",
            result.passes,
            model,
        )
    return FitResult(
        model, data.customers, penalty, result.value, result.passes, result.converged
    )
