"""Per-customer purchase and spend forecasts.

The expressions read purchase history from the ``repeat_count``, ``repeat_recency``, ``age_days``
and ``mean_value`` columns. The purchase forecast needs a hypergeometric function, which Spark
lacks, so that part runs in NumPy on Arrow batches.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.vectorized import apply_kernel
from patronage.models.lifetime import LifetimeModels, PurchaseModel, SpendModel

# Forecast horizon: three 30-day months, discounted at 1% per month.
FORECAST_MONTHS = 3
DAYS_PER_MONTH = 30
MONTHLY_DISCOUNT = 0.01
FORECAST_DAYS = FORECAST_MONTHS * DAYS_PER_MONTH

# Fallback when no model is available: historical spend times a growth factor. A fixed share always
# applies, and the rest is weighted by the fraction of the customer's age since the last purchase.
FALLBACK_GROWTH = 1.2
FALLBACK_FIXED_SHARE = 0.6
FALLBACK_IDLE_SHARE = 0.4

TIMING_COLUMNS = ("repeat_count", "repeat_recency", "age_days")

_MAX_SERIES_TERMS = 600
_MAX_CANCELLATION = 1e4


def expected_purchases(model: PurchaseModel, days: float = FORECAST_DAYS) -> Column:
    """Return the expected purchase count within ``days``, finite for all positive parameters."""
    return apply_kernel(partial(forecast_purchases, model, days), TIMING_COLUMNS)


def expected_spend(model: SpendModel) -> Column:
    """Return expected spend per purchase: the customer mean shrunk towards the population mean."""
    x = F.col("repeat_count")
    return F.try_divide(
        model.p * (model.v + x * F.col("mean_value")), model.p * x + model.q - 1
    )


def discounted_value(
    models: LifetimeModels,
    months: int = FORECAST_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT,
) -> Column:
    """Return the present value of expected revenue over the next ``months`` months."""

    def forecast_discounted_purchases(*history: np.ndarray) -> np.ndarray:
        total = previous = np.zeros_like(history[0])
        for month in range(1, months + 1):
            cumulative = forecast_purchases(
                models.purchase, month * DAYS_PER_MONTH, *history
            )
            total = total + (cumulative - previous) / (1 + discount_rate) ** month
            previous = cumulative
        return total

    return expected_spend(models.spend) * apply_kernel(
        forecast_discounted_purchases, TIMING_COLUMNS
    )


def fallback_value() -> Column:
    """Estimate an unrounded lifetime value from only ``monetary``, recency and customer age."""
    idle_fraction = 1 - F.col("repeat_recency") / F.greatest("age_days", F.lit(1))
    return (
        FALLBACK_GROWTH
        * F.col("monetary")
        * (FALLBACK_FIXED_SHARE + FALLBACK_IDLE_SHARE * idle_fraction)
    )


def round_to_cents(amount: Column) -> Column:
    """Round a monetary amount to two decimal places for output."""
    return F.round(amount, 2)


def forecast_purchases(
    model: PurchaseModel, days: float, x: np.ndarray, tx: np.ndarray, age: np.ndarray
) -> np.ndarray:
    """Compute the BG/NBD forecast: expected purchases if active, multiplied by P(active)."""
    r, alpha, a, b = model
    with np.errstate(all="ignore"):
        scaled_horizon = days / (alpha + age)
        purchases_if_active, is_reliable = _purchases_by_series(
            model, x, scaled_horizon
        )
        needs_fallback = ~is_reliable & np.isfinite(x + scaled_horizon)
        if needs_fallback.any():
            purchases_if_active[needs_fallback] = _purchases_by_integration(
                model, x[needs_fallback], scaled_horizon[needs_fallback]
            )
        dropout_odds = a / (b + (x - 1)) * ((alpha + age) / (alpha + tx)) ** (r + x)
        return purchases_if_active / (1 + np.where(x > 0, dropout_odds, 0.0))


def _purchases_by_series(
    model: PurchaseModel, x: np.ndarray, scaled_horizon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an active customer's expected purchases and a mask of numerically reliable results.

    Uses the Gauss hypergeometric series. After Euler's transformation the terms no longer grow with
    ``x``, and the factors ``a - 1`` and ``a + b + x - 1``, whose zeros make the textbook formula
    singular, cancel out.
    """
    r, _, a, b = model
    z = scaled_horizon / (1 + scaled_horizon)
    log_one_minus_z = -np.log1p(scaled_horizon)
    c, upper_param = a + b + x - 1, a + b - 1 - r
    term = upper_param * z
    total, abs_total = term.copy(), np.abs(term)
    for n in range(1, _MAX_SERIES_TERMS):
        term *= (upper_param + n) * (a + (n - 1)) / (n + 1) * z / (a + b + x + (n - 1))
        # Check convergence per row so that results do not depend on the rest of the batch.
        term[~(np.abs(term) > 1e-17 * abs_total)] = 0.0
        if not term.any():
            break
        total += term
        abs_total += np.abs(term)
    leading_term = -c * (
        log_one_minus_z if a == 1 else np.expm1((a - 1) * log_one_minus_z) / (a - 1)
    )
    prefactor = np.exp((a - 1) * log_one_minus_z)
    purchases = leading_term - prefactor * total
    has_cancellation = (
        np.abs(leading_term) + prefactor * abs_total > _MAX_CANCELLATION * purchases
    )
    return purchases, (term == 0) & np.isfinite(purchases) & ~has_cancellation


def _purchases_by_integration(
    model: PurchaseModel, x: np.ndarray, scaled_horizon: np.ndarray
) -> np.ndarray:
    """Integrate an active customer's expected purchases over the Beta dropout distribution.

    Much slower than the series, but stable for extreme parameters because every term is positive.
    """
    r, _, a, b = model
    mode = np.log(a / (b + x))
    width = np.minimum(1.0, np.sqrt(1 / a + 1 / (b + x)))
    neg_log_peak = a * np.logaddexp(0, -mode) + (b + x) * np.logaddexp(0, mode)
    weighted_sum = np.zeros_like(x)
    total_weight = np.zeros_like(x)
    for node in np.linspace(-24, 24, 2401):
        logit = mode + width * np.sinh(node)
        log_dropout = -np.logaddexp(0, -logit)
        log_survival = -np.logaddexp(0, logit)
        weight = np.cosh(node) * np.exp(
            a * log_dropout + (b + x) * log_survival + neg_log_peak
        )
        p_dropout = np.exp(np.maximum(log_dropout, -300))
        weighted_sum -= (
            weight
            * np.expm1(-(r + x) * np.log1p(p_dropout * scaled_horizon))
            / p_dropout
        )
        total_weight += weight
    return weighted_sum / total_weight
