"""Log-likelihoods of the lifetime value models.

Each is the sum of two parts. The first is a per-customer Spark expression over the purchase history
and model parameters. The second contains the log-gamma terms, which Spark does not support. It
depends only on the repeat count ``x``, so it is evaluated once per distinct count.
"""

from math import lgamma

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.models.lifetime import PurchaseModel, SpendModel


def purchase_log_likelihood() -> Column:
    """Return the per-customer part of the BG/NBD log-likelihood (Fader, Hardie and Lee, 2005).

    Reads the history columns ``x, tx, age`` and the parameter columns ``r, alpha, a, b``.
    """
    active_term = F.expr("r * ln(alpha) - (r + x) * ln(alpha + age)")
    # Use log space: the odds of dropout after the last purchase overflow for frequent buyers.
    log_odds = F.expr(
        "ln(a / (b + (x - 1))) + (r + x) * ln((alpha + age) / (alpha + tx))"
    )
    return active_term + F.when(F.col("x") > 0, log1p_exp(log_odds)).otherwise(0.0)


def purchase_gamma_terms(model: PurchaseModel, x: int) -> float:
    """Return the log-gamma terms of the BG/NBD log-likelihood."""
    r, _, a, b = model
    return (
        _log_rising_factorial(r, x)
        + _log_rising_factorial(b, x)
        - _log_rising_factorial(a + b, x)
    )


def spend_log_likelihood() -> Column:
    """Return the per-customer part of the Gamma-Gamma log-likelihood (Fader and Hardie, 2013).

    Reads the purchase count ``x``, the mean spend ``m`` and the parameter columns ``p, q, v``.
    """
    return F.expr("-q * log1p(x * m / v) - p * x * log1p(v / (x * m)) - ln(m)")


def spend_gamma_terms(model: SpendModel, x: int) -> float:
    """Return the log-gamma terms of the Gamma-Gamma log-likelihood."""
    return _log_rising_factorial(model.p * x, model.q) - lgamma(model.q)


def log1p_exp(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def _log_rising_factorial(start: float, steps: float) -> float:
    return lgamma(start + steps) - lgamma(start)
