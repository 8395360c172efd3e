"""Tests that the lifetime value models match the published formulas and fits reach the optimum."""

import itertools
import logging
from decimal import Decimal, localcontext
from math import lgamma

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.errors import InsufficientDataError
from patronage.functions.forecasts import forecast_purchases
from patronage.models.lifetime import LifetimeModels, PurchaseModel, SpendModel
from patronage.operators import lifetime
from patronage.operators.customers import SUMMARY_COLUMNS
from patronage.operators.newton import minimize
from patronage.plans.lifetime import build_lifetime_value, fit_bgnbd, fit_gamma_gamma
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder
from tests.support import collect_records, run_reference_sql

SUMMARY_SCHEMA = (
    "repeat_count bigint, repeat_recency double, age_days double, mean_value double"
)

log_gamma = np.vectorize(lgamma)


def reference_forecast(model, days, x, tx, age):
    """Compute the BG/NBD forecast with the Gauss hypergeometric series at 80-digit precision.

    Parameters are offset slightly to avoid singularities.
    """
    with localcontext(prec=80):
        r, alpha, a, b = (Decimal(value) + Decimal("1e-30") for value in model)
        z, c = days / (alpha + age + days), a + b + x - 1
        term = total = Decimal(1)
        for n in itertools.count():
            term *= (r + x + n) * (b + x + n) / (c + n) / (n + 1) * z
            total += term
            if abs(term) < abs(total) * Decimal("1e-60"):
                break
        dropout_odds = (
            a / (b + x - 1) * ((alpha + age) / (alpha + tx)) ** (r + x) if x else 0
        )
        return float(
            c / (a - 1) * (1 - (1 - z) ** (r + x) * total) / (1 + dropout_odds)
        )


def purchase_objective(params, x, tx, age):
    r, alpha, a, b = params
    common_term = log_gamma(r + x) - lgamma(r) + r * np.log(alpha)
    common_term += lgamma(a + b) + log_gamma(b + x) - lgamma(b) - log_gamma(a + b + x)
    dropout_term = np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + tx)
    loglik = common_term + np.logaddexp(
        -(r + x) * np.log(alpha + age), np.where(x > 0, dropout_term, -np.inf)
    )
    return 0.5 * np.square(params).sum() - loglik.mean()


def spend_objective(params, x, m):
    p, q, v = params
    loglik = log_gamma(p * x + q) - log_gamma(p * x) - lgamma(q) + q * np.log(v)
    loglik += (
        (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v)
    )
    return 0.01 * np.square(params).sum() - loglik.mean()


def assert_is_minimum(objective, params, min_value):
    assert objective(params) == pytest.approx(min_value, abs=1e-10)
    rng = np.random.default_rng(0)
    for sigma in np.repeat([0.001, 0.01, 0.1, 1, 3], 60):
        assert (
            objective(params * rng.lognormal(0, sigma, len(params))) > min_value - 1e-8
        )


def histories(data_dir):
    rows = run_reference_sql("repeat_summary", data_dir)
    return np.array([[row[name] for row in rows] for name in SUMMARY_COLUMNS])


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    model=st.builds(
        PurchaseModel,
        r=st.floats(0.05, 5),
        alpha=st.floats(1, 200),
        a=st.sampled_from([0.001, 0.25, 0.5, 1.0, 2.0, 12.5]),
        b=st.sampled_from([0.001, 0.5, 0.75, 1.0, 30.0]),
    ),
    x=st.sampled_from([0, 1, 2, 30, 400]),
    active=st.integers(0, 400),
    idle=st.integers(0, 50),
)
def test_forecast_matches_reference_formula_or_its_limit(model, x, active, idle):
    (forecast,) = forecast_purchases(
        model, 90, *np.array([[x], [active], [active + idle]], float)
    )
    expected = reference_forecast(model, 90, x, active, active + idle)
    assert forecast == pytest.approx(expected, rel=1e-8)


def test_bgnbd_fit_reaches_optimum_and_saves_model(spark, odd_dir, output_dir):
    fit = fit_bgnbd(spark, odd_dir, output_dir).first()
    x, tx, age, _ = histories(odd_dir)

    assert (fit.customers, fit.time_scale) == (len(x), 10 / age.max())
    scaled_params = np.array([fit.r, fit.alpha * fit.time_scale, fit.a, fit.b])
    scaled_times = tx * fit.time_scale, age * fit.time_scale
    assert_is_minimum(
        lambda params: purchase_objective(params, x, *scaled_times),
        scaled_params,
        fit.objective,
    )
    assert model_store.load_purchase_model(OutputFolder(spark, output_dir)) == fit[2:6]


def test_gamma_gamma_fit_reaches_optimum_and_saves_model(spark, odd_dir, output_dir):
    fit = fit_gamma_gamma(spark, odd_dir, output_dir).first()
    x, _, _, m = histories(odd_dir)
    x, m = x[x > 0], m[x > 0]

    assert fit.customers == len(x)
    fitted_params = np.array([fit.p, fit.q, fit.v])
    assert_is_minimum(
        lambda params: spend_objective(params, x, m), fitted_params, fit.objective
    )
    assert model_store.load_spend_model(OutputFolder(spark, output_dir)) == fit[1:4]


def test_unregularized_fits_recover_simulation_parameters(spark):
    purchase_model = PurchaseModel(0.6, 20.0, 0.8, 2.4)
    spend_model = SpendModel(3.0, 4.0, 90.0)
    rng, rows = np.random.default_rng(5), []
    for _ in range(30_000):
        purchase_rate = rng.gamma(purchase_model.r, 1 / purchase_model.alpha)
        dropout_prob = rng.beta(purchase_model.a, purchase_model.b)
        age = rng.uniform(100, 400)
        times_without_dropout = np.sort(
            rng.uniform(0, age, rng.poisson(purchase_rate * age))
        )
        times = times_without_dropout[: rng.geometric(dropout_prob)]
        amounts = rng.gamma(
            spend_model.p, spend_model.v / rng.gamma(spend_model.q), max(len(times), 1)
        )
        rows.append(
            (len(times), float(times.max(initial=0)), age, float(amounts.mean()))
        )
    customers_df = spark.createDataFrame(rows, SUMMARY_SCHEMA)

    for fit, true_model in (
        (lifetime.fit_purchase_model, purchase_model),
        (lifetime.fit_spend_model, spend_model),
    ):
        assert fit(customers_df, penalty=0).model == pytest.approx(true_model, rel=0.08)


def test_ltv_job_forecasts_match_saved_models(spark, odd_dir, output_dir):
    rows = collect_records(build_lifetime_value(spark, odd_dir, output_dir))
    folder = OutputFolder(spark, output_dir)
    purchase_model = model_store.load_purchase_model(folder)
    p, q, v = model_store.load_spend_model(folder)

    assert len(rows) == histories(odd_dir).shape[1]
    for row in rows:
        x, tx, age, m = (row[name] for name in SUMMARY_COLUMNS)
        cumulative_purchases = [
            0,
            *(
                reference_forecast(purchase_model, days, x, tx, age)
                for days in (30, 60, 90)
            ),
        ]
        expected_ltv = (
            p
            * (v + x * m)
            / (p * x + q - 1)
            * np.diff(cumulative_purchases)
            @ 1.01 ** -np.arange(1, 4)
        )
        assert row["predicted_purchases"] == pytest.approx(cumulative_purchases[-1])
        assert row["predicted_ltv"] == pytest.approx(expected_ltv if x else 0)


def test_non_finite_ltv_defaults_to_zero(spark):
    models = LifetimeModels(
        PurchaseModel(1.0, 10.0, 1.0, 1.0), SpendModel(0.5, 0.5, 1.0)
    )
    customers_df = spark.createDataFrame([(1, 5.0, 9.0, 20.0)], SUMMARY_SCHEMA)
    assert lifetime.with_lifetime_value(customers_df, models).first().predicted_ltv == 0


@pytest.mark.parametrize("fit", [lifetime.fit_purchase_model, lifetime.fit_spend_model])
def test_fit_raises_without_repeat_purchases(spark, fit):
    with pytest.raises(InsufficientDataError):
        fit(spark.createDataFrame([(0, 0.0, 9.0, 0.0)], SUMMARY_SCHEMA))


def test_fit_logs_warning_when_not_converged(customers, caplog):
    with caplog.at_level(logging.WARNING):
        assert not lifetime.fit_spend_model(customers, max_passes=2).converged
    assert "did not converge" in caplog.text


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(points):
        x, y = points.T
        return (1 - x) ** 2 + 10 * (y - x**2) ** 2

    result = minimize(rosenbrock, np.array([-2.0, 3.0]))
    assert result.converged
    assert result.point == pytest.approx([1, 1], abs=1e-3)
