"""Jobs that forecast customer purchases and spend over the next 90 days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.forecasts import TIMING_COLUMNS, expected_spend
from patronage.functions.literals import create_local_dataframe
from patronage.functions.vectorized import double_fields
from patronage.models.lifetime import PurchaseModel, SpendModel
from patronage.operators import lifetime
from patronage.operators.customers import (
    SUMMARY_COLUMNS,
    customer_profiles,
    daily_purchases,
)
from patronage.operators.exploration import TOP_N
from patronage.operators.ranks import top
from patronage.plans import inputs
from patronage.plans.merging import open_store
from patronage.runtime import run_concurrently
from patronage.sources import model_store
from patronage.sources.outputs import OutputFolder
from patronage.sources.runs import Run, read_runs

RUN_NAME = "BG-NBD and Gamma-Gamma LTV models"


def build_lifetime_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the purchase and spend models, and predict each customer's purchases and LTV."""
    summary = repeat_summary(spark, data_dir)
    fits = lifetime.fit_models(summary)
    model_store.save_fits(OutputFolder(spark, output_dir), fits)
    forecast = lifetime.with_expected_purchases(summary, fits.purchase.model)
    return lifetime.with_lifetime_value(forecast, fits.models)


def record_ltv_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new exports, fit both models on all lines as a new run, and return all LTV runs.

    If no run exists yet, first record a baseline run on the pre-merge lines.
    """
    folder = OutputFolder(spark, output_dir)
    store = open_store(folder, data_dir)
    existing_orders = store.order_totals()
    line_count = store.line_count()
    run_concurrently(
        spark,
        lambda: (
            _record_run(folder, existing_orders, line_count)
            if _read_ltv_runs(folder).isEmpty()
            else None
        ),
        lambda: store.load_exports(data_dir),
    )
    _record_run(folder, store.order_totals(), store.line_count())
    return _runs_with_parameters(folder)


def period_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders into one purchase per customer per day, with its total value."""
    return daily_purchases(inputs.orders(spark, data_dir))


def repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four LTV model input features for each customer."""
    return inputs.profiles(spark, data_dir).select("customer_id", *SUMMARY_COLUMNS)


def bgnbd_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored BG/NBD model's log-likelihood on customer purchase histories."""
    releases = model_store.load_stored_releases(spark, data_dir)
    models = {model_id: release.purchase for model_id, release in releases.items()}
    histories = lifetime.aggregate_purchase_histories(repeat_summary(spark, data_dir))
    return lifetime.evaluate_models(histories, models, lifetime.PURCHASE_PENALTY)


def gamma_gamma_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored Gamma-Gamma model's log-likelihood on repeat customers' spend."""
    releases = model_store.load_stored_releases(spark, data_dir)
    models = {model_id: release.spend for model_id, release in releases.items()}
    histories = lifetime.aggregate_spend_histories(repeat_summary(spark, data_dir))
    return lifetime.evaluate_models(histories, models, lifetime.SPEND_PENALTY)


def fit_bgnbd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the BG/NBD purchase model on all customers and save it."""
    fit = lifetime.fit_purchase_model(repeat_summary(spark, data_dir))
    saved = model_store.save_fit(OutputFolder(spark, output_dir), fit)
    return saved.select("customers", "time_scale", "r", "alpha", "a", "b", "objective")


def fit_gamma_gamma(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the Gamma-Gamma spend model on repeat customers and save it."""
    fit = lifetime.fit_spend_model(repeat_summary(spark, data_dir))
    saved = model_store.save_fit(OutputFolder(spark, output_dir), fit)
    return saved.select("customers", "p", "q", "v", "objective")


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's purchase count over the next 90 days using the stored model."""
    return _forecast_purchases(spark, data_dir).select(
        "customer_id", "predicted_purchases"
    )


def top_expected_purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by predicted purchase count."""
    ranked = top(
        _forecast_purchases(spark, data_dir),
        TOP_N,
        F.desc("predicted_purchases"),
        "customer_id",
    )
    return ranked.select(
        "customer_id", "position", *TIMING_COLUMNS, "predicted_purchases"
    )


def expected_average_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat customer's spend per purchase using the stored model."""
    model = model_store.stored_lifetime_models(spark, data_dir).spend
    repeat_customers = lifetime.filter_repeat_customers(repeat_summary(spark, data_dir))
    expected_value = expected_spend(model).alias("expected_value")
    return repeat_customers.select(
        "customer_id", "repeat_count", "mean_value", expected_value
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's discounted revenue over the next three months using stored models."""
    return inputs.customers_with_ltv(spark, data_dir).select(
        "customer_id", "predicted_ltv"
    )


def top_ltv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repeat customers by predicted LTV."""
    repeat_customers = lifetime.filter_repeat_customers(
        inputs.customers_with_ltv(spark, data_dir)
    )
    ranked = top(repeat_customers, TOP_N, F.desc("predicted_ltv"), "customer_id")
    return ranked.select("customer_id", "position", "predicted_ltv")


def _forecast_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    model = model_store.stored_lifetime_models(spark, data_dir).purchase
    return lifetime.with_expected_purchases(repeat_summary(spark, data_dir), model)


def _record_run(folder: OutputFolder, orders: DataFrame, row_count: int) -> None:
    profiles = customer_profiles(orders, row_count=row_count)
    run = Run.begin(folder)
    purchase_fit, spend_fit = fits = lifetime.fit_models(profiles)
    model_store.save_fits(run.models, fits)
    settings = {
        "purchase_penalty": purchase_fit.penalty,
        "spend_penalty": spend_fit.penalty,
    }
    setting_literals = (
        F.lit(str(part)) for setting in settings.items() for part in setting
    )
    run_metadata = {
        "model": "lifetime_value",
        "features": list(SUMMARY_COLUMNS),
        "model_path": run.models.root,
        "customers": purchase_fit.customers,
        "returning_customers": spend_fit.customers,
        "purchase_objective": float(purchase_fit.objective),
        "spend_objective": float(spend_fit.objective),
    }
    run_df = profiles.agg(
        F.max("last_purchase_date").alias("observed_until"),
        F.create_map(*setting_literals).alias("settings"),
        *(F.lit(value).alias(name) for name, value in run_metadata.items()),
    )
    run.record(RUN_NAME, run_df)


def _read_ltv_runs(folder: OutputFolder) -> DataFrame:
    return read_runs(folder).filter(F.col("run_name") == RUN_NAME)


def _runs_with_parameters(folder: OutputFolder) -> DataFrame:
    def load_parameters(run_id: str) -> tuple:
        model_folder = Run(folder, run_id).models
        return (
            run_id,
            *model_store.load_purchase_model(model_folder),
            *model_store.load_spend_model(model_folder),
        )

    runs = _read_ltv_runs(folder)
    param_names = (*PurchaseModel._fields, *SpendModel._fields)
    rows = [load_parameters(run.run_id) for run in runs.select("run_id").collect()]
    parameters = create_local_dataframe(
        folder.spark, rows, f"run_id string, {double_fields(param_names)}"
    )
    return runs.join(parameters, "run_id").selectExpr(
        "run_number",
        "run_name",
        "double(settings.purchase_penalty) AS purchase_penalty",
        "double(settings.spend_penalty) AS spend_penalty",
        "observed_until",
        "customers",
        "returning_customers",
        *param_names,
        "purchase_objective",
        "spend_objective",
    )
