"""Backtests that compare predictions as of 90 days ago with actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import backtests, lifetime
from patronage.operators.decisions import recommend_actions
from patronage.plans import inputs
from patronage.runtime import materialize
from patronage.sources.model_store import (
    stored_centers,
    stored_lifetime_models,
    stored_trees,
)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lifetime value models with the last 90 days held out and evaluate them on that period."""
    customers = _backtest_profiles(spark, data_dir)
    return backtests.forecast_accuracy(customers, lifetime.fit_models(customers).models)


def action_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer outcomes for each action the stored models recommend as of 90 days ago."""
    trees = stored_trees(spark, data_dir)
    ltv_models = stored_lifetime_models(spark, data_dir)
    ltv_df = lifetime.with_lifetime_value(
        _backtest_profiles(spark, data_dir), ltv_models
    )
    return backtests.action_outcomes(recommend_actions(materialize(ltv_df), trees))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between each pair of segments over the last 90 days."""
    centers = stored_centers(spark, data_dir)
    orders = materialize(inputs.orders(spark, data_dir))
    return backtests.segment_transitions(backtests.split_history(orders), centers)


def _backtest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = materialize(inputs.orders(spark, data_dir))
    return backtests.profiles_with_outcomes(backtests.split_history(orders))
