"""The decision matrix: every customer's segment, value, risk and recommended action."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import decisions, segments
from patronage.operators.boosting import DEFAULT_BOOSTING_CONFIG, BoostingConfig
from patronage.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    order_totals,
    prepare_sales_for_storage,
)
from patronage.operators.customers import churn_rate, customer_profiles
from patronage.operators.lifetime import fit_models, with_lifetime_value
from patronage.operators.logistic import cross_validate
from patronage.operators.quantiles import approximate_median
from patronage.operators.sampling import assign_splits_and_folds
from patronage.operators.training import train_models
from patronage.plans import ingest, inputs
from patronage.plans.training import report_held_out
from patronage.runtime import run_concurrently, materialize
from patronage.sources import model_store
from patronage.sources.model_store import ScoringModels
from patronage.sources.outputs import OutputFolder


def build_decision_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the main pipeline: clean sales, retrain all models, and save models, reports and matrix.

    Reads ``invoice_lines`` or stored lines, or the exports in ``data_dir`` if ``from_csv`` is set.
    All outputs are written to a new version of ``output_dir``, which is published last. The entire
    previous build keeps serving until then, and stays live if the job fails.
    """
    folder = OutputFolder(spark, output_dir).new_version()
    if from_csv:
        sales = prepare_sales_for_storage(
            ingest.read_transactions(spark, data_dir, folder.root, from_csv), rules
        )
    else:
        sales = inputs.load_sales(spark, data_dir, rules)
    lines = ingest.store_lines(sales, folder)
    profiles = customer_profiles(order_totals(lines), row_count=lines.count())
    fits = fit_models(profiles)
    dataset = assign_splits_and_folds(with_lifetime_value(profiles, fits.models))
    models, population_stats, cv_results = run_concurrently(
        spark,
        lambda: train_models(dataset, boosting),
        lambda: decisions.compute_population_stats(
            dataset, segments.fit_centers(profiles)
        ),
        lambda: cross_validate(dataset),
    )
    matrix = decisions.decision_matrix(dataset, population_stats, models.trees)

    saved_matrix, *_ = run_concurrently(
        spark,
        lambda: model_store.save_matrix(folder, matrix, population_stats.ltv_median),
        lambda: model_store.save_fits(folder, fits),
        lambda: model_store.save_churn_models(folder, models),
        lambda: model_store.save_centers(folder, population_stats.centers),
        lambda: report_held_out(folder, dataset, models),
        lambda: folder.report(
            cross_validation=cv_results,
            churn_rate=churn_rate(dataset),
            segments=segments.label_clusters(matrix),
        ),
    )
    folder.publish()
    return saved_matrix


def rescore_decision_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the matrix from the current sales history using stored models, without retraining.

    Reads lines from ``data_dir`` and models from ``model_dir``, which defaults to ``data_dir``.
    """
    models = model_store.load_stored_models(spark, model_dir or data_dir)
    orders = inputs.orders(spark, data_dir)
    line_count = inputs.line_count(spark, data_dir)
    return publish_matrix(orders, models, OutputFolder(spark, output_dir), line_count)


def publish_matrix(
    orders: DataFrame, models: ScoringModels, folder: OutputFolder, row_count: int = 0
) -> DataFrame:
    """Build the matrix from ``orders`` and publish it as a new version of ``folder``."""
    version = folder.new_version()
    matrix = write_matrix(orders, models, version, row_count)
    version.publish()
    return matrix


def write_matrix(
    orders: DataFrame, models: ScoringModels, version: OutputFolder, row_count: int = 0
) -> DataFrame:
    """Build and save the matrix along with the models used to score it.

    ``row_count`` is an upper bound on the number of orders, if known.
    """

    def score_and_save() -> DataFrame:
        profiles = customer_profiles(orders, row_count=row_count)
        ltv_df = materialize(with_lifetime_value(profiles, models.lifetime))
        population_stats = decisions.compute_population_stats(ltv_df, models.centers)
        matrix = decisions.decision_matrix(ltv_df, population_stats, models.trees)
        return model_store.save_matrix(version, matrix, population_stats.ltv_median)

    return run_concurrently(
        version.spark, score_and_save, lambda: model_store.save_models(version, models)
    )[0]


def action_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's LTV and churn segments and the corresponding action."""
    return inputs.customers_with_actions(spark, data_dir).select(
        "customer_id",
        "predicted_ltv",
        "churn_probability",
        "ltv_median",
        "ltv_segment",
        "churn_segment",
        "action_code",
        "action_label",
    )


def action_matrix_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer an action, using the approximate median LTV to avoid a sort."""
    trees = model_store.stored_trees(spark, data_dir)
    ltv_df = materialize(inputs.customers_with_ltv(spark, data_dir))
    scored = decisions.with_churn_score(ltv_df, trees)
    return decisions.with_action(
        scored, approximate_median(ltv_df, "predicted_ltv")
    ).selectExpr(
        "customer_id",
        "predicted_ltv",
        "churn_probability",
        "ltv_median AS ltv_cut",
        "action_code",
    )
