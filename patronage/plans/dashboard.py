"""Retention dashboard jobs. Standalone reports compute only the matrix columns they need."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import dashboard, segments
from patronage.plans import inputs
from patronage.plans.decisions import rescore_decision_matrix
from patronage.sources.model_store import load_matrix, stored_centers
from patronage.sources.outputs import OutputFolder


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment for the segment chart."""
    centers = stored_centers(spark, data_dir)
    return dashboard.segment_counts(
        segments.assign_segments(inputs.profiles(spark, data_dir), centers)
    )


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per recommended action for the action chart."""
    return dashboard.action_counts(inputs.customers_with_actions(spark, data_dir))


def retain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-value customers likely to churn, for priority outreach."""
    return dashboard.retain_list(_load_segmented_recommendations(spark, data_dir))


def value_by_segment_and_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and churn risk by segment and action to show where revenue is at risk."""
    return dashboard.value_by_segment_and_action(
        _load_segmented_recommendations(spark, data_dir)
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the decision matrix, then write its KPIs, chart data and retention targets."""
    output_folder = OutputFolder(spark, output_dir)
    return _publish(
        rescore_decision_matrix(spark, data_dir, output_folder.root),
        output_folder.current(),
    )


def publish_dashboard(spark: SparkSession, build_dir: str) -> DataFrame:
    """Write a saved build's KPIs, chart data and retention targets next to its decision matrix."""
    build_folder = OutputFolder(spark, build_dir).current()
    return _publish(load_matrix(build_folder), build_folder)


def _publish(matrix: DataFrame, output_folder: OutputFolder) -> DataFrame:
    return output_folder.report(
        key_figures=dashboard.retention_kpis(matrix),
        segment_counts=dashboard.segment_counts(matrix),
        action_counts=dashboard.action_counts(matrix),
        retain_list=dashboard.retain_list(matrix),
    )[0]


def _load_segmented_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = stored_centers(spark, data_dir)
    return segments.assign_segments(
        inputs.customers_with_actions(spark, data_dir), centers
    )
