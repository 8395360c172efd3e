"""Initialize serving from a build directory or from the models stored in a data directory."""

import logging
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import ArtifactError
from patronage.functions.literals import create_local_dataframe
from patronage.models.churn import TreeEnsemble
from patronage.models.lifetime import LifetimeModels
from patronage.operators.lifetime import with_lifetime_value
from patronage.operators.quantiles import exact_median
from patronage.operators.scoring import Scorer
from patronage.plans import inputs
from patronage.plans.decisions import rescore_decision_matrix
from patronage.runtime import run_concurrently, materialize
from patronage.sources import model_store
from patronage.sources.model_store import SavedMatrix
from patronage.sources.outputs import OutputFolder

CACHED_LTV_MEDIAN = "ltv_median"

_HEALTH_SCHEMA = (
    "status string, models_loaded boolean, using_ltv_fallback boolean, failed_parts string,"
    " load_errors string, customers bigint, ltv_median double"
)

logger = logging.getLogger(__name__)


class LoadedBuild(NamedTuple):
    """A build's loaded artifacts, with an error message for each one that failed to load."""

    trees: TreeEnsemble | None
    matrix: SavedMatrix | None
    lifetime: LifetimeModels | None
    errors: dict[str, str]

    @property
    def ready(self) -> bool:
        """Whether requests can be served, which requires the tree model and a non-empty matrix."""
        return (
            self.trees is not None
            and self.matrix is not None
            and self.matrix.customers > 0
        )

    def health(self, spark: SparkSession) -> DataFrame:
        """Return a single-row health report with readiness, fallback status and load errors."""
        status_fields = (
            "ok" if self.ready else "degraded",
            self.ready,
            self.lifetime is None,
        )
        load_errors = "\n".join(
            f"{name}: {message}" for name, message in self.errors.items()
        )
        _, customer_count, median = self.matrix or (None, 0, None)
        row = (
            *status_fields,
            ",".join(self.errors),
            load_errors,
            customer_count,
            median or 0.0,
        )
        return create_local_dataframe(spark, [row], _HEALTH_SCHEMA)

    def require_scorer(self) -> Scorer:
        """Return a scorer, or raise ``ArtifactError`` explaining why the build is not ready."""
        if not self.ready:
            reasons = "; ".join(self.errors.values()) or "the decision matrix is empty"
            raise ArtifactError(f"cannot score: {reasons}")
        return Scorer(self.trees, self.matrix.ltv_median, self.lifetime)


def load_build(folder: OutputFolder) -> LoadedBuild:
    """Load the artifacts of the current build in ``folder``, recording any load failures.

    The artifacts are the churn ``model``, the ``decision_matrix``, and the purchase and spend
    models, which are named after their fitters: ``bgf`` for BG/NBD and ``ggf`` for Gamma-Gamma.
    """
    build, errors = folder.current(), {}
    loaders = {
        "model": model_store.load_trees,
        "decision_matrix": _matrix_with_median,
        "bgf": model_store.load_purchase_model,
        "ggf": model_store.load_spend_model,
    }

    def try_load_artifact(name: str) -> Any:
        try:
            return loaders[name](build)
        except ArtifactError as error:
            logger.warning("%s", error)
            errors[name] = str(error)
            return None

    load_steps = (partial(try_load_artifact, name) for name in loaders)
    trees, matrix, purchase, spend = run_concurrently(build.spark, *load_steps)
    lifetime = LifetimeModels(purchase, spend) if purchase and spend else None
    ordered_errors = {name: errors[name] for name in loaders if name in errors}
    return LoadedBuild(trees, matrix, lifetime, ordered_errors)


def start_scorer(folder: OutputFolder, data_dir: str, build_dir: str | None) -> Scorer:
    """Load a scorer from a build, reporting its health to ``folder``, or else from ``data_dir``."""
    if build_dir is None:
        return load_stored_scorer(folder.spark, data_dir)
    loaded_build = load_build(OutputFolder(folder.spark, build_dir))
    folder.report(health=loaded_build.health(folder.spark))
    return loaded_build.require_scorer()


def load_stored_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Create a scorer from the models in ``data_dir`` and its customers' median predicted LTV."""
    trees = model_store.stored_trees(spark, data_dir)
    lifetime = model_store.stored_lifetime_models(spark, data_dir)
    profiles_with_ltv = with_lifetime_value(inputs.profiles(spark, data_dir), lifetime)
    ltv_df = materialize(profiles_with_ltv.select("customer_id", "predicted_ltv"))
    median = exact_median(ltv_df, "predicted_ltv")
    if median is None:
        raise ArtifactError(
            f"cannot score: {data_dir} has no customers to compare a value with"
        )
    return Scorer(trees, median, lifetime)


def resume_scorer(folder: OutputFolder, data_dir: str, build_dir: str | None) -> Scorer:
    """Like ``start_scorer``, but cache the median LTV computed from ``data_dir`` in ``folder``.

    This lets a restarted stream reuse the same LTV threshold without rereading the history.
    """
    if build_dir is not None:
        return start_scorer(folder, data_dir, build_dir)
    spark, schema = folder.spark, "ltv_median double"
    if folder.holds(CACHED_LTV_MEDIAN) and (
        row := folder.read(CACHED_LTV_MEDIAN, schema).first()
    ):
        lifetime = model_store.stored_lifetime_models(spark, data_dir)
        return Scorer(
            model_store.stored_trees(spark, data_dir), row.ltv_median, lifetime
        )
    scorer = load_stored_scorer(spark, data_dir)
    folder.replace_small(
        CACHED_LTV_MEDIAN, create_local_dataframe(spark, [(scorer.ltv_median,)], schema)
    )
    return scorer


def start_lookups(
    folder: OutputFolder, data_dir: str, build_dir: str | None
) -> tuple[DataFrame, TreeEnsemble]:
    """Load a build's matrix and tree model, or rescore with stored trees if no build is given."""
    if build_dir is None:
        matrix = rescore_decision_matrix(folder.spark, data_dir, folder.root)
        return matrix, model_store.stored_trees(folder.spark, data_dir)
    build = OutputFolder(folder.spark, build_dir).current()
    return model_store.load_matrix(build), model_store.load_trees(build)


def resume_lookups(
    folder: OutputFolder, data_dir: str, build_dir: str | None
) -> tuple[DataFrame, TreeEnsemble]:
    """Like ``start_lookups``, but skip rescoring if ``folder`` already has a published matrix."""
    if build_dir is None and (build := next(folder.published(), None)):
        return model_store.open_matrix(build).rows, model_store.load_trees(build)
    return start_lookups(folder, data_dir, build_dir)


def _matrix_with_median(build: OutputFolder) -> SavedMatrix:
    matrix = model_store.open_matrix(build)
    if matrix.ltv_median is None and matrix.customers:
        return matrix._replace(ltv_median=exact_median(matrix.rows, "predicted_ltv"))
    return matrix if matrix.customers else matrix._replace(ltv_median=None)
