"""Save and load serving artifacts: a data directory's models, and a build's models and matrix."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from patronage.errors import ArtifactError
from patronage.functions.literals import create_local_dataframe
from patronage.functions.vectorized import double_fields
from patronage.models.churn import ChurnModels, LogisticModel, TreeEnsemble, TreeNode
from patronage.models.lifetime import (
    FitResult,
    LifetimeFitResults,
    LifetimeModels,
    PurchaseModel,
    SpendModel,
)
from patronage.models.scaling import Scaling
from patronage.models.segments import RFM_COLUMNS, ClusterCenter
from patronage.runtime import run_concurrently
from patronage.sources import files
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import (
    CHURN_TREES,
    LTV_MODELS,
    MATRIX_SCHEMA,
    SEGMENT_CENTERS,
    Table,
)

# Every scoring task holds the entire model in memory, so larger tables are rejected as invalid.
MAX_MODEL_ROWS = 100_000

PURCHASE_MODEL = "models/purchase"
SPEND_MODEL = "models/spend"
LOGISTIC_MODEL = "models/churn_logistic"
TREE_MODEL = "models/churn_trees"
CENTERS = "models/segment_centers"
DECISION_MATRIX = "decision_matrix"

_FIT_SCHEMA = (
    "customers bigint, penalty double, objective double, passes int, converged boolean,"
    " time_scale double"
)
_LOGISTIC_SCHEMA = (
    "features array<string>, means array<double>, scales array<double>, intercept double,"
    " weights array<double>"
)


class ScoringModels(NamedTuple):
    """All the models that a decision matrix is made with."""

    lifetime: LifetimeModels
    trees: TreeEnsemble
    centers: list[ClusterCenter]


def load_stored_models(spark: SparkSession, data_dir: str) -> ScoringModels:
    """Load models from the model tables in ``data_dir``, falling back to its current build."""
    loaders = (stored_lifetime_models, stored_trees, stored_centers)
    return ScoringModels(
        *run_concurrently(
            spark, *(partial(loader, spark, data_dir) for loader in loaders)
        )
    )


def save_models(folder: OutputFolder, models: ScoringModels) -> None:
    """Save pretrained models using the same directory layout as a build."""
    purchase, spend = models.lifetime
    run_concurrently(
        folder.spark,
        partial(
            _save, folder, PURCHASE_MODEL, [purchase], double_fields(purchase._fields)
        ),
        partial(_save, folder, SPEND_MODEL, [spend], double_fields(spend._fields)),
        partial(save_trees, folder, models.trees),
        partial(save_centers, folder, models.centers),
    )


def load_stored_releases(
    spark: SparkSession, data_dir: str
) -> dict[int, LifetimeModels]:
    """Load all LTV model releases, keyed by model ID. A build contains a single release."""
    if build := _find_fallback_build(spark, data_dir, LTV_MODELS):
        return {1: LifetimeModels(load_purchase_model(build), load_spend_model(build))}
    rows = _read_model_rows(spark, LTV_MODELS.path(data_dir), LTV_MODELS.schema)
    return {
        row.model_id: LifetimeModels(
            _model_from_row(PurchaseModel, row), _model_from_row(SpendModel, row)
        )
        for row in rows
    }


def stored_lifetime_models(spark: SparkSession, data_dir: str) -> LifetimeModels:
    """Load the latest LTV model release (the highest model ID)."""
    releases = load_stored_releases(spark, data_dir)
    return releases[max(releases)]


def stored_trees(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the churn tree model from ``data_dir``."""
    build = _find_fallback_build(spark, data_dir, CHURN_TREES)
    return _read_trees(
        spark, build.path(TREE_MODEL) if build else CHURN_TREES.path(data_dir)
    )


def stored_centers(spark: SparkSession, data_dir: str) -> list[ClusterCenter]:
    """Load the cluster centers from ``data_dir``."""
    build = _find_fallback_build(spark, data_dir, SEGMENT_CENTERS)
    path = build.path(CENTERS) if build else SEGMENT_CENTERS.path(data_dir)

    def parse_center(row: Row) -> ClusterCenter:
        location = tuple(row[f"{name}_center"] for name in RFM_COLUMNS)
        return ClusterCenter(
            row.cluster_id,
            location,
            tuple(row[f"{name}_scale"] for name in RFM_COLUMNS),
        )

    return sorted(
        map(parse_center, _read_model_rows(spark, path, SEGMENT_CENTERS.schema))
    )


def save_fit(folder: OutputFolder, fit: FitResult) -> DataFrame:
    """Save an LTV model with its penalty and fit diagnostics."""
    name = PURCHASE_MODEL if isinstance(fit.model, PurchaseModel) else SPEND_MODEL
    diagnostics = (
        fit.customers,
        fit.penalty,
        fit.objective,
        fit.passes,
        fit.converged,
        fit.time_scale,
    )
    schema = f"{double_fields(fit.model._fields)}, {_FIT_SCHEMA}"
    return _save(folder, name, [(*fit.model, *diagnostics)], schema)


def save_fits(folder: OutputFolder, fits: LifetimeFitResults) -> None:
    """Save the purchase model and the spend model."""
    run_concurrently(folder.spark, *(partial(save_fit, folder, fit) for fit in fits))


def load_purchase_model(folder: OutputFolder) -> PurchaseModel:
    """Load the purchase model from a build."""
    return _load_parameters(folder, PURCHASE_MODEL, PurchaseModel)


def load_spend_model(folder: OutputFolder) -> SpendModel:
    """Load the spend model from a build."""
    return _load_parameters(folder, SPEND_MODEL, SpendModel)


def save_trees(folder: OutputFolder, trees: TreeEnsemble) -> DataFrame:
    """Save boosted trees using the ``churn_trees`` table schema."""
    return _save(folder, TREE_MODEL, list(trees.nodes.values()), CHURN_TREES.schema)


def load_trees(folder: OutputFolder) -> TreeEnsemble:
    """Load the boosted trees from a build."""
    return _read_trees(folder.spark, folder.path(TREE_MODEL))


def save_logistic(folder: OutputFolder, model: LogisticModel) -> DataFrame:
    """Save a logistic model with its feature scaling parameters."""
    scaling = model.scaling
    row = (scaling.names, scaling.means, scaling.scales, model.intercept, model.weights)
    return _save(folder, LOGISTIC_MODEL, [row], _LOGISTIC_SCHEMA)


def load_logistic(folder: OutputFolder) -> LogisticModel:
    """Load the logistic model from a build."""
    row = _read_model_rows(folder.spark, folder.path(LOGISTIC_MODEL), _LOGISTIC_SCHEMA)[
        0
    ]
    scaling = Scaling(tuple(row.features), tuple(row.means), tuple(row.scales))
    return LogisticModel(scaling, row.intercept, tuple(row.weights))


def save_churn_models(folder: OutputFolder, models: ChurnModels) -> None:
    """Save the logistic baseline and the boosted trees."""
    save_logistic(folder, models.logistic)
    save_trees(folder, models.trees)


def load_churn_models(folder: OutputFolder) -> ChurnModels:
    """Load both churn models from a build."""
    return ChurnModels(load_logistic(folder), load_trees(folder))


def save_centers(folder: OutputFolder, centers: Sequence[ClusterCenter]) -> DataFrame:
    """Save cluster centers using the ``segment_centers`` table schema."""
    rows = [(center.cluster_id, *center.location, *center.scales) for center in centers]
    return _save(folder, CENTERS, rows, SEGMENT_CENTERS.schema)


def save_matrix(
    folder: OutputFolder, matrix: DataFrame, ltv_median: float | None
) -> DataFrame:
    """Save the decision matrix in place of an earlier one, and return it as stored.

    The median value is kept in the files' schema. It thus changes together with the matrix, and a
    scorer starts without sorting the customers again.
    """
    folder.replace(
        DECISION_MATRIX, matrix.withMetadata("predicted_ltv", {"median": ltv_median})
    )
    return folder.read(DECISION_MATRIX, MATRIX_SCHEMA)


class SavedMatrix(NamedTuple):
    """A readable decision matrix and its row count. The median is None if it was not saved."""

    rows: DataFrame
    customers: int
    ltv_median: float | None


def open_matrix(folder: OutputFolder) -> SavedMatrix:
    """The decision matrix that a build saved, even if it has no rows."""
    path = folder.path(DECISION_MATRIX)
    if not folder.holds(DECISION_MATRIX):
        raise ArtifactError(f"the decision matrix at {path} is missing")
    with _wrap_read_errors(f"the decision matrix at {path}"):
        metadata = {
            field.name: field.metadata
            for field in folder.spark.read.parquet(path).schema
        }
        matrix = folder.read(DECISION_MATRIX, MATRIX_SCHEMA)
        customer_count = matrix.count()
    if "predicted_ltv" not in metadata:
        raise ArtifactError(f"the decision matrix at {path} has no lifetime values")
    return SavedMatrix(matrix, customer_count, metadata["predicted_ltv"].get("median"))


def load_matrix(folder: OutputFolder) -> DataFrame:
    """The decision matrix that a build saved, which must have rows."""
    matrix = open_matrix(folder)
    if matrix.customers == 0:
        raise ArtifactError(
            f"the decision matrix at {folder.path(DECISION_MATRIX)} is empty"
        )
    return matrix.rows


def _find_fallback_build(
    spark: SparkSession, data_dir: str, table: Table
) -> OutputFolder | None:
    folder = OutputFolder(spark, data_dir)
    if folder.holds(table.file_name):
        return None
    build = folder.current()
    return build if build.holds("models") else None


@contextmanager
def _wrap_read_errors(described: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise ArtifactError(f"{described} is unreadable") from error


def _save(
    folder: OutputFolder, name: str, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    return folder.replace_small(
        name, create_local_dataframe(folder.spark, rows, schema)
    )


def _read_model_rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    if not files.exists(spark, path):
        raise ArtifactError(f"the model at {path} is missing")
    with _wrap_read_errors(f"the model at {path}"):
        rows = (
            spark.read.schema(schema).parquet(path).limit(MAX_MODEL_ROWS + 1).collect()
        )
    if not rows:
        raise ArtifactError(f"the model at {path} is empty")
    if len(rows) > MAX_MODEL_ROWS:
        raise ArtifactError(f"the model at {path} has more than {MAX_MODEL_ROWS} rows")
    if any(value is None for row in rows for value in row):
        raise ArtifactError(f"the model at {path} lacks values")
    return rows


def _model_from_row(model_cls: type, row: Row) -> PurchaseModel | SpendModel:
    model = model_cls(*(row[name] for name in model_cls._fields))
    if not all(0 < value < math.inf for value in model):
        raise ArtifactError(f"parameters must be finite and above 0: {model}")
    return model


def _load_parameters(
    folder: OutputFolder, name: str, model_cls: type
) -> PurchaseModel | SpendModel:
    rows = _read_model_rows(
        folder.spark, folder.path(name), double_fields(model_cls._fields)
    )
    return _model_from_row(model_cls, rows[0])


def _read_trees(spark: SparkSession, path: str) -> TreeEnsemble:
    trees = TreeEnsemble(
        TreeNode(*row) for row in _read_model_rows(spark, path, CHURN_TREES.schema)
    )
    if not trees.is_whole():
        raise ArtifactError(
            f"the trees at {path} lack nodes or split on an unknown feature"
        )
    return trees
