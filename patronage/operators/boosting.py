"""Train gradient-boosted churn trees with MLlib.

Boosting scans its input once per level of every tree and only uses each feature's quantile bin.
Rows are therefore binned up front, and identical rows are aggregated into one weighted row. The
hundreds of passes then scan a table whose size is bounded by the bin count, not the customer count.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import DEFAULT_SEED
from patronage.models.churn import FEATURES, LABEL, LEAF, TreeEnsemble, TreeNode
from patronage.operators.quantiles import exact_quantiles
from patronage.runtime import materialize, scratch_folder

_BinEdges = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting with log loss."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    seed: int = DEFAULT_SEED


DEFAULT_BOOSTING_CONFIG = BoostingConfig()


def fit_boosted_trees(
    df: DataFrame, config: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> TreeEnsemble:
    """Fit a gradient-boosted churn classifier and return it as a ``TreeEnsemble`` for storage."""
    edges = _bin_edges(df, config.bins)
    estimator = GBTClassifier(
        labelCol=LABEL,
        weightCol="count",
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        maxBins=config.bins,
        seed=config.seed,
    )
    model = estimator.fit(materialize(_aggregate_binned_rows(df, edges)))
    return _to_tree_ensemble(df.sparkSession, model, edges)


def _bin_edges(df: DataFrame, num_bins: int) -> _BinEdges:
    """Compute bin edges just above each quantile, so rounding cannot change a customer's bin."""
    keyed = df.withColumn("origin", F.spark_partition_id())
    return {
        name: sorted(
            {
                edge.last_value + 1e-6 * (1 + abs(edge.last_value))
                for edge in edges[1:-1]
            }
        )
        for name, edges in exact_quantiles(
            keyed, FEATURES, num_bins, key="origin"
        ).items()
    }


def _aggregate_binned_rows(df: DataFrame, edges: _BinEdges) -> DataFrame:
    bin_cols = [f"{name}_bin" for name in FEATURES]
    splits = [[-math.inf, *edges[name], math.inf] for name in FEATURES]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(FEATURES), outputCols=bin_cols
    )
    bin_counts = bucketizer.transform(df).groupBy(*bin_cols, LABEL).count()
    # Sort so that floating-point sums, and therefore tie-breaks between splits, are deterministic.
    ordered = bin_counts.sortWithinPartitions(*bin_cols, LABEL)
    return ordered.select(
        array_to_vector(F.array(*bin_cols)).alias("features"), LABEL, "count"
    )


def _to_tree_ensemble(
    spark: SparkSession, model: GBTClassificationModel, edges: _BinEdges
) -> TreeEnsemble:
    """Convert an MLlib model via its saved files, since PySpark does not expose the tree nodes."""
    path = scratch_folder(spark)
    model.save(path)
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    saved_nodes = {(row.treeID, row.id): row for row in rows}
    node_ids = {key: index for index, key in enumerate(sorted(saved_nodes))}
    # MLlib's tree outputs sum to half the log-odds.
    weights = [2 * weight for weight in model.treeWeights]

    def traverse(tree: int, node: int, depth: int) -> Iterator[TreeNode]:
        row = saved_nodes[tree, node]
        node_id = node_ids[tree, node]
        value = weights[tree] * row.prediction
        cover = row.impurityStats[0]
        if row.leftChild < 0:
            yield TreeNode(
                node_id, tree, depth, LEAF, 0.0, node_id, node_id, value, cover
            )
            return
        feature = FEATURES[row.split.featureIndex]
        threshold = edges[feature][math.floor(row.split.leftCategoriesOrThreshold[0])]
        yes_id = node_ids[tree, row.leftChild]
        no_id = node_ids[tree, row.rightChild]
        yield TreeNode(
            node_id, tree, depth, feature, threshold, yes_id, no_id, 0.0, cover
        )
        yield from traverse(tree, row.leftChild, depth + 1)
        yield from traverse(tree, row.rightChild, depth + 1)

    return TreeEnsemble(
        node for tree in range(len(weights)) for node in traverse(tree, 0, 0)
    )
