"""Churn classification metrics. Use ``by`` columns to get one result per model or fold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.actions import RISK_THRESHOLD
from patronage.models.churn import LABEL
from patronage.operators.ranks import with_running_total
from patronage.runtime import materialize

MAX_AUC_ERROR = 0.005

_SCORE_BINS = 10_000
_CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def confusion_counts(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts, with churn as the positive class."""
    predicted = F.col(score) > RISK_THRESHOLD
    churned = F.col(LABEL) == 1
    cases = (
        predicted & churned,
        predicted & ~churned,
        ~predicted & churned,
        ~predicted & ~churned,
    )
    counts = (
        F.count_if(case).alias(name) for name, case in zip(_CONFUSION_COLUMNS, cases)
    )
    return scored.groupBy(*by).agg(*counts)


def classification_report(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and per-class, macro and weighted precision, recall and F1. 0/0 gives 0."""
    counts = confusion_counts(scored, score, by)
    tp, fp, fn, tn = map(F.col, _CONFUSION_COLUMNS)
    active, churned = tn + fp, tp + fn
    total = active + churned

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        f1 = _safe_ratio(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        return [
            _safe_ratio(true_pos, true_pos + false_pos),
            _safe_ratio(true_pos, true_pos + false_neg),
            f1,
        ]

    active_metrics = compute_metrics(tn, fn, fp)
    churned_metrics = compute_metrics(tp, fp, fn)
    pairs = list(zip(active_metrics, churned_metrics))
    entries = {
        "0": [*active_metrics, active],
        "1": [*churned_metrics, churned],
        "accuracy": [*(_safe_ratio(tp + tn, total) for _ in pairs), total],
        "macro avg": [*((a + c) / 2 for a, c in pairs), total],
        "weighted avg": [
            *(_safe_ratio(a * active + c * churned, total) for a, c in pairs),
            total,
        ],
    }
    stack_args = (
        expr for entry, values in entries.items() for expr in (F.lit(entry), *values)
    )
    report = F.stack(F.lit(len(entries)), *stack_args)
    return counts.select(
        *by, report.alias("entry", "precision", "recall", "f1", "support")
    )


def summary_metrics(scored: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Return confusion matrix counts, accuracy, churn recall and ROC AUC for each group."""
    counts = confusion_counts(scored, score, by)
    tp, fp, fn, tn = map(F.col, _CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    return counts.join(roc_auc(scored, score, by), list(by)).select(
        *by,
        total.alias("test_customers"),
        *_CONFUSION_COLUMNS,
        _safe_ratio(tp + tn, total).alias("accuracy"),
        _safe_ratio(tp, tp + fn).alias("churn_recall"),
        "roc_auc",
    )


def roc_auc(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of churned-active pairs that are ranked correctly.

    Ties count as half, and the AUC is null if either class is empty. To avoid a cross join, the
    churned count at each score is multiplied by the running total of lower-scored active customers.
    """
    counts = scored.groupBy(*by, score).agg(*_class_counts())
    cumulative = with_running_total(
        counts, "negatives_so_far", F.col("negatives"), by, [score]
    )
    return cumulative.groupBy(*by).agg(*_roc_auc_aggregates())


def approximate_roc_auc(
    scored: DataFrame, score: str, max_error: float = MAX_AUC_ERROR
) -> DataFrame:
    """Estimate ROC AUC to within ``max_error`` using a fixed-width histogram of probabilities.

    Only pairs in the same bin can be misranked. Falls back to the exact AUC if there are too many.
    """
    bins = scored.groupBy(F.floor(F.col(score) * _SCORE_BINS).alias("bin"))
    counts = bins.agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
    # The unpartitioned window is safe because it holds only one row per bin.
    cumulative = counts.withColumn(
        "negatives_so_far", F.sum("negatives").over(Window.orderBy("bin"))
    )
    error_bound = _pair_fraction(F.when(F.col("mixed"), F.col("negatives") / 2)).alias(
        "doubt"
    )
    estimate = materialize(cumulative.agg(*_roc_auc_aggregates(), error_bound))
    if (estimate.first().doubt or 0) > max_error:
        return roc_auc(scored, score)
    return estimate.drop("doubt")


def _class_counts() -> tuple[Column, Column]:
    churned = F.col(LABEL) == 1
    return F.count_if(churned).alias("positives"), F.count_if(~churned).alias(
        "negatives"
    )


def _roc_auc_aggregates() -> list[Column]:
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("positives", "negatives")
    )
    return [*totals, _pair_fraction(negatives_below).alias("roc_auc")]


def _pair_fraction(negatives_per_positive: Column) -> Column:
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("positives") * negatives_per_positive), total_pairs)


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))
