"""Deterministic, exactly stratified train/test splits and cross-validation folds.

Customers are ordered within each class by a hash of their id and then assigned round-robin. The
ordering uses a distributed rank, so no class has to fit in a single task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.randomness import random_bits
from patronage.models import DEFAULT_SEED
from patronage.models.churn import LABEL
from patronage.operators.ranks import ranked

NUM_FOLDS = 5
TEST_FRACTION = Fraction(1, 5)


def assign_splits_and_folds(
    customers: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and a zero-based ``fold``. The rows are materialized."""
    ranked_df = ranked(
        customers, LABEL, random_bits("customer_id", seed, "deal"), "customer_id"
    ).table
    row_index = F.col("rank") - 1
    is_test = (
        row_index * test_fraction.numerator % test_fraction.denominator
        < test_fraction.numerator
    )
    assignments = {
        "split": F.when(is_test, "test").otherwise("train"),
        "fold": (row_index % num_folds).cast("int"),
    }
    return ranked_df.withColumns(assignments).drop("rank")


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the active and churned row counts."""
    return tuple(
        df.agg(*(F.count_if(F.col(LABEL) == label) for label in (0, 1))).first()
    )
