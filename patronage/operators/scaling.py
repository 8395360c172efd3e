"""Standardise features so that none dominates because of its scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.scaling import Scaling


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute each column's mean and population standard deviation. Constant columns scale to 0."""

    def compute_mean_and_scale(name: str) -> Column:
        standard_params = F.array(F.avg(name), F.stddev_pop(name))
        constant_params = F.array(F.zeroifnull(F.min(name)).cast("double"), F.lit(1.0))
        return F.when(F.min(name) < F.max(name), standard_params).otherwise(
            constant_params
        )

    means, scales = zip(*df.agg(*map(compute_mean_and_scale, columns)).first())
    return Scaling(tuple(columns), means, scales)
