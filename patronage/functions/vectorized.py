"""Helpers for running NumPy kernels as Arrow UDFs where Spark has no built-in equivalent."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_kernel(
    kernel: Callable[..., np.ndarray],
    columns: Sequence[str],
    fields: Sequence[str] = (),
) -> Column:
    """Call ``kernel`` on Arrow batches of ``columns``, passed as float arrays with NaN for null.

    The result is a double, or a struct of doubles if the kernel returns one array per field.
    """

    @F.arrow_udf(f"struct<{double_fields(fields)}>" if fields else "double")
    def batch_kernel(*arrays: pa.Array) -> pa.Array:
        result = kernel(*(array.to_numpy(zero_copy_only=False) for array in arrays))
        return (
            pa.StructArray.from_arrays(list(result), fields)
            if fields
            else pa.array(result)
        )

    return batch_kernel(*(F.col(name).cast("double") for name in columns))


def as_matrix(batch: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a float matrix of shape (rows, columns)."""
    return np.column_stack([np.asarray(batch[name], dtype=float) for name in columns])


def double_fields(names: Sequence[str]) -> str:
    """Return a DDL schema fragment declaring the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)
