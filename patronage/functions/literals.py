"""Helpers for converting small Python collections to Spark literals and DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_lookup(key: Column | str, mapping: Mapping[Any, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast("string")
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return map_col[F.col(key) if isinstance(key, str) else key]


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build a constant array of numbers, or of structs given as dictionaries.

    The values are not inlined in the generated code, so rerunning a plan with different values
    reuses its compiled stages.
    """
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from rows held on the driver, such as model parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
