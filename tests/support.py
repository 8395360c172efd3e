"""Helpers for building small test tables and comparing results row by row."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources.tables import Table
from patronage.statements import duckdb_statements

Record = dict[str, Any]

STATEMENTS = duckdb_statements()


def make_arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from records using a Spark DDL schema."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_input_df(
    spark: SparkSession, table: Table, records: Iterable[Record]
) -> DataFrame:
    """Build a DataFrame from records using an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table.schema, records))


def write_table(data_dir: Path, table: Table, records: Iterable[Record]) -> str:
    """Write records as a Parquet input table and return the data directory."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, records), table.path(str(data_dir)))
    return str(data_dir)


def read_table(data_dir: str, table: Table) -> list[Record]:
    """Read an input table as a list of records."""
    return pq.read_table(table.path(data_dir)).to_pylist()


def collect_records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame as records, converting timestamps to naive UTC."""

    def to_naive_utc(value: Any) -> Any:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    rows = df.toArrow().to_pylist()
    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def column(df: DataFrame, name: str, by: str = "customer_id") -> list[Any]:
    """Return the values of column `name`, sorted by column `by`."""
    return [row[name] for row in sorted(collect_records(df), key=lambda row: row[by])]


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict[Any, Any]:
    """Collect two columns as a dict mapping `key_col` to `value_col`."""
    return dict(df.select(key_col, value_col).collect())


def select_columns(records: Iterable[Record], *names: str) -> list[Record]:
    """Return the records with only the given columns."""
    return [{name: record[name] for name in names} for record in records]


def run_reference_sql(name: str, data_dir: str) -> list[Record]:
    """Run a job's reference SQL against a data directory and return the rows."""
    return run_duckdb_query(STATEMENTS[name], data_dir)


def run_duckdb_query(query: str, data_dir: str) -> list[Record]:
    """Run a DuckDB query against the Parquet files in a data directory and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    result: DataFrame | Sequence[Record], expected: Sequence[Record]
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats to nine digits."""
    actual = collect_records(result) if isinstance(result, DataFrame) else result
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _sort_key(record: Record) -> tuple:
    non_floats = [
        str(value) for value in record.values() if not isinstance(value, float)
    ]
    return non_floats, [
        round(value, 6) for value in record.values() if isinstance(value, float)
    ]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
