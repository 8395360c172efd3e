"""Shared Spark session and test data fixtures."""

import os
import random
import shutil
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from patronage.plans import inputs
from patronage.runtime import materialize
from patronage.session import build_session
from patronage.sources import tables
from tests.samples import make_line, make_request
from tests.support import Record, read_table, write_table

MODEL_TABLES = (tables.LTV_MODELS, tables.CHURN_TREES, tables.SEGMENT_CENTERS)

EDGE_CASE_LINES = [
    make_line(),
    make_line(quantity="2.0"),
    make_line(invoice_date="03/07/24 09:05"),
    make_line(invoice_date="3/8/24 0:00"),
    make_line(description="", country="", stock_code=""),
    make_line(customer_id=-2, invoice=None),
    make_line(customer_id=2**62 + 1, quantity="0.0005", price=Decimal("0.01")),
    make_line(customer_id=3, quantity="0.0004"),
    make_line(customer_id=3, invoice_date="2/30/24 9:05"),
    make_line(customer_id=3, invoice_date="2/30/24 9:05"),
    *(make_line(customer_id=customer_id) for customer_id in range(10, 20)),
]
MIDNIGHT = datetime(2025, 3, 9, tzinfo=UTC)
EDGE_CASE_REQUESTS = [
    *(
        make_request(-number, client_address=None, received_at=MIDNIGHT)
        for number in range(1, 150)
    ),
    make_request(
        -200,
        first_purchase_date="2025-1-1",
        last_purchase_date="2025-01-01",
        total_spent=0.0,
    ),
    make_request(-201, total_orders=400),
]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def written(spark: SparkSession, output_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads a table under ``output_dir``."""
    return lambda name: spark.read.parquet(f"{output_dir}/{name}")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the data folder with about 150 customers."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the data folder with about 1,500 customers."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(make_data_dir: Callable, tiny_dir: str) -> str:
    """Build a dirty dataset of about 150 customers."""
    return make_data_dir(make_dirty_tables(tiny_dir))


@pytest.fixture(scope="session")
def data_dir(make_data_dir: Callable, small_dir: str) -> str:
    """Build a dirty dataset of about 1,500 customers, enough to evaluate a trained model."""
    return make_data_dir(make_dirty_tables(small_dir))


@pytest.fixture(scope="session")
def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles and lifetime values of the customers in ``data_dir``."""
    return materialize(inputs.customers_with_ltv(spark, data_dir))


@pytest.fixture(scope="session")
def make_data_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, tiny_dir: str
) -> Callable[[dict[tables.Table, list[Record]]], str]:
    """Return a factory that builds a data folder from the given tables and the stored models."""

    def build_data_dir(records_by_table: dict[tables.Table, list[Record]]) -> str:
        folder = tmp_path_factory.mktemp("data")
        for table in MODEL_TABLES:
            shutil.copyfile(table.path(tiny_dir), table.path(str(folder)))
        for table, records in records_by_table.items():
            write_table(folder, table, records)
        return str(folder)

    return build_data_dir


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_dirty_tables(source_dir: str) -> dict[tables.Table, list[Record]]:
    """Load tables from ``source_dir`` and inject synthetic edge cases, nulls and duplicates.

    To simulate skew, about a third of each table consists of duplicates of a single row.
    """
    rng = random.Random(7)

    def make_dirty_records(
        table: tables.Table, extra_records: list[Record]
    ) -> list[Record]:
        records = read_table(source_dir, table)
        for record in records:
            for name in sorted(
                record.keys() - {"export_day", "received_at", table.delivery_id}
            ):
                record[name] = None if rng.random() < 0.02 else record[name]
        records = extra_records + records
        if table.delivery_id:
            records = list(
                {record[table.delivery_id]: record for record in records}.values()
            )
        records += rng.sample(records, len(records) // 10) + records[:1] * (
            len(records) // 2
        )
        return rng.sample(records, len(records))

    edge_cases = {
        tables.INVOICE_LINES: EDGE_CASE_LINES,
        tables.SCORE_REQUESTS: EDGE_CASE_REQUESTS,
        tables.LOOKUP_REQUESTS: [],
        tables.REQUEST_MESSAGES: [],
    }
    return {
        table: make_dirty_records(table, records)
        for table, records in edge_cases.items()
    }
