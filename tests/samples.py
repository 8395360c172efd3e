"""Test data builders. All records are synthetic, and many are intentionally invalid."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.tables import REQUEST_MESSAGES
from tests.support import Record, read_table

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
MEASURES_SCHEMA = "customer_id bigint, recency int, frequency bigint, monetary double"
FEATURES_SCHEMA = (
    "customer_id bigint, frequency double, monetary double, predicted_ltv double"
)


def make_line(**overrides: Any) -> Record:
    """Build a valid raw invoice line, with optional field overrides."""
    return {
        "invoice": "1001",
        "stock_code": "00417",
        "description": "CORK TRIVET",
        "quantity": "2",
        "invoice_date": "3/7/24 9:05",
        "price": Decimal("1.50"),
        "customer_id": 1,
        "country": "Aldmark",
        "export_day": date(2024, 3, 8),
    } | overrides


def make_request(request_id: int, **overrides: Any) -> Record:
    """Build a valid scoring request, with optional field overrides."""
    return {
        "request_id": request_id,
        "received_at": datetime(2025, 1, 1, 12, tzinfo=UTC),
        "client_address": "192.0.2.1",
        "first_purchase_date": "2020-01-01",
        "last_purchase_date": "2024-01-01",
        "total_orders": 5,
        "total_spent": 250.0,
    } | overrides


def make_export_file(file_id: int, text: str) -> Record:
    """Build an ``export_files`` row from CSV text."""
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "received_at": datetime(2025, 3, 1, tzinfo=UTC),
        "csv_bytes": text.encode("latin-1"),
    }


def body(
    first: str = '"2020-01-01"', orders: Any = 5, spent: Any = 250, more: str = ""
) -> str:
    """Build a JSON request body, interpolating values without quoting or escaping."""
    return (
        f'{{"first_purchase_date":{first},"last_purchase_date":"2024-01-01",'
        f'"total_orders":{orders},"total_spent":{spent}{more}}}'
    )


def make_edge_case_messages(data_dir: str) -> list[Record]:
    """Return the messages in ``data_dir`` plus two copies of each edge-case message."""
    valid_body = body()
    suffixes = (
        "\t",
        "x",
        "]",
        "}",
        valid_body,
        f",{valid_body}",
        f",{valid_body}]",
        ',{"_seal":""}]',
    )
    extra_fields = (
        ",",
        ',"a":1,"a":{"b":1,"b":2}',
        ',"a":NaN',
        ',"a":"\n"',
        ',"_seal":[1]',
    )
    dates = ("20200101", "null", "true", '["x"]', '""', '"7"', '"é\\n"')
    integral_orders = ("5.0", '"5"', '"5.0"', "5e0", "-0", 2**63 - 1, -(2**63))
    invalid_orders = ("5.5", '"many"', "05", 2**63, "true", "[5]", '""', "1e-30")
    amounts = ('"2.5e2"', "-1", "NaN", '"NaN"', '"Infinity"', "1e999", '"1d"', "{}")
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            "{}",
            valid_body[:-1],
            f" \n{valid_body}",
            f"[{valid_body}]",
            json.dumps(valid_body),
        ),
        valid_body.replace('"', "'"),
        valid_body.replace("total_orders", "TOTAL_ORDERS"),
        valid_body.replace("total_spent", "total_\\u0073pent"),
        *(valid_body + suffix for suffix in suffixes),
        *(body(more=extra) for extra in extra_fields),
        *(body(first=first_date) for first_date in dates),
        *(body(orders=orders) for orders in integral_orders + invalid_orders),
        *(body(spent=amount) for amount in amounts),
    ]
    messages = read_table(data_dir, REQUEST_MESSAGES)
    edge_cases = [
        messages[0] | {"message_id": -i, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return edge_cases + messages + edge_cases


def make_labelled_customers(
    spark: SparkSession, num_active: int, num_churned: int
) -> DataFrame:
    """Build a labelled DataFrame with the given numbers of active and churned customers."""
    ids_df = spark.range(num_active + num_churned)
    return ids_df.selectExpr("id AS customer_id", f"int(id >= {num_active}) AS churned")
