"""Parse and validate scoring requests for new customers, and derive purchase history features.

Each request is evaluated as of the UTC date it was received, so responses are reproducible.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.parsing import (
    is_finite,
    extract_json_string,
    evaluate_once,
    parse_finite_double,
    parse_json_object,
    parse_request_date,
    parse_long,
)
from patronage.functions.times import utc_date

REQUEST_FIELDS = (
    "first_purchase_date",
    "last_purchase_date",
    "total_orders",
    "total_spent",
)

# Error messages returned to the caller, in validation order.
INVALID_REQUEST = "invalid request"
BAD_DATE_FORMAT = "Dates must be in YYYY-MM-DD format"
DATES_OUT_OF_ORDER = "last_purchase_date cannot be before first_purchase_date"
FUTURE_PURCHASE = "last_purchase_date cannot be in the future"
NO_ORDERS = "total_orders must be greater than 0"
NEGATIVE_SPEND = "total_spent cannot be negative"

_BODY_FIELDS = (
    "first_purchase_date variant, last_purchase_date variant,"
    " total_orders string, total_spent string"
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` into request fields, all null unless ``well_formed`` is true."""
    body = F.col("_body")
    fields = F.struct(
        extract_json_string(body.first_purchase_date).alias("first_purchase_date"),
        extract_json_string(body.last_purchase_date).alias("last_purchase_date"),
        parse_long(body.total_orders).alias("total_orders"),
        parse_finite_double(body.total_spent).alias("total_spent"),
    )
    parsed_df = (
        messages.withColumn(
            "_body", evaluate_once(parse_json_object(F.col("payload"), _BODY_FIELDS))
        )
        .select(*messages.columns, F.inline(F.array(fields)))
        .withColumn("well_formed", _has_required_fields())
    )
    well_formed = F.col("well_formed")
    return parsed_df.withColumns(
        {name: F.when(well_formed, F.col(name)) for name in REQUEST_FIELDS}
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Add the first validation failure as ``error``, and model features for valid requests."""
    first_date = F.col("_first")
    last_date = F.col("_last")
    as_of_date = utc_date("received_at")
    error = (
        F.when(
            ~_has_required_fields() | ~is_finite(F.col("total_spent")), INVALID_REQUEST
        )
        .when(first_date.isNull() | last_date.isNull(), BAD_DATE_FORMAT)
        .when(last_date < first_date, DATES_OUT_OF_ORDER)
        .when(last_date > as_of_date, FUTURE_PURCHASE)
        .when(F.col("total_orders") <= 0, NO_ORDERS)
        .when(F.col("total_spent") < 0, NEGATIVE_SPEND)
    )
    features = {
        "frequency": F.col("total_orders"),
        "monetary": F.col("total_spent"),
        "repeat_recency": F.datediff(last_date, first_date),
        "age_days": F.datediff(as_of_date, first_date),
    }
    validated_df = (
        requests.withColumn("_first", parse_request_date(F.col("first_purchase_date")))
        .withColumn("_last", parse_request_date(F.col("last_purchase_date")))
        .withColumn("error", evaluate_once(error))
        .withColumns(
            {name: F.when(F.isnull("error"), value) for name, value in features.items()}
        )
    )
    return with_request_features(validated_df.drop("_first", "_last"))


def with_request_features(totals_df: DataFrame) -> DataFrame:
    """Add ``repeat_count`` and ``mean_value``.

    Requests only provide totals, so every order counts as a purchase and is included in the mean.
    """
    order_count = F.col("frequency")
    total_spend = F.col("monetary")
    return totals_df.withColumns(
        {"repeat_count": order_count - 1, "mean_value": total_spend / order_count}
    )


def _has_required_fields() -> Column:
    return reduce(operator.and_, map(F.isnotnull, REQUEST_FIELDS))
