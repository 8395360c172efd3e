"""Parsers for string columns. Each returns null for malformed input."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TimestampFormat(NamedTuple):
    """A Spark datetime ``pattern`` plus a ``shape`` regex, as Spark accepts any field width."""

    pattern: str
    shape: str


# Examples: "3/7/24 9:05" and "2024-03-07 09:05:00". Single-digit minutes are rejected because they
# may be truncated.
TIMESTAMP_FORMATS = {
    "mdy": TimestampFormat("M/d/yy H:mm", r"^\d\d?/\d\d?/\d\d \d\d?:\d\d\z"),
    "iso": TimestampFormat(
        "yyyy-MM-dd HH:mm:ss", r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
    ),
}
DEFAULT_DATE_FORMAT = "mdy"

# Limit the exponent because Spark's cast hangs or fails on values such as 1e-999999999.
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})? *+\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_CUSTOMER_ID_PATTERN = r"^\d+(\.0)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(expr))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half up.

    Accepts ASCII digits with an optional sign, exponent and surrounding spaces.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")


def parse_finite_double(text: Column) -> Column:
    """Parse a double, rejecting NaN, infinities and values that overflow."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(is_finite(number), number)


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer in any supported notation, such as ``5``, ``5.0`` or ``0.5e1``."""
    as_decimal = parse_decimal(text, "decimal(38,19)")
    as_long = as_decimal.try_cast("bigint")
    return F.when(
        (as_long == as_decimal) & (as_long.cast("double") == parse_finite_double(text)),
        as_long,
    )


def parse_customer_id(text: Column) -> Column:
    """Parse a numeric customer id, allowing the trailing ``.0`` that spreadsheets often add."""
    return F.when(
        text.rlike(_CUSTOMER_ID_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_invoice_time(text: Column, date_format: str = DEFAULT_DATE_FORMAT) -> Column:
    """Parse a valid timestamp in one of the ``TIMESTAMP_FORMATS``, interpreted as UTC."""
    fmt = TIMESTAMP_FORMATS[date_format]
    timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt.pattern + "X"))
    return F.when(text.rlike(fmt.shape), timestamp)


def parse_request_date(text: Column) -> Column:
    """Parse a valid year-month-day date with optional zero padding and no surrounding text."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse exactly one strict JSON object into a struct of ``fields``, rejecting trailing content.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an
    array and followed by a sentinel element holding its digest, which the input cannot forge.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _seal string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(F.get(pair, 1)["_seal"] == digest, F.get(pair, 0))

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def extract_json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
