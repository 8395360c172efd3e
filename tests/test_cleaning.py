"""Tests for the individual data cleaning rules."""

from datetime import datetime
from decimal import Decimal

from patronage.operators import cleaning
from patronage.plans import ingest
from patronage.sources.tables import INVOICE_LINES
from tests.samples import make_line
from tests.support import column, make_input_df, collect_as_map, collect_records

# (field, values to test, expected rejection reason or None if the values are valid)
FIELD_VALUE_CASES = [
    (
        "quantity",
        [None, "", "0", "-3", "NaN", "Infinity", "1,200", "6 pcs", "1d"],
        "quantity",
    ),
    ("quantity", ["0.0004", "1e9", "1e-999999999", "1e999999999"], "quantity"),
    (
        "quantity",
        ["１２", "１２３", "٣", "\x016", "6\x00", "6.00000\x00", "\t6", "6\n"],
        "quantity",
    ),
    ("quantity", [" 6", "12 ", "+4", "1e1", ".5", "0.0005", "999999999.999"], None),
    ("price", [None, Decimal(0), Decimal(-1)], "price"),
    ("stock_code", ["post", "Bank Charges", "m", "C2"], "junk_code"),
    ("stock_code", [None, "GIFT_0001", " gift_1", "gifts", "POST ", "POSTER"], None),
    ("invoice_date", [None, "", "2/29/23 9:05", "3/7/24 24:00", "3/7/24 9:60"], "date"),
    (
        "invoice_date",
        ["3/7/24", "3/7/2024 9:05", "13/1/24 9:05", "3/7/24 9:05:00"],
        "date",
    ),
    ("invoice_date", ["2024-03-07 09:05", "3/7/24 9:05 PM"], "date"),
    (
        "invoice_date",
        ["003/0007/24 009:005", "3/7/24 9:5", "3/7/24 9:05\n", "٣/7/24 9:05"],
        "date",
    ),
    ("invoice_date", ["2/29/24 0:00", "03/07/24 09:05", "12/31/99 23:59"], None),
]
CASES = [
    *(
        ({field: value}, reason)
        for field, values, reason in FIELD_VALUE_CASES
        for value in values
    ),
    ({"customer_id": None, "quantity": "abc"}, "customer"),
    ({"price": None, "stock_code": "M"}, "price"),
    ({"stock_code": "gift_0001", "invoice_date": None}, "gift_prefix"),
    ({"invoice": None, "description": None}, None),
]


def test_rejection_reason_is_first_failed_rule(spark):
    raw_df = make_input_df(
        spark,
        INVOICE_LINES,
        [make_line(country=str(case), **case) for case, _ in CASES],
    )

    rejected = collect_as_map(cleaning.rejected_lines(raw_df), "country", "reason")
    accepted = {
        row["country"]: None for row in collect_records(cleaning.clean_lines(raw_df))
    }

    assert not rejected.keys() & accepted.keys()
    assert rejected | accepted == {str(case): reason for case, reason in CASES}


def test_deduplication_compares_quantity_numerically_and_text_exactly(spark):
    duplicates = [make_line(), make_line(quantity="2.0"), make_line(quantity=" +2")] + [
        make_line(country=None)
    ] * 2
    distinct_lines = [
        make_line(description="cork trivet"),
        make_line(invoice_date="03/07/24 09:05"),
    ]
    assert (
        cleaning.clean_lines(
            make_input_df(spark, INVOICE_LINES, duplicates + distinct_lines)
        ).count()
        == 4
    )


def test_timestamps_parse_as_utc_in_2000s_even_in_dst_gap(spark):
    lines = [
        make_line(invoice_date="3/10/24 2:30"),
        make_line(invoice_date="1/2/99 3:04"),
    ]
    clean_df = cleaning.clean_lines(make_input_df(spark, INVOICE_LINES, lines))
    timestamps = column(clean_df, "invoice_date", by="invoice_date")
    assert timestamps == [datetime(2024, 3, 10, 2, 30), datetime(2099, 1, 2, 3, 4)]


def test_applies_custom_cleaning_rules(spark):
    rules = cleaning.CleaningRules(("fee",), "V-", "iso")
    iso_line = make_line(invoice_date="2024-03-07 09:05:00")
    lines = [
        make_line(),
        *(iso_line | {"stock_code": code} for code in ("FEE", "V-1", "POST")),
    ]
    clean_df = cleaning.clean_lines(make_input_df(spark, INVOICE_LINES, lines), rules)
    assert column(clean_df, "stock_code") == ["POST"]


def test_cleaning_job_overwrites_lines_quarantine_and_counts(
    spark, tiny_dir, make_data_dir, output_dir, written
):
    ingest.clean_transactions(spark, tiny_dir, output_dir)
    data_dir = make_data_dir(
        {INVOICE_LINES: [make_line(), make_line(invoice_date="########")]}
    )
    ingest.clean_transactions(spark, data_dir, output_dir)

    assert column(written("lines/status=clean"), "total_price") == [3]
    assert column(written("lines/status=quarantined"), "date_text") == ["########"]
    assert collect_records(written("reports/cleaning")) == [
        {"clean_lines": 1, "quarantined_lines": 1}
    ]
