"""Tests that CSV export parsing matches Python's csv module and that clean lines round-trip."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from patronage.plans import ingest
from patronage.sources import csv_pieces, exports
from patronage.sources.tables import EXPORT_FILES, INVOICE_LINES, LINE_FIELDS
from tests import by_hand
from tests.samples import HEADER, make_export_file
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_as_map,
    select_columns,
    read_table,
    collect_records,
    run_reference_sql,
)

ALTERNATE_HEADER = HEADER.replace("Customer ID", "CustomerID")
TIME = "3/1/25 8:49"

# Synthetic exports, deliberately malformed.
EDGE_CASE_EXPORTS = [
    "",
    HEADER,
    f"{ALTERNATE_HEADER}\r\n1,007,CRÈME,2,{TIME},2.555,12.0,Aldmark\r\n\r\n",
    f'{HEADER}\n\n2,A,"two\r\nlines, and ""quotes""",1,{TIME},1,13, Aldmark \n3,B\n,,,,,,,\n',
    f'{HEADER}\n4,C,back\\,1,{TIME},NaN,-4,X\n5,C,"end\\",1,{TIME},1e1,14.5,""',
    f"{HEADER}\n6,C,LAMP, BOXED,1,{TIME},1,15,X\n7,C,LAMP,1,{TIME},1,15,X,\n#8,C,,1,soon,1,15,X\n",
    f"{HEADER}\n9,C,null,1,{TIME},free,99999999999999999999,\\N\n9,C,\x85,1,{TIME},.5,016,NA\n",
]
CSV_TOKENS = [",", '"', "\n", "\r\n", "\r", "\\", " ", "\t", "é", "a"]


def make_fuzzed_export(rng):
    """Generate a CSV of valid sales with random CSV special characters in the text fields."""

    def random_text():
        return "".join(rng.choices(CSV_TOKENS, k=rng.randrange(6)))

    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(HEADER.split(","))
    writer.writerows(
        [
            random_text(),
            random_text(),
            random_text(),
            "1",
            TIME,
            "2.50",
            "7",
            random_text(),
        ]
        for _ in range(100)
    )
    return buffer.getvalue()


@pytest.fixture(scope="module")
def files(tiny_dir):
    rng = random.Random(3)
    csv_texts = EDGE_CASE_EXPORTS * 2 + [make_fuzzed_export(rng) for _ in range(20)]
    synthetic_files = [
        make_export_file(-index, text) for index, text in enumerate(csv_texts)
    ]
    return read_table(tiny_dir, EXPORT_FILES) + synthetic_files


@pytest.fixture(scope="module")
def exports_dir(make_data_dir, files):
    return make_data_dir({EXPORT_FILES: files})


def test_export_parsing_matches_csv_module(spark, files, exports_dir):
    assert_same_rows(
        ingest.read_transactions(spark, exports_dir), by_hand.parse_export_lines(files)
    )


def test_large_export_is_parsed_across_all_partitions(spark, many_tasks):
    note = '"' + 'made-up note, ""long""\n' * 5000 + '"'
    records = [f"{invoice},A,LAMP,1,{TIME},1.50,7,Aldmark" for invoice in range(15_000)]
    files = [
        make_export_file(
            1, "\n".join([HEADER, *records, f"0,A,{note},1,{TIME},1.50,7,Aldmark"])
        )
    ]

    lines_df = exports.export_lines(
        exports.split_records(make_input_df(spark, EXPORT_FILES, files))
    )

    assert_same_rows(lines_df, by_hand.parse_export_lines(files))
    assert lines_df.select(F.spark_partition_id()).distinct().count() == 8


def test_reads_csv_dir_and_quarantines_records_with_extra_fields(
    spark, tmp_path, output_dir, written
):
    files = [
        make_export_file(index, text) for index, text in enumerate(EDGE_CASE_EXPORTS)
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["csv_bytes"])

    lines_df = ingest.read_transactions(spark, str(tmp_path), output_dir, from_csv=True)

    assert_same_rows(
        lines_df.drop("file_id"),
        select_columns(by_hand.parse_export_lines(files), *LINE_FIELDS),
    )
    quarantined = collect_records(written(ingest.OVERLONG_RECORDS))
    actual = sorted((row["file_name"][-5:], row["record"][0]) for row in quarantined)
    assert actual == [("5.csv", "6"), ("5.csv", "7")]


def test_clean_exports_round_trip_through_csv_and_overwrite_previous_output(
    spark, files, exports_dir, tiny_dir, make_data_dir, output_dir, written
):
    ingest.load_and_clean_exports(spark, tiny_dir, output_dir)
    saved_df = ingest.load_and_clean_exports(spark, exports_dir, output_dir)

    reference_dir = make_data_dir({INVOICE_LINES: by_hand.parse_export_lines(files)})
    assert_same_rows(saved_df, run_reference_sql("clean_transactions", reference_dir))
    assert written("lines/status=quarantined").filter("date_text = 'soon'").count() == 1


def test_parallel_split_of_large_file_matches_csv_module(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    note = '"' + 'made-up note, ""long""\n' * 300 + '"'
    csv_bodies = [make_fuzzed_export(rng).partition("\n")[2] for _ in range(12)]
    edge_cases = f'0,A,{note},1,{TIME},1,7,{note}\n\n1,B,5" POT,1,{TIME},1,7,X\n2,C,A, B,1,{TIME},1,7,X\n'
    file = make_export_file(1, f"{HEADER}\r\n" + edge_cases.join(csv_bodies) + "3,D")
    (tmp_path / "all sales.csv").write_bytes(file["csv_bytes"])
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 1500)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")

    records_df = exports.read_records(session, str(tmp_path), from_csv=True)

    lines_df = exports.export_lines(records_df).drop("file_id")
    assert_same_rows(
        lines_df, select_columns(by_hand.parse_export_lines([file]), *LINE_FIELDS)
    )
    whole_file_df = exports.split_records(make_input_df(spark, EXPORT_FILES, [file]))
    assert collect_as_map(records_df, "record_number", "record") == collect_as_map(
        whole_file_df, "record_number", "record"
    )
    assert records_df.agg(F.max("piece_bytes")).first()[0] < len(file["csv_bytes"]) / 10


def test_infers_date_format_per_file_from_first_parseable_date(
    spark, make_data_dir, output_dir, written
):
    def make_dated_export(file_id, *dates):
        records = (f"1,A,POT,2,{date_text},1.5,7,X" for date_text in dates)
        return make_export_file(file_id, "\n".join([HEADER, *records]))

    files = [
        make_dated_export(
            1, "soon", "2025-03-01 08:49:00", "3/2/25 9:00", "2025-03-09 02:30:15"
        ),
        make_dated_export(
            2, "2025-02-30 08:49:00", TIME, "03/01/25 08:49", "3/5/25 0:00", "a,b"
        ),
        make_dated_export(3, ""),
        make_export_file(4, ""),
    ]
    data_dir = make_data_dir({EXPORT_FILES: files})
    report_df = ingest.infer_export_date_formats(spark, data_dir, output_dir)

    assert sorted(tuple(row.values()) for row in collect_records(report_df)) == [
        (
            1,
            "iso",
            4,
            2,
            2,
            6.0,
            datetime(2025, 3, 1, 8, 49),
            datetime(2025, 3, 9, 2, 30, 15),
        ),
        (2, "mdy", 4, 1, 1, 3.0, datetime(2025, 3, 5), datetime(2025, 3, 5)),
        (3, None, 1, 1, 0, 0.0, None, None),
        (4, None, 0, 0, 0, 0.0, None, None),
    ]
    assert written("lines/status=quarantined").count() == 4
    assert written(ingest.OVERLONG_RECORDS).count() == 1
