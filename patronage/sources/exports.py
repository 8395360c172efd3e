"""CSV I/O: read Latin-1 sales exports and write cleaned lines for tools without Parquet support."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.parsing import parse_customer_id, parse_decimal
from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize
from patronage.sources import csv_pieces
from patronage.sources.csv_pieces import FILE_FIELDS
from patronage.sources.tables import EXPORT_FILES, LINE_FIELDS

EXPORT_ENCODING = "ISO-8859-1"

# Fields are mapped by position, so the header can use either "Customer ID" or "CustomerID".
EXPORT_SCHEMA = ", ".join(f"{name} string" for name in LINE_FIELDS)

# Records from ``export_files`` rows above this size are repartitioned before parsing.
LARGE_FILE_BYTES = 512 * 1024

# A field is quoted if it starts with a quote; only then can it contain commas and line breaks.
FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
# Fast path: most records contain no quotes and are much cheaper to match.
_PLAIN_RECORD = r'[^"\r\n]*+'
RECORD = rf"({_PLAIN_RECORD}|{FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
_TOO_MANY_FIELDS = rf"\A(?:{FIELD},){{{len(LINE_FIELDS)}}}"

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def list_exports(
    spark: SparkSession, data_dir: str, from_csv: bool = False
) -> DataFrame:
    """List each export's ID, name and arrival time without reading its content."""
    if from_csv:
        return _read_csv_files(spark, data_dir, "binaryFile").select(*FILE_FIELDS)
    return EXPORT_FILES.read(spark, data_dir).select(*FILE_FIELDS)


def read_records(
    spark: SparkSession,
    data_dir: str,
    from_csv: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read data records from the ``export_files`` table or the ``*.csv`` files under ``data_dir``.

    ``only`` optionally selects the files to read, as materialized rows from ``list_exports``.
    Large CSV files are read in chunks across tasks, so no task loads an entire file.
    """
    since, file_count = (
        only.agg(F.min("received_at"), F.count("*")).first() if only else (None, 0)
    )

    def filter_files(df: DataFrame) -> DataFrame:
        if only is None:
            return df
        recent_df = df.filter(F.col("received_at") >= since.astimezone())
        return recent_df.join(
            broadcast_if_small(only, file_count), list(FILE_FIELDS), "left_semi"
        )

    if not from_csv:
        return split_records(filter_files(EXPORT_FILES.read(spark, data_dir)))
    files = _read_csv_files(spark, data_dir, "binaryFile")
    is_large = F.col("file_bytes") > csv_pieces.PIECE_BYTES
    single_chunk_cols = F.lit(0).alias("first_record"), F.col("content").alias(
        "csv_bytes"
    )
    chunks = filter_files(files.filter(~is_large)).select(
        *FILE_FIELDS, *single_chunk_cols
    )
    if (
        min_received_at := filter_files(files.filter(is_large))
        .agg(F.min("received_at"))
        .first()[0]
    ):
        text_df = _read_csv_files(spark, data_dir, "text").withColumn(
            "line", F.col("value").cast("binary")
        )
        recent_df = text_df.filter(
            is_large & (F.col("received_at") >= min_received_at.astimezone())
        )
        lines = recent_df.select(*FILE_FIELDS, "range_start", "line")
        chunks = chunks.union(
            filter_files(csv_pieces.chunk_records(lines, csv_pieces.PIECE_BYTES))
        )
    return _extract_records(chunks)


def split_records(files: DataFrame) -> DataFrame:
    """Split whole files into one row per data record, with its text, number and source file."""
    return _extract_records(files.withColumn("first_record", F.lit(0).cast("bigint")))


def export_lines(records: DataFrame, *more: str) -> DataFrame:
    """Parse records that fit the schema into raw invoice lines, with ``file_id`` and ``more``."""
    is_large = F.col("piece_bytes") > LARGE_FILE_BYTES
    repartitioned_df = records.filter(is_large).repartition("file_id", "record_number")
    valid_df = (
        records.filter(~is_large).union(repartitioned_df).filter(~F.col("overlong"))
    )
    fields = F.from_csv("record", F.lit(EXPORT_SCHEMA), CSV_DIALECT)
    return valid_df.select("file_id", *more, F.inline(F.array(fields))).withColumns(
        {
            "price": parse_decimal(F.col("price"), "decimal(18,2)"),
            "customer_id": parse_customer_id(F.col("customer_id")),
        }
    )


def overlong_records(records: DataFrame) -> DataFrame:
    """Return records with extra fields caused by unquoted commas, along with their source file."""
    return records.filter("overlong").select(
        "file_id", "file_name", "record_number", "record"
    )


def replace_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV with a header, then read it back."""
    df.write.options(**CSV_DIALECT).csv(path, mode="overwrite", header=True)
    reader = df.sparkSession.read.schema(df.schema).options(**CSV_DIALECT)
    return reader.csv(path, header=True, multiLine=True)


def _read_csv_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read CSV files with metadata columns. Filters on those columns prune files during listing."""
    reader = spark.read.format(source).option("lineSep", "\n")
    files = reader.load(
        folder, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    return files.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS range_start",
    )


def _extract_records(chunks: DataFrame) -> DataFrame:
    """Extract and checkpoint records so that valid and overlong records share one file scan."""
    text = F.decode("csv_bytes", EXPORT_ENCODING)
    records = chunks.select(
        "file_id",
        "file_name",
        "first_record",
        F.octet_length("csv_bytes").alias("piece_bytes"),
        F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), 1)).alias(
            "place", "record"
        ),
    ).withColumn("record_number", F.col("first_record") + F.col("place"))
    data_records = records.filter("record_number > 0 AND record != ''").drop(
        "first_record", "place"
    )
    return materialize(data_records.withColumn("overlong", _has_too_many_fields()))


def _has_too_many_fields() -> Column:
    comma_count = F.octet_length("record") - F.octet_length(
        F.replace("record", F.lit(","))
    )
    return (comma_count >= len(LINE_FIELDS)) & F.col("record").rlike(_TOO_MANY_FIELDS)
