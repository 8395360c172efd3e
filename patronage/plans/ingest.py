"""Jobs that ingest and clean the sales history and audit the rows removed by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.times import month_end
from patronage.operators import cleaning, export_dates
from patronage.operators.cleaning import DEFAULT_RULES, CleaningRules
from patronage.sources import exports
from patronage.sources.line_store import LINE_PARTITIONS, LINES
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import INVOICE_LINES

CLEAN_LINES_CSV = "clean_lines_csv"
REJECTED_LINES = "quarantine/rejected_lines"
OVERLONG_RECORDS = "quarantine/overlong_records"


def read_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
) -> DataFrame:
    """Read raw invoice lines from the CSV exports, quarantining records with too many fields.

    Exports come from the ``export_files`` table, or from files in ``data_dir`` with ``from_csv``.
    """
    records = exports.read_records(spark, data_dir, from_csv)
    OutputFolder(spark, output_dir).replace(
        OVERLONG_RECORDS, exports.overlong_records(records)
    )
    return exports.export_lines(records)


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and store invoice lines, quarantine those without a valid date, and report counts."""
    sales = cleaning.prepare_sales_for_storage(
        INVOICE_LINES.read(spark, data_dir), rules
    )
    return store_lines(sales, OutputFolder(spark, output_dir))


def load_and_clean_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and store the CSV exports, and write a CSV copy for tools that only read CSV."""
    folder = OutputFolder(spark, output_dir)
    sales = cleaning.prepare_sales_for_storage(
        read_transactions(spark, data_dir, folder.root, from_csv), rules
    )
    return exports.replace_csv(store_lines(sales, folder), folder.path(CLEAN_LINES_CSV))


def infer_export_date_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Infer each export's date format, clean and store its lines, and return a per-file report."""
    records = exports.read_records(spark, data_dir, from_csv)
    files = exports.list_exports(spark, data_dir, from_csv)
    return store_mixed_exports(files, records, OutputFolder(spark, output_dir), rules)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the raw lines remaining after each cleaning rule."""
    return cleaning.cleaning_funnel(INVOICE_LINES.read(spark, data_dir), rules)


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine each rejected line with its rejection reason, for investigation upstream."""
    rejected = cleaning.rejected_lines(INVOICE_LINES.read(spark, data_dir), rules)
    return OutputFolder(spark, output_dir).replace(REJECTED_LINES, rejected)


def repeated_lines(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return duplicate lines and the amount by which they would inflate revenue."""
    return cleaning.repeated_lines(INVOICE_LINES.read(spark, data_dir), rules)


def store_mixed_exports(
    files: DataFrame,
    records: DataFrame,
    folder: OutputFolder,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Normalize and store ``records`` with mixed date formats, and report on each of ``files``."""
    folder.replace(OVERLONG_RECORDS, exports.overlong_records(records))
    lines = exports.export_lines(records, "record_number")
    date_formats = export_dates.infer_date_formats(lines)
    clean_lines = store_lines(
        export_dates.normalize_sales(lines, date_formats, rules), folder, "file_id"
    )
    return export_dates.file_report(files, date_formats, clean_lines)


def store_lines(sales: DataFrame, folder: OutputFolder, *more: str) -> DataFrame:
    """Write sales partitioned by status and month, report row counts, and return the clean lines.

    ``more`` names additional columns to include in the result.
    """
    sales_with_month = sales.withColumn("month_end", month_end("invoice_date"))
    stored = folder.replace(LINES, sales_with_month, LINE_PARTITIONS)
    is_clean = F.col("status") == "clean"
    counts = F.count_if(is_clean).alias("clean_lines"), F.count_if(~is_clean).alias(
        "quarantined_lines"
    )
    folder.report(cleaning=stored.agg(*counts))
    return cleaning.drop_quarantined(stored, *more)
