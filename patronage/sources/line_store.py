"""Storage for cleaned sales, so downstream jobs do not have to reprocess the raw history."""

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import INVOICE_LINES, STORED_LINE_SCHEMA

# Output table of a full-history cleaning job.
LINES = "lines"
LINE_PARTITIONS = ("status", "month_end")

# The merge directory and two of its tables. A load is committed once it is recorded in ``LOADS``.
SALES_STORE = "sales_store"
MERGED_LINES = BatchedTable(
    LINES, f"{STORED_LINE_SCHEMA}, month_end date", partition_by=LINE_PARTITIONS
)
LOADS = BatchedTable("loads", "new_lines bigint")


def load_stored_sales(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the sales written by a merge, a build or a cleaning job, in that order of preference.

    Return None if there are none, or if ``data_dir`` has the raw history, which takes precedence.
    """
    folder = OutputFolder(spark, data_dir)
    if folder.holds(INVOICE_LINES.file_name):
        return None
    store = folder.subfolder(SALES_STORE)
    if store.holds(LOADS.name) and (load_count := LOADS.read(store).count()):
        return MERGED_LINES.read(store, before=load_count).drop("month_end")
    source = next(
        (output for output in [*folder.published(), folder] if output.holds(LINES)),
        None,
    )
    return source and source.read(LINES, STORED_LINE_SCHEMA).drop("month_end")
