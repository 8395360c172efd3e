"""Jobs that incrementally merge new exports without rewriting the stored history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.functions.times import month_end
from patronage.operators import cleaning
from patronage.operators.cleaning import DEFAULT_RULES, CleaningRules
from patronage.operators.customers import with_recency
from patronage.operators.decisions import action_changes
from patronage.operators.joins import prefilter_with_bloom, unseen
from patronage.plans import inputs
from patronage.plans.decisions import publish_matrix, write_matrix
from patronage.plans.ingest import OVERLONG_RECORDS
from patronage.runtime import run_concurrently, materialize
from patronage.sources import exports, model_store
from patronage.sources.csv_pieces import FILE_FIELDS, FILE_SCHEMA
from patronage.sources.line_store import (
    LOADS,
    MERGED_LINES,
    SALES_STORE,
    load_stored_sales,
)
from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import LINE_FIELDS

CHANGED_ACTIONS = "changed_actions"

MERGED_FILES = BatchedTable("files", FILE_SCHEMA)
ORDERS = BatchedTable("orders", "customer_id bigint, invoice string")
CUSTOMERS = BatchedTable(
    "customers",
    "customer_id bigint, last_purchase_date timestamp, frequency bigint, spend decimal(38,5),"
    " new_lines bigint, first_load bigint, last_load bigint",
    keys=("customer_id",),
)

# Lines are duplicates only if their raw date strings also match.
_LINE_KEY = (*LINE_FIELDS, "date_text")
_ORDER_KEY = ("customer_id", "invoice")


def merge_new_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge new exports into the stored lines and customers, and return per-customer changes.

    An empty store is seeded from the clean lines in ``output_dir``, falling back to the history in
    ``data_dir``. With ``from_csv``, ``data_dir`` is a folder of exports. No file is merged twice.
    """
    store = open_store(
        OutputFolder(spark, output_dir), None if from_csv else data_dir, rules
    )
    first_new_load = store.next_load
    store.load_exports(data_dir, from_csv, rules)
    return store.customers(first_new_load)


def refresh_actions_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
    model_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the recurring job: merge new exports, refresh the served matrix and list action changes.

    Exports are merged as in ``merge_new_exports``. The new matrix and the changed actions are
    published together, so a failed run leaves the previous matrix live.
    """
    folder = OutputFolder(spark, output_dir)
    models = model_store.load_stored_models(spark, model_dir or data_dir)
    store = open_store(folder, None if from_csv else data_dir, rules)
    published_version = next(folder.published(), None)
    existing_orders = store.order_totals()
    existing_line_count = store.line_count()

    def get_or_create_previous_matrix() -> DataFrame:
        if published_version:
            return model_store.open_matrix(published_version).rows
        return publish_matrix(existing_orders, models, folder, existing_line_count)

    merge = partial(store.load_exports, data_dir, from_csv, rules)
    previous_matrix, _ = run_concurrently(spark, get_or_create_previous_matrix, merge)
    version = folder.new_version()
    matrix = write_matrix(store.order_totals(), models, version, store.line_count())
    changes = action_changes(matrix, previous_matrix)
    version.replace(CHANGED_ACTIONS, changes.filter(F.col("action_change") != "same"))
    version.publish()
    return changes


def open_store(
    folder: OutputFolder, history_dir: str | None, rules: CleaningRules = DEFAULT_RULES
) -> "SalesStore":
    """Open the store in ``folder``; if empty, seed it from ``folder`` or else ``history_dir``."""
    spark = folder.spark
    store = SalesStore(folder.subfolder(SALES_STORE))
    if store.next_load == 0:
        if stored_sales := load_stored_sales(spark, folder.root):
            store.load(stored_sales)
        elif history_dir:
            store.load(inputs.load_sales(spark, history_dir, rules))
    return store


class SalesStore:
    """Incremental store of month-partitioned lines, orders, customer totals and merged files.

    Data is appended in numbered loads. Each load writes only its own partition of each table and
    reads only earlier loads. A load is committed once it is recorded in ``LOADS``; otherwise the
    next run reuses its ID and overwrites its output. Only one writer may run at a time.
    """

    def __init__(self, folder: OutputFolder):
        self.folder = folder
        self.next_load = LOADS.read(folder).count()

    def read(self, table: BatchedTable) -> DataFrame:
        """Read a table as of the last committed load."""
        return table.read(self.folder, before=self.next_load)

    def line_count(self) -> int:
        """Count the currently stored lines, including quarantined ones."""
        return self.read(MERGED_LINES).count()

    def order_totals(self) -> DataFrame:
        """Aggregate the currently stored clean lines into order totals."""
        return cleaning.order_totals(cleaning.drop_quarantined(self.read(MERGED_LINES)))

    def load_exports(
        self,
        data_dir: str,
        from_csv: bool = False,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        """Load exports that have not been merged yet, quarantining records with too many fields."""
        all_files = exports.list_exports(self.folder.spark, data_dir, from_csv)
        new_files = materialize(
            all_files.join(self.read(MERGED_FILES), list(FILE_FIELDS), "left_anti")
        )
        if new_files.isEmpty():
            return
        records = exports.read_records(
            self.folder.spark, data_dir, from_csv, only=new_files
        )
        overlong = exports.overlong_records(records)
        self.folder.replace_batch(OVERLONG_RECORDS, overlong, self.next_load)
        self.load(
            cleaning.prepare_sales_for_storage(exports.export_lines(records), rules),
            new_files,
        )

    def load(self, sales: DataFrame, files: DataFrame | None = None) -> None:
        """Append distinct sales not yet stored, upsert their customers and record the files."""
        self._write(
            MERGED_FILES,
            files or create_local_dataframe(self.folder.spark, [], FILE_SCHEMA),
        )
        lines = cleaning.drop_quarantined(
            self._write(MERGED_LINES, self._unseen_lines(sales))
        )
        count = lines.count()
        existing_orders = prefilter_with_bloom(
            self.read(ORDERS), lines, _ORDER_KEY, count
        )
        orders = lines.select(*_ORDER_KEY).dropna().distinct()
        orders = self._write(
            ORDERS, orders.join(existing_orders, list(_ORDER_KEY), "left_anti")
        )
        self._write(CUSTOMERS, self._updated_totals(lines, orders, count))
        self._write(
            LOADS, create_local_dataframe(self.folder.spark, [(count,)], LOADS.schema)
        )
        self.next_load += 1

    def customers(self, load_id: int) -> DataFrame:
        """Return each customer's metrics and change in ``load_id``, the latest or a future load."""
        is_inserted = F.col("first_load") == load_id
        is_affected = F.col("last_load") == load_id
        change_type = (
            F.when(is_inserted, "inserted")
            .when(is_affected, "updated")
            .otherwise("unchanged")
        )
        return with_recency(materialize(self.read(CUSTOMERS))).select(
            "customer_id",
            "last_purchase_date",
            "recency",
            "frequency",
            F.col("spend").cast("double").alias("monetary"),
            F.when(is_affected, F.col("new_lines")).otherwise(0).alias("new_lines"),
            change_type.alias("change"),
        )

    def _write(self, table: BatchedTable, df: DataFrame) -> DataFrame:
        return table.write(self.folder, df, self.next_load)

    def _unseen_lines(self, sales: DataFrame) -> DataFrame:
        """Return the incoming lines that are not already stored.

        Duplicates share a timestamp, so lines past the store's high-water mark must be new. The
        remaining lines are checked only against stored lines from the same months.
        """
        lines = sales.withColumn("month_end", month_end("invoice_date"))
        if self.next_load == 0:
            return lines
        lines = materialize(lines)
        existing = self.read(MERGED_LINES)
        invoice_micros = F.unix_micros("invoice_date")
        high_water_mark = F.lit(existing.agg(F.max(invoice_micros)).first()[0])
        is_newer = F.coalesce(invoice_micros > high_water_mark, F.lit(False))
        overlapping = lines.filter(~is_newer)
        month_counts = dict(overlapping.groupBy("month_end").count().collect())
        month_filter = F.col("month_end").isin(list(month_counts)) | F.isnull(
            "month_end"
        )
        candidates = prefilter_with_bloom(
            existing.filter(month_filter),
            overlapping,
            _LINE_KEY,
            sum(month_counts.values()),
        )
        return lines.filter(is_newer).unionByName(
            unseen(overlapping, candidates, _LINE_KEY)
        )

    def _updated_totals(
        self, lines: DataFrame, orders: DataFrame, count: int
    ) -> DataFrame:
        load_id = F.lit(self.next_load).cast("bigint")
        sales_delta = lines.groupBy("customer_id").agg(
            F.max("invoice_date").alias("latest"),
            F.sum("total_price").alias("new_spend"),
            F.count("*").alias("new_lines"),
        )
        orders_delta = orders.groupBy("customer_id").agg(
            F.count("*").alias("new_orders")
        )
        existing = prefilter_with_bloom(
            self.read(CUSTOMERS), lines, ["customer_id"], count
        ).drop("new_lines")
        joined = sales_delta.join(orders_delta, "customer_id", "left").join(
            existing, "customer_id", "left"
        )
        return joined.withColumns(
            {
                "last_purchase_date": F.greatest("last_purchase_date", "latest"),
                "frequency": F.zeroifnull("frequency") + F.zeroifnull("new_orders"),
                "spend": F.zeroifnull("spend") + F.col("new_spend"),
                "first_load": F.coalesce("first_load", load_id),
                "last_load": load_id,
            }
        )
