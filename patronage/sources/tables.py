"""Input tables and their schemas. Each is stored as ``<name>.parquet`` in a data folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.splits import read_in_splits

# Invoice line columns, in the order of the CSV export header.
LINE_FIELDS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


class Table(NamedTuple):
    """A Parquet table, stored as one file or as a folder of files.

    ``delivery_id`` names the column used to deduplicate redelivered messages.
    ``split_bytes`` limits the input split size per task.
    """

    name: str
    schema: str
    delivery_id: str | None = None
    split_bytes: int | None = None

    @property
    def file_name(self) -> str:
        """The name of the table's file or folder."""
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.file_name}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        if self.split_bytes:
            return read_in_splits(
                spark, self.path(data_dir), self.schema, self.split_bytes
            )
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_once(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, deduplicated by ``delivery_id``."""
        return self.read(spark, data_dir).dropDuplicates([self.delivery_id])


# Map-side aggregation can hold lines in memory at up to 20x their on-disk size.
INVOICE_LINES = Table(
    "invoice_lines",
    "invoice string, stock_code string, description string, quantity string, invoice_date string,"
    " price decimal(18,2), customer_id bigint, country string, export_day date",
    split_bytes=16 * 1024 * 1024,
)
EXPORT_FILES = Table(
    "export_files",
    "file_id bigint, file_name string, received_at timestamp, csv_bytes binary",
)
SCORE_REQUESTS = Table(
    "score_requests",
    "request_id bigint, received_at timestamp, client_address string, first_purchase_date string,"
    " last_purchase_date string, total_orders bigint, total_spent double",
    "request_id",
)
REQUEST_MESSAGES = Table(
    "request_messages",
    "message_id bigint, received_at timestamp, client_address string, payload string",
    "message_id",
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    "lookup_id bigint, received_at timestamp, customer_id bigint",
    "lookup_id",
)
LTV_MODELS = Table(
    "ltv_models",
    "model_id bigint, r double, alpha double, a double, b double, p double, q double, v double",
)
CHURN_TREES = Table(
    "churn_trees",
    "node_id bigint, tree_id bigint, node_depth int, feature string, threshold double,"
    " yes_id bigint, no_id bigint, leaf_value double, cover double",
)
SEGMENT_CENTERS = Table(
    "segment_centers",
    "cluster_id bigint, recency_center double, frequency_center double, monetary_center double,"
    " recency_scale double, frequency_scale double, monetary_scale double",
)

# Schemas of the two intermediate tables consumed by downstream jobs.
STORED_LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity decimal(12,3),"
    " invoice_date timestamp, price decimal(18,2), customer_id bigint, country string,"
    " total_price decimal(31,5), date_text string, status string"
)
MATRIX_SCHEMA = (
    "customer_id bigint, recency int, frequency bigint, monetary double, r_score int, f_score int,"
    " m_score int, rfm_score string, cluster_id bigint, segment string, predicted_ltv double,"
    " last_purchase_date timestamp, churned int, churn_probability double, action_code string,"
    " action_label string, action string"
)
