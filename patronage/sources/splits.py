"""Read a single table with a smaller input split size than the session default."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def read_in_splits(
    spark: SparkSession, path: str, schema: str, split_bytes: int
) -> DataFrame:
    """Read a Parquet table with about ``split_bytes`` per task, or one row group if larger.

    Spark resolves the split size at execution time from the session that opened the files, so they
    are opened in an isolated session to leave the caller's configuration unchanged.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide settings cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.conf.set(
        SPLIT_SETTING, min(split_bytes, _parse_byte_size(spark.conf.get(SPLIT_SETTING)))
    )
    view = f"splits_{uuid.uuid4().hex}"
    session.read.schema(schema).parquet(path).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string (``4096``, ``134217728b``, ``16m``, ``1GB``) to bytes."""
    text = size.strip().lower().removesuffix("b")
    power = "kmgtp".find(text[-1]) + 1
    return int(text[:-1] if power else text) * 1024**power
