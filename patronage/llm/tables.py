"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tasks import repartition_small_table

# Ordinal grades derived from a label's quality and toxic flags.
JUNK, TOXIC, GOOD = 0, 1, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return repartition_small_table(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``grade`` of each labelled ``doc_id``, or null if its flags do not determine one."""
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, GOOD)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", grade.alias("grade")
    )
