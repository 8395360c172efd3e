"""Filter a raw corpus by language, quality, duplication and contamination, then tokenize it.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. The four
filter stages pass retained rows through unchanged, including any extra columns. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import (
    byte_bpe,
    decontamination,
    language_id,
    near_duplicates,
    quality,
    tables,
)
from patronage.llm.queries import ENCODING_RANKS
from patronage.llm.vocabularies import vocabulary_path
from patronage.runtime import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mostly in one known language.

    The model is trained on rows with a ``lang`` label and applied to all rows, labelled or not.
    """
    return language_id.filter_by_language(docs, language_id.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts more likely to be junk or toxic than good. Keep all rows if no labels exist."""
    model = quality.fit(docs, tables.read_ratings(spark, sf_dir))
    return quality.filter_by_quality(docs, model, tables.GOOD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near matches, keeping the lowest id per group."""
    return near_duplicates.deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap. Null texts are kept."""
    return decontamination.remove_contaminated_documents(
        docs, tables.read_benchmark(spark, sf_dir)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null texts produce no tokens. Existing columns with these names are overwritten.
    """
    return byte_bpe.with_round_trip(
        docs, byte_bpe.load_codec(vocabulary_path(ENCODING_RANKS))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Each writes a new table under ``output_dir``."""
    base_dir = output_dir or scratch_folder(spark)
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
