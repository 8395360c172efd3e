"""Queries that run each operator on a full corpus table with production settings."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    byte_bpe,
    chat,
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    quality,
    sharding,
    tables,
    token_counts,
)
from patronage.llm.tasks import text_or_empty
from patronage.llm.vocabularies import vocabulary_path
from patronage.runtime import scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
SHARDS = 64


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = tables.read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = lm_scoring.fit(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counter = token_counts.compile_tokenizer(
        vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return token_counts.with_token_count(
        tables.read_documents(spark, data_dir), counter
    ).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and their decoded bytes."""
    codec = byte_bpe.load_codec(vocabulary_path(ENCODING_RANKS, tokenizer_dir))
    encoded = byte_bpe.with_token_ids(tables.read_documents(spark, data_dir), codec)
    return byte_bpe.with_decoded(encoded, codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_id_digests, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = tables.read_documents(spark, data_dir)
    items = tables.read_benchmark(spark, data_dir)
    return decontamination.with_overlap(docs, items).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on labels from 80% of the corpus."""
    docs = tables.read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    prediction_col = language_id.prediction(
        spark, language_id.fit(docs.filter(~held_out))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction_col.alias("language")
    )
    return scored.select("doc_id", "held_out", "language.*")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of ``GOOD``, with a 20% holdout."""
    docs = tables.read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = quality.fit(docs, tables.read_ratings(spark, data_dir).filter(~held_out))
    scored = docs.select(
        "doc_id", quality.prediction(spark, model, tables.GOOD).alias("graded")
    )
    selected = quality.meets_quality_threshold(F.col("graded")).alias("selected")
    return scored.select("doc_id", held_out.alias("held_out"), "graded.*", selected)


def shard_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sharded corpus to a new directory and return each document's shard assignment."""
    lookup_table = sharding.build_lookup_table(sharding.generate_shard_names(SHARDS))
    sharded_df = sharding.with_shard(
        tables.read_documents(spark, data_dir), lookup_table
    )
    written_df = sharding.write_shards(sharded_df, output_dir or scratch_folder(spark))
    return written_df.select("doc_id", "slot", "shard", _n_bytes())


def dialogue_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its loss mask."""
    return chat.render_participant_examples(tables.read_conversations(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    clusters = near_duplicates.find_duplicate_clusters(
        tables.read_documents(spark, data_dir)
    )
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")


def _id_digests(lists: pa.Array) -> pa.Array:
    token_ids = lists.values.to_numpy().astype("<u4")
    rows = np.split(token_ids, lists.offsets.to_numpy())[1:-1]
    return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())
