"""Test the queries and the pipeline on the sample tables, with edge-case rows added."""

import shutil

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm import queries, statements, tables
from tests.llm.support import EDGE_CASE_TEXTS, ids


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, small_dir):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("benchmark", "labels", "conversations"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    source_table = pq.read_table(f"{small_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    combined_table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
    )
    pq.write_table(combined_table, data_dir / "documents.parquet")
    return str(data_dir)


def test_contamination_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = conn.sql(statements.BENCHMARK_CONTAMINATION_SQL)
    actual_df = queries.benchmark_contamination(spark, corpus_dir)
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    held_out_df = queries.language_model_scores(spark, corpus_dir).filter("held_out")
    assert held_out_df.agg(F.avg(F.expr("int(score > base_score)"))).first()[0] > 0.9


def test_language_predictions_are_accurate_on_held_out_documents(spark, corpus_dir):
    predictions_df = queries.predicted_languages(spark, corpus_dir).filter("held_out")
    joined_df = predictions_df.join(tables.read_documents(spark, corpus_dir), "doc_id")
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_held_out_grades_increase_with_ratings(spark, corpus_dir):
    graded_df = queries.quality_grades(spark, corpus_dir).filter("held_out")
    by_grade = graded_df.join(tables.read_ratings(spark, corpus_dir), "doc_id").groupBy(
        "grade"
    )
    agg_exprs = F.avg("expected_grade").alias("mean"), F.avg(
        F.expr("int(selected)")
    ).alias("kept")
    junk, toxic, good = sorted(by_grade.agg(*agg_exprs).collect())
    assert junk.mean < toxic.mean < good.mean
    assert junk.kept < 0.15 and good.kept > 0.95


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_counts,
        queries.encoding_round_trip,
        queries.shard_placement,
        queries.near_duplicate_classes,
    ],
)
def test_query_returns_non_null_row_per_document(spark, corpus_dir, query):
    assert ids(query(spark, corpus_dir).dropna()) == ids(
        tables.read_documents(spark, corpus_dir)
    )


def test_every_speaker_of_every_conversation_is_rendered(spark, corpus_dir):
    turns_df = tables.read_conversations(spark, corpus_dir).filter("role != 'system'")
    examples_df = queries.dialogue_training_examples(spark, corpus_dir)
    actual = examples_df.select("conv_id", "participant", F.size("mask")).collect()
    assert sorted(actual) == sorted(
        turns_df.groupBy("conv_id", "role").count().collect()
    )


def test_every_pipeline_filter_removes_rows(spark, corpus_dir, output_dir, written):
    encoded_df = corpus_pipeline.run(spark, corpus_dir, output_dir)
    input_df = tables.read_documents(spark, corpus_dir)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_rows = set(written(name).collect())
        input_rows = set(input_df.collect())
        assert written(name).schema == input_df.schema
        assert output_rows < input_rows and len(output_rows) > 0.7 * len(input_rows)
        input_df = written(name)
    assert ids(encoded_df.filter("round_trip AND n_tokens = size(token_ids)")) == ids(
        input_df
    )
    assert input_df.select("text").distinct().count() == input_df.count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus_dir, name, stage
):
    colliding_cols = (
        "score",
        "grade",
        "lot",
        "digest",
        "count",
        "overlap",
        "class_id",
        "_language",
    )
    edge_case_df = (
        tables.read_documents(spark, corpus_dir).filter("doc_id < 30").coalesce(2)
    )
    docs = edge_case_df.union(edge_case_df).withColumns(
        dict.fromkeys(colliding_cols, F.lit("mine"))
    )
    result_df = stage(spark, docs, corpus_dir)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert set() < set(result_df.select(docs.columns).collect()) <= set(docs.collect())
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
