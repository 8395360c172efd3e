"""Test that ordinal regression recovers known weights and the classifier grades held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.llm import ordinal, quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    ids,
    generate_text,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def text_of_grade(seed, grade):
    """Generate synthetic text: all caps for grade 1, an insult for 3, and plain prose for 5."""
    text = generate_text(seed, 30 + seed % 7 * 40)
    return {1: text.upper().replace(" ", "!! "), 3: f"{text} you blockhead", 5: text}[
        grade
    ]


@pytest.fixture(scope="module")
def model(spark):
    grades = [(1, 3, 5, 5)[seed % 4] for seed in range(160)]
    docs = make_documents_df(spark, [*map(text_of_grade, range(160), grades), None])
    edge_case_rows = [(0, 5), (1, None), (None, 1), (999, 2), (160, 1)]
    ratings_df = create_local_dataframe(
        spark, [*enumerate(grades), *edge_case_rows], RATINGS_SCHEMA
    )
    return quality.fit(docs.union(docs).withColumn("grade", F.lit("stale")), ratings_df)


def test_fit_recovers_weights_and_thresholds_and_zeroes_noise_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 6))
    true_weights = np.array([1.5, -1, 0.5, 0, 0, 0])
    levels = np.searchsorted(
        [-1, 0.5, 2], features @ true_weights + rng.logistic(size=6000)
    )
    rows = ordinal.SparseRows(
        np.tile(np.arange(6), 6000), features.ravel(), np.arange(6001) * 6
    )
    weights, thresholds = ordinal.fit_ordinal(rows, levels, 6, penalty=0.1)
    assert weights == pytest.approx(true_weights, abs=0.1)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)
    assert (ordinal.fit_ordinal(rows, levels, 6, penalty=150)[0] != 0).tolist() == [
        *(true_weights != 0)
    ]


def test_features_are_independent_of_batch():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    weights = np.random.default_rng(1).normal(size=quality.NUM_FEATURES)
    unbatched = [
        quality.extract_features(texts[i : i + 1]).times(weights)[0] for i in range(13)
    ]
    assert quality.extract_features(texts).times(weights) == pytest.approx(unbatched)


def test_stem_feature_is_doubled_only_when_shared_by_distinct_words():
    def get_word_feature_values(text):
        columns, values, _ = quality.extract_features(pa.array([text]))
        return sorted(values[columns >= quality.NUM_FEATURES - (1 << 20)])

    assert get_word_feature_values("walk walk walk") == [1]
    assert get_word_feature_values("walks walks") == [1, 1]
    assert get_word_feature_values("walk walks walked") == [1, 1, 2]


def test_model_generalizes_to_unseen_forms_of_stem(spark):
    def make_toxic_text(seed):
        """Generate synthetic text with two forms of an invented insult, both unique to it."""
        return f"{generate_text(seed, 60)} grub{seed % 26 + 97:c}{seed // 26 + 97:c} grub{seed + 300:c}"

    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 62)
        for seed in range(120)
    ]
    docs = make_documents_df(spark, texts)
    ratings_df = create_local_dataframe(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(80)], RATINGS_SCHEMA
    )
    filtered_df = quality.filter_by_quality(
        docs.filter("doc_id >= 80"), quality.fit(docs, ratings_df), 1
    )
    assert ids(filtered_df) == [seed for seed in range(80, 120) if seed % 4]


def test_predicts_grades_of_held_out_texts(spark, model):
    grades = [(1, 3, 5)[seed % 3] for seed in range(60)]
    docs = make_documents_df(spark, list(map(text_of_grade, range(500, 560), grades)))
    predictions = column(
        docs.withColumn("found", quality.prediction(spark, model, 3)), "found"
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    assert [pred["expected_grade"] for pred in predictions] == pytest.approx(
        grades, abs=0.7
    )
    assert [pred["tail_probability"] > 0.5 for pred in predictions] == [
        grade >= 3 for grade in grades
    ]


def test_filter_scores_full_text_and_preserves_rows(spark, model):
    long_text = generate_text(7, 200) * 2000
    docs = make_documents_df(
        spark,
        [
            long_text,
            f"{long_text} you blockhead",
            None,
            generate_text(8, 90),
            generate_text(8, 90),
        ],
    )
    docs = docs.withColumn("_quality", F.lit("mine"))
    filtered_df = quality.filter_by_quality(docs, model, 5)
    assert (ids(filtered_df), filtered_df.columns) == ([0, 3, 4], docs.columns)
    assert ids(quality.filter_by_quality(docs.limit(0), model, 5)) == []


def test_training_sample_respects_configured_limits(spark):
    docs = make_documents_df(spark, [generate_text(seed, 20) for seed in range(12)])
    ratings_df = create_local_dataframe(
        spark, [(seed, seed) for seed in range(12)], RATINGS_SCHEMA
    )
    assert (
        len(
            quality.fit(
                docs, ratings_df, quality.QualityModelConfig(max_examples=4)
            ).grades
        )
        == 4
    )
    assert (
        len(
            quality.fit(
                docs, ratings_df, quality.QualityModelConfig(max_features=1)
            ).grades
        )
        == 1
    )


def test_model_without_ratings_keeps_all_documents(spark):
    docs = make_documents_df(spark, ["a", None])
    empty_model = quality.fit(docs, create_local_dataframe(spark, [], RATINGS_SCHEMA))
    assert ids(quality.filter_by_quality(docs, empty_model, 5)) == [0, 1]
