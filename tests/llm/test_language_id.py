"""Compare cross-parsing with a naive substring search and check accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.functions.literals import create_local_dataframe
from patronage.llm import language_id
from tests.llm.support import SYLLABLES, column, make_documents_df, ids, generate_text

LABELLED_SCHEMA = "lang string, text string"
FOLDING_TABLE = language_id.build_case_folding_table()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 120, lang))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [rows[0]] * 100 + [
        (None, "kari"),
        ("aa", None),
        ("dd", "123"),
        ("ee", "xq"),
    ]
    return language_id.fit(create_local_dataframe(spark, rows, LABELLED_SCHEMA))


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).withColumn(
        "found", language_id.prediction(spark, model)
    )
    return [
        (pred["lang_pred"], pred["score"]) for pred in column(predictions_df, "found")
    ]


@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_automaton_parses_longest_matching_phrases(reference, text):
    phrase_count, phrase = 0, ""
    for letter in text:
        if not phrase or phrase + letter not in reference:
            phrase_count, phrase = phrase_count + 1, ""
        phrase += letter
    block = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert language_id.Automaton.of(reference.encode()).count_phrases(
        block
    ).tolist() == [phrase_count]


@settings(deadline=None)
@given(st.lists(st.text("aBÉж数1 !🙂\n"), min_size=1, max_size=5))
def test_normalise_lowercases_and_strips_non_letters(texts):
    expected = [
        "".join(f"{word} " for word in regex.findall(r"\p{L}+", text.lower()))
        for text in texts
    ]
    actual = language_id.normalise(pa.array(texts), FOLDING_TABLE).to_pylist()
    assert actual == [text.encode() for text in expected]


def test_identifies_language_of_held_out_texts(spark, model):
    cases = [
        (lang, generate_text(seed, 6, lang))
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = predict_languages(spark, model, [text for _, text in cases])
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]
    assert min(score for _, score in predictions) > 0.9
    assert list(model.automata) == ["aa", "bb", "cc", "ee"]


def test_mixed_text_is_scored_by_dominant_language_fraction(spark, model):
    prefix = generate_text(200, 3000, "aa")
    suffix = generate_text(201, 6000, "bb")
    [(lang, score)] = predict_languages(spark, model, [f"{prefix} {suffix}"])
    assert lang == "bb"
    assert score == pytest.approx(
        len(suffix.encode()) / len((prefix + suffix).encode()), abs=0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", "12 + 3 🙂"]) == [("und", 0.0)] * 3
    )


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    texts = [
        None,
        "42",
        "ελληνικά γράμματα",
        generate_text(300, 30),
        generate_text(300, 30),
        generate_text(1, 30, "cc"),
    ]
    docs = make_documents_df(spark, texts).withColumn("_language", F.lit("mine"))
    filtered_df = language_id.filter_by_language(docs, model)
    assert (ids(filtered_df), filtered_df.columns) == ([3, 4, 5], docs.columns)
    assert ids(language_id.filter_by_language(docs, model, ["cc"])) == [5]
    assert ids(language_id.filter_by_language(docs.limit(0), model)) == []


def test_ties_are_broken_alphabetically(spark):
    labelled_df = create_local_dataframe(
        spark, [("y", "same text"), ("x", "same text")], LABELLED_SCHEMA
    )
    assert predict_languages(spark, language_id.fit(labelled_df), ["same text"]) == [
        ("x", pytest.approx(0.5))
    ]
    with pytest.raises(InsufficientDataError):
        language_id.fit(labelled_df, language_id.LanguageIdConfig(max_languages=1))


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = language_id.fit(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert ids(
        language_id.filter_by_language(
            make_documents_df(spark, ["word", None, "1"]), empty_model
        )
    ) == [0]
