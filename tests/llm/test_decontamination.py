"""Compare benchmark overlap detection with a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.llm import decontamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    ids,
    generate_text,
)

BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
SHORT_TEXTS = st.lists(st.text("abAé ,", max_size=40), min_size=1, max_size=6)


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, ngram_size=13):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        length = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                matched_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def summary(overlap):
    matched_positions = [
        i
        for span in overlap["spans"]
        for i in range(span["first_word"], span["end_word"])
    ]
    return overlap["n_words"], matched_positions, sorted(overlap["items"])


@settings(deadline=None, max_examples=200)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_index_matches_brute_force(texts, items):
    index = decontamination.build_index(pa.array(range(len(items))), pa.array(items), 3)
    actual = map(summary, index.overlaps(pa.array(texts)).to_pylist())
    assert list(actual) == [
        brute_force_overlap(text, list(enumerate(items)), 3) for text in texts
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "scramble", np.zeros_like)
    index = decontamination.build_index(
        pa.array([1, 2]), pa.array(["a b c d", "b a"]), 3
    )
    overlaps = index.overlaps(pa.array(["d c b", "x b c d b a"])).to_pylist()
    assert list(map(summary, overlaps)) == [
        (3, [], []),
        (6, [1, 2, 3, 4, 5], ["1", "2"]),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 900])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, max_broadcast_bytes
):
    rng = random.Random(2)
    passages = [generate_text(seed, 30, "bb") for seed in range(12)]
    items = [
        *enumerate(passages),
        (3, passages[3]),
        (20, passages[0]),
        (21, None),
        (22, "?!"),
    ]
    items += [(None, "Naïve, café"), (23, passages[1][40:] + " " + passages[2])]
    mixed_texts = [
        " ".join(rng.sample([*passages, generate_text(seed, 40)], 3)).upper()
        for seed in range(8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        *[" ".join(passages)] * 2,
        generate_text(1, 5000) + " " + passages[11],
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"overlap": F.lit(0), "_digest": F.lit(1)}
    )
    overlap_df = decontamination.with_overlap(
        docs, make_benchmark_df(spark, items), max_broadcast_bytes=max_broadcast_bytes
    )
    overlaps = column(overlap_df, "overlap")
    assert list(map(summary, overlaps)) == [
        brute_force_overlap(text, items) for text in texts
    ]
    assert [overlap["n_hit"] for overlap in overlaps] == [
        len(summary(overlap)[1]) for overlap in overlaps
    ]
    assert overlap_df.columns == docs.columns


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    texts = [
        BENCHMARK_ITEM + " x" * 266,
        BENCHMARK_ITEM + " x" * 267,
        None,
        "one two three",
    ]
    docs = make_documents_df(spark, texts).withColumn("_overlap", F.lit("mine"))
    cleaned_df = decontamination.remove_contaminated_documents(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert sorted(cleaned_df.collect()) == [
        (doc_id, texts[doc_id], "mine") for doc_id in (1, 2, 3)
    ]


def test_removes_spans_by_character_offset(spark):
    texts = [
        f"Ünï 🙂: {BENCHMARK_ITEM.title()}! é {BENCHMARK_ITEM}",
        None,
        "é clean",
        BENCHMARK_ITEM,
    ]
    cleaned_df = decontamination.remove_contaminated_spans(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert column(cleaned_df, "text") == ["Ünï 🙂: ! é ", None, "é clean", ""]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = make_documents_df(spark, [BENCHMARK_ITEM])
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    assert ids(
        decontamination.remove_contaminated_documents(docs, benchmark_df.limit(0))
    ) == [0]
    assert (
        ids(decontamination.remove_contaminated_documents(docs.limit(0), benchmark_df))
        == []
    )
