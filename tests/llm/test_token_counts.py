"""Compare token counts with the tokenizers library, and the chunked scan with a sequential run."""

import json
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.errors import ArtifactError
from patronage.llm import token_counts
from patronage.llm.pretokens import SPLIT_PATTERN, compile_splitter
from patronage.llm.queries import COUNTING_TOKENIZER
from patronage.llm.token_counts import (
    MergeTransducer,
    TokenCounter,
    compile_tokenizer,
    with_token_count,
)
from patronage.llm.transducers import CHUNK_SYMBOLS, build_state_maps, transduce
from patronage.llm.vocabularies import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, column, make_documents_df, generate_text

TOKENIZER_EDGE_CASES = st.lists(
    st.text("' stmdrvelaé1!\n\t ", max_size=30), min_size=1, max_size=12
)


@pytest.fixture(scope="module")
def counter():
    return compile_tokenizer(vocabulary_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(vocabulary_path(COUNTING_TOKENIZER))
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return lambda texts: [len(encode(text or "")) for text in texts]


@pytest.mark.parametrize("width", [1, 3, 16])
def test_scan_matches_sequential_run_for_non_synchronizing_transducer(width):
    def step(states, symbols):
        return (states + symbols) % 7, states

    symbols = np.random.default_rng(1).integers(0, 5, 200)
    expected_emissions = np.r_[0, np.cumsum(symbols)[:-1]] % 7
    result = transduce(step, symbols, width)
    assert result.emissions.ravel()[:200].tolist() == expected_emissions.tolist()
    assert result.emitted_before(np.arange(201)).tolist() == [
        0,
        *np.cumsum(expected_emissions),
    ]


def test_synchronizing_transducer_needs_two_entries_per_chunk():
    chunks = np.arange(1, 401).reshape(100, 4)
    state_maps = build_state_maps(lambda states, symbols: (symbols, states), chunks)
    assert len(state_maps.successor) == 199


@settings(deadline=None, max_examples=300)
@given(TOKENIZER_EDGE_CASES)
def test_splitter_matches_reference_regex(texts):
    data, _, offsets = compile_splitter().split(pa.array(texts))
    actual = [data[start:end].decode() for start, end in pairwise(offsets)]
    assert actual == [
        match for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(deadline=None, max_examples=150)
@given(TOKENIZER_EDGE_CASES | st.lists(st.text(max_size=200), min_size=1, max_size=5))
def test_counts_match_tokenizers_library(counter, expected, texts):
    assert counter.count(pa.array(texts)).tolist() == expected(texts)


def test_later_byte_can_undo_merges_and_full_state_table_resets():
    merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    small_counter = TokenCounter(
        compile_splitter(), MergeTransducer(merges, max_states=2)
    )
    for _ in range(2):
        assert small_counter.count(
            pa.array(["abcd", "abcde", "abc", "abcdeab"])
        ).tolist() == [2, 3, 2, 4]


def test_state_is_preserved_when_table_resets_mid_word(counter, expected, monkeypatch):
    monkeypatch.setattr(token_counts, "_SYMBOLS_PER_SCAN", 2 * CHUNK_SYMBOLS)
    monkeypatch.setattr(counter.merger, "_max_states", 10)
    texts = ["short", "".join(filter(str.isalpha, generate_text(3, 300, "bb"))), "end"]
    assert counter.count(pa.array(texts)).tolist() == expected(texts)


def test_counts_all_tokens_in_edge_case_long_and_duplicate_rows(
    spark, counter, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 1000) * 320,
        *[generate_text(2, 50, "cc")] * 2,
    ]
    docs = make_documents_df(spark, texts).withColumn("n_tokens", F.lit("stale"))
    assert column(with_token_count(docs, counter), "n_tokens") == expected(texts)
    assert with_token_count(docs.limit(0), counter).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, counter, expected):
    docs = spark.sql("SELECT 1 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert column(with_token_count(docs, counter), "n_tokens") == expected(["a�b"])


def test_rejects_tokenizer_with_normalizer(tmp_path):
    spec = json.loads(
        Path(vocabulary_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ArtifactError):
        compile_tokenizer(str(tmp_path / "other.json"))
