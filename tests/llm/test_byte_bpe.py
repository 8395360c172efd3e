"""Tests that byte-level BPE encoding matches tiktoken and that decoding is its exact inverse."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.errors import ArtifactError
from patronage.functions.literals import create_local_dataframe
from patronage.llm import byte_bpe
from patronage.llm.pretokens import SPLIT_PATTERN, compile_splitter
from patronage.llm.queries import ENCODING_RANKS
from patronage.llm.vocabularies import read_ranks, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, column, make_documents_df, generate_text

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.load_codec(vocabulary_path(ENCODING_RANKS))


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(read_ranks(vocabulary_path(ENCODING_RANKS)))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text(max_size=100) | st.text("'aeinrst é数\n1"), min_size=1, max_size=6)
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_model_scores_pieces_by_negative_rank(codec):
    model = SentencePieceProcessor(model_proto=codec.model)
    assert [model.get_score(rank) for rank in (0, 300, 50_255)] == [0, -300, -50_255]


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    ranks = SINGLE_BYTE_RANKS | {b"abc": 256}
    custom_codec = byte_bpe.ByteCodec(
        byte_bpe.serialise_model(ranks), compile_splitter()
    )
    texts = ["abc", "abcd"]
    assert custom_codec.encode(pa.array(texts)).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]
    assert make_tiktoken_encoding(ranks).encode_ordinary_batch(texts) == [
        [256],
        [97, 98, 99, 100],
    ]


@pytest.mark.parametrize("ranks", [SINGLE_BYTE_RANKS | {b"ab": 300}, {b"a": 0}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ArtifactError):
        byte_bpe.serialise_model(ranks)


def test_round_trips_edge_case_long_and_duplicate_texts(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 1000) * 320,
        *[generate_text(2, 50, "cc")] * 2,
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"token_ids": F.lit(1), "decoded": F.lit(2)}
    )
    decoded = byte_bpe.with_decoded(byte_bpe.with_token_ids(docs, codec), codec)
    assert column(decoded, "token_ids") == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert column(decoded, "decoded") == [(text or "").encode() for text in texts]
    assert byte_bpe.with_token_ids(docs.limit(0), codec).collect() == []


def test_invalid_token_ids_decode_to_null(spark, codec):
    token_ids = [None, [], [0], [0, None], [-1], [50_256]]
    encoded = create_local_dataframe(
        spark, enumerate(token_ids), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = column(byte_bpe.with_decoded(encoded, codec), "decoded")
    assert decoded == [None, b"", b"!", None, None, None]


def test_round_trip_uses_single_udf_pass_and_preserves_other_columns(
    spark, codec, capsys
):
    # The last text is intentionally invalid UTF-8.
    invalid_doc = spark.range(99, 100).selectExpr(
        "id AS doc_id", "string(unhex('61ff')) AS text"
    )
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "twice", "twice", "long text " * 300_000]
    ).union(invalid_doc)
    conflicting_columns = ["decoded", "_encoded", "token_ids", "round_trip"]
    result = byte_bpe.with_round_trip(
        docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("x"))), codec
    )
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    expected = column(byte_bpe.with_token_ids(docs, codec), "token_ids")
    assert column(result, "token_ids") == expected
    assert column(result, "n_tokens") == list(map(len, expected))
    assert column(result, "round_trip") == [True] * (len(expected) - 1) + [False]
    assert result.select("decoded", "_encoded").distinct().collect() == [("x", "x")]
    assert byte_bpe.with_round_trip(docs.limit(0), codec).collect() == []
