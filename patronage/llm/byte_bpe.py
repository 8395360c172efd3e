"""Byte-level BPE encoding and decoding with a SentencePiece model built from merge ranks.

SentencePiece's BPE repeatedly merges the adjacent pair that forms the highest-scoring piece,
leftmost first. With one character per byte, the negated rank as the score and no normalisation,
this is equivalent to merging by rank. The model is serialised directly in protobuf wire format,
with no training step.
"""

import struct
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.errors import ArtifactError
from patronage.llm.pretokens import PreTokenizer, compile_splitter
from patronage.llm.tasks import unique_column_name, map_texts, text_or_empty
from patronage.llm.texts import (
    TEXT_BATCH_BYTES,
    sizes_to_offsets,
    split_at_offsets,
    concat_texts,
    record,
    iter_batch_ranges,
)
from patronage.llm.vocabularies import read_ranks
from patronage.runtime import share

# Each byte maps to the code point at its value plus this offset, which takes two bytes in UTF-8.
_PIECE_CODE_POINT_OFFSET = 0x100

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_TRAINER_VOCABULARY_SIZE = 4
_TRAINER_UNKNOWN_ID = 40
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_TYPE_UNKNOWN, _MODEL_TYPE_BPE = 2, 2


class ByteCodec:
    """Encodes and decodes Arrow arrays using a model produced by ``serialise_model``."""

    def __init__(self, model: bytes, splitter: PreTokenizer) -> None:
        self.model = model
        self._splitter = splitter

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text. Each distinct pre-token is encoded only once."""
        data, text_offsets, pretoken_offsets = self._splitter.split(texts)
        pretokens = split_at_offsets(data, pretoken_offsets).dictionary_encode()
        ids = self._encode_pretokens(pretokens.dictionary).take(pretokens.indices)
        list_offsets = ids.offsets.take(np.searchsorted(pretoken_offsets, text_offsets))
        return pa.ListArray.from_arrays(list_offsets, ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        list_offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        token_lists = pa.LargeListArray.from_arrays(
            list_offsets, tokens, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens, using exact vocabulary matches even if no merges produce them."""
        vocab_ids = pc.index_in(pretokens, value_set=self._tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        pieces = _to_pieces(pretokens.filter(~in_vocab))
        merged_ids = self._processor.encode(pieces, num_threads=1) if pieces else []
        token_counts = np.ones(len(pretokens), np.int64)
        token_counts[~in_vocab] = list(map(len, merged_ids))
        ids = np.repeat(vocab_ids.fill_null(0).to_numpy(), token_counts)
        ids[np.repeat(~in_vocab, token_counts)] = np.fromiter(
            chain.from_iterable(merged_ids), np.int32
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(token_counts), ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return _from_pieces(pieces)


def load_codec(path: str) -> ByteCodec:
    """Load a codec from a rank file, using ``pretokens.SPLIT_PATTERN`` for pre-tokenization."""
    return ByteCodec(serialise_model(read_ranks(path)), compile_splitter())


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with ranks as ids and an unused final ``<unk>`` piece."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ArtifactError("the ranks must count up from 0 without gaps")
    if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
        raise ArtifactError(
            "the tokens must include every single byte, and none may be empty"
        )
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, piece.encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, piece in enumerate(_to_pieces(pa.array(tokens)))
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    trainer_spec = (
        _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        + _encode_protobuf_field(_TRAINER_VOCABULARY_SIZE, len(pieces))
        + _encode_protobuf_field(_TRAINER_UNKNOWN_ID, len(tokens))
    )
    normalizer_spec = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    piece_fields = b"".join(
        _encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces
    )
    return (
        piece_fields
        + _encode_protobuf_field(_MODEL_TRAINER, trainer_spec)
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer_spec)
    )


def with_token_ids(
    docs: DataFrame, codec: ByteCodec, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``token_ids`` column without a shuffle.

    Rows are encoded independently, with no truncation or special-token handling. Null and empty
    texts produce no tokens, and invalid UTF-8 bytes are encoded as replacement characters.
    """
    shared_codec = share(docs.sparkSession, codec)
    valid_text = F.make_valid_utf8(text_or_empty(text_col))
    ids = map_texts(
        lambda texts: shared_codec.value.encode(texts), valid_text, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def with_decoded(
    encoded_df: DataFrame, codec: ByteCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or overwrite the binary ``decoded`` column.

    The result is null if the id list is null or contains a null or out-of-vocabulary id.
    """
    shared_codec = share(encoded_df.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_ranges = iter_batch_ranges(
            id_lists.offsets.to_numpy().astype(np.int64), TEXT_BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                shared_codec.value.decode(id_lists[start:end])
                for start, end in batch_ranges
            ]
        )

    return encoded_df.withColumn("decoded", decode(ids_col))


def with_round_trip(
    docs: DataFrame, codec: ByteCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Encoding and decoding run in the same Python worker, so the ids are sent to the JVM once and the
    decoded bytes are never sent. Existing columns with these names are overwritten. Edge cases are
    handled as in ``with_token_ids``, so invalid UTF-8 fails the round-trip check.
    """
    shared_codec = share(docs.sparkSession, codec)
    temp_col = unique_column_name(docs, "encoded")

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = shared_codec.value.encode(texts)
        return record(
            ids=ids,
            same=pc.equal(shared_codec.value.decode(ids), texts.cast(pa.binary())),
        )

    valid_text = F.make_valid_utf8(text_or_empty(text_col))
    encoded = F.col(temp_col)
    round_trip_result = map_texts(
        encode_and_verify, valid_text, "struct<ids: array<int>, same: boolean>"
    )
    output_columns = {
        "token_ids": encoded.ids,
        "n_tokens": F.size(encoded.ids).cast("long"),
        "round_trip": encoded.same & F.is_valid_utf8(text_or_empty(text_col)),
    }
    return (
        docs.withColumn(temp_col, round_trip_result)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _to_pieces(tokens: pa.Array) -> list[str]:
    data, offsets = concat_texts(tokens)
    code_points = np.frombuffer(data, np.uint8).astype("<u2") + _PIECE_CODE_POINT_OFFSET
    utf8_bytes = code_points.tobytes().decode("utf-16-le").encode()
    return (
        split_at_offsets(utf8_bytes, 2 * offsets)
        .cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _from_pieces(pieces: list[str]) -> pa.Array:
    code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
    return split_at_offsets(
        (code_points - _PIECE_CODE_POINT_OFFSET).astype(np.uint8),
        sizes_to_offsets(list(map(len, pieces))),
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
