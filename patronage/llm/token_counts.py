"""Byte-level BPE token counting with finite-state transducers.

The tokenizer is compiled into a cascade of two deterministic transducers. The first marks where
pre-tokens end (``pretokens``). The second reads the marked bytes, and each transition emits the
number of tokens it completes. Both run over chunks whose state maps are composed by a prefix scan
(``transducers``). A text's tokens are never materialized.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import ArtifactError
from patronage.llm.pretokens import PreTokenizer, compile_splitter
from patronage.llm.tasks import map_texts, text_or_empty
from patronage.llm.texts import GOLDEN_RATIO_64
from patronage.llm.transducers import CHUNK_SYMBOLS, START, transduce
from patronage.llm.vocabularies import piece_bytes
from patronage.runtime import share

# Flag set on the last byte of each pre-token.
_LAST = 256

# A transition is packed into 64 bits: state and symbol in the high half, next state and emitted
# count in the low half.
_SYMBOL_BITS = 9
_COUNT_BITS = 10
_SLOT_BITS = 22

# Check the state limit at this interval, even within a single long text.
_SYMBOLS_PER_SCAN = 8192 * CHUNK_SYMBOLS

_NO_MERGE = 1 << 30


class MergeTransducer:
    """BPE merging as a deterministic transducer from bytes to token counts.

    A state holds the pending bytes since the last token boundary that further input cannot change.
    BPE has bounded lookahead (Berglund and van der Merwe, 2023), so the state space is finite, but
    too large to enumerate. Transitions are therefore compiled lazily into a fixed-size cache. The
    cache is reset when it exceeds ``max_states``, which does not affect the counts.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_states: int = 600_000
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._unfinished = {b""} | {
            token[:size] for token in tokens for size in range(len(token))
        }
        self._max_states = max_states
        self._table: np.ndarray | None = None
        self._pending: list[bytes] = []
        self._state_of: dict[bytes, int] = {}
        self._known_boundaries: dict[bytes, int] = {}

    def count(
        self, data: bytes, pretoken_offsets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Count tokens between consecutive ``offsets``, which must be pre-token boundaries."""
        symbols = np.frombuffer(data, np.uint8).astype(np.uint16)
        symbols[pretoken_offsets[1:] - 1] |= _LAST
        cumulative_counts = np.zeros(len(offsets), np.int64)
        pending = b""
        for batch_start in range(0, len(symbols), _SYMBOLS_PER_SCAN):
            self._make_room()
            batch = symbols[batch_start : batch_start + _SYMBOLS_PER_SCAN]
            scan = transduce(self._step, batch, start=self._state(pending))
            cumulative_counts += scan.emitted_before(
                np.clip(offsets - batch_start, 0, len(batch))
            )
            pending = self._pending[scan.states[-1]]
        return np.diff(cumulative_counts)

    def _make_room(self) -> None:
        if self._table is None or len(self._pending) > self._max_states:
            self._table = np.full(1 << _SLOT_BITS, -1, np.int64)
            self._pending, self._state_of = [b""], {b"": START}
        if len(self._known_boundaries) > self._max_states:
            self._known_boundaries = {}

    def _state(self, pending: bytes) -> int:
        state = self._state_of.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states << _SYMBOL_BITS | symbols
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries >> 32 != keys)
        if misses.size:
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.fromiter(
                map(self._compile, new_keys.tolist()), np.int64, len(new_keys)
            )
            self._table[slots[misses]] = entries[misses] = (new_keys << 32 | compiled)[
                inverse
            ]
        return (entries & 0xFFFFFFFF) >> _COUNT_BITS, entries & (1 << _COUNT_BITS) - 1

    def _compile(self, key: int) -> int:
        """Compute the packed next state and emitted token count for one transition.

        For any continuation, the token covering the next byte starts at a position where the
        remaining pending bytes form a token prefix, and the bytes before that position merge
        independently. Boundaries common to all such positions are final.
        """
        text = self._pending[key >> _SYMBOL_BITS] + bytes([key & 0xFF])
        if key & _LAST:
            return START << _COUNT_BITS | self._boundaries(text).bit_count()
        final_mask = -1
        for pos in range(len(text) + 1):
            if final_mask and text[pos:] in self._unfinished:
                final_mask &= self._boundaries(text[:pos])
        return (
            self._state(text[final_mask.bit_length() :]) << _COUNT_BITS
            | final_mask.bit_count()
        )

    def _boundaries(self, text: bytes) -> int:
        """Return a bitmask of the bytes that end a token when ``text`` is merged in isolation."""
        mask = self._known_boundaries.get(text)
        if mask is None:
            mask = 0
            for token in reversed(self._merge(text)):
                mask = (mask << 1 | 1) << len(token) - 1
            self._known_boundaries[text] = mask
        return mask

    def _merge(self, text: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [text[pos : pos + 1] for pos in range(len(text))]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank((parts[index - 1], parts[index]), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((parts[index], parts[index + 1]), _NO_MERGE)
        return parts


class TokenCounter(NamedTuple):
    """A compiled tokenizer. Each occurrence of a special token in ``specials`` counts as one."""

    splitter: PreTokenizer
    merger: MergeTransducer
    specials: tuple[str, ...] = ()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.specials:
            return self._count_ordinary(texts)
        longest_first = sorted(self.specials, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        counts_with_special = self._count_ordinary(segments.flatten()) + 1
        return (
            np.add.reduceat(counts_with_special, segments.offsets.to_numpy()[:-1]) - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = self.splitter.split(texts)
        return self.merger.count(
            pretokens.data, pretokens.offsets, pretokens.text_offsets
        )


def compile_tokenizer(path: str) -> TokenCounter:
    """Compile a Hugging Face ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ArtifactError(f"{path} is not a plain byte-level BPE tokenizer")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merger = MergeTransducer(
        [(piece_bytes(left), piece_bytes(right)) for left, right in pairs]
    )
    return TokenCounter(
        compile_splitter(), merger, tuple(token["content"] for token in added_tokens)
    )


def with_token_count(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    Each row is counted independently, without truncation or BOS/EOS tokens. Null and empty texts
    have zero tokens, and invalid UTF-8 bytes count as replacement characters.
    """
    shared = share(docs.sparkSession, counter)
    valid_text = F.make_valid_utf8(text_or_empty(text))
    token_count = map_texts(
        lambda texts: pa.array(shared.value.count(texts)), valid_text, "long"
    )
    return docs.withColumn("n_tokens", token_count)
