"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

The split pattern is hand-compiled into a nine-state transducer. The pattern has one character of
lookahead, so a transition can flag a pre-token start at the previous character as well as at the
current one.
"""

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from patronage.llm.texts import concat_texts
from patronage.llm.transducers import transduce

# The byte-level BPE pre-tokenization regex that the transducer implements.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character classes the pattern distinguishes. BLANK is any whitespace other than a space, and
# the last four are the letters used in contractions.
_CharClass = IntEnum(
    "_Kind", "OTHER QUOTE DIGIT SPACE BLANK LETTER STMD RV E L", start=0
)
# The state tracks the current pre-token: empty, a run of one class, or a contraction prefix.
_State = IntEnum(
    "_State", "START OTHERS DIGITS LETTERS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)

_STARTS_HERE, _STARTED_BEFORE = 1, 2

# Flag set on the character class of the last character in each text.
_LAST = 16


class PreTokens(NamedTuple):
    """Concatenated texts with the byte offsets of their text and pre-token boundaries."""

    data: bytes
    text_offsets: np.ndarray
    offsets: np.ndarray


class PreTokenizer(NamedTuple):
    """Lookup tables for code point -> character class and (state, symbol) -> (state, flags)."""

    kinds: np.ndarray
    transitions: np.ndarray

    def split(self, texts: pa.Array) -> PreTokens:
        """Split valid UTF-8 texts into ``SPLIT_PATTERN`` matches, which fully cover each text."""
        data, text_offsets = concat_texts(texts)
        symbols = self.kinds.take(
            np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        )
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        text_ends = np.searchsorted(char_offsets, text_offsets)
        symbols[text_ends[text_ends > 0] - 1] |= _LAST
        flags = transduce(self._step, symbols).emissions.ravel()[: len(symbols)]
        is_start = flags & _STARTS_HERE > 0
        is_start[:-1] |= flags[1:] & _STARTED_BEFORE > 0
        offsets = np.append(char_offsets.take(np.flatnonzero(is_start)), len(data))
        return PreTokens(data, text_offsets, offsets)

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        packed = self.transitions.take(states * (2 * _LAST) + symbols)
        return packed >> 2, packed & 3


@cache
def compile_splitter() -> PreTokenizer:
    """Build the transducer for ``SPLIT_PATTERN``."""
    transitions = np.zeros((len(_State), 2 * _LAST), np.uint16)
    for state in _State:
        for char_class in _CharClass:
            next_state, flags = _transition(state, char_class)
            transitions[state, char_class] = next_state << 2 | flags
            is_incomplete = next_state in (_State.QUOTE_RV, _State.QUOTE_L)
            transitions[state, char_class | _LAST] = flags | (
                _STARTS_HERE if is_incomplete else 0
            )
    return PreTokenizer(_build_char_class_table(), transitions.ravel())


@cache
def characters_matching(pattern: str) -> str:
    """Return all characters that match ``pattern`` in the tokenizer's regex engine.

    That engine's Unicode tables differ from Python's.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return encoding.decode(encoding.encode_ordinary(all_chars))


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, int]:
    run_state = {
        _CharClass.OTHER: _State.OTHERS,
        _CharClass.QUOTE: _State.OTHERS,
        _CharClass.DIGIT: _State.DIGITS,
        _CharClass.SPACE: _State.SPACE,
        _CharClass.BLANK: _State.BLANK,
    }.get(char_class, _State.LETTERS)
    entry_state = _State.QUOTE if char_class == _CharClass.QUOTE else run_state
    match state, char_class:
        case _State.SPACE | _State.BLANK, _CharClass.SPACE | _CharClass.BLANK:
            return run_state, 0
        case _State.SPACE, _:
            return run_state, _STARTED_BEFORE
        case _State.BLANK, _:
            return entry_state, _STARTED_BEFORE | _STARTS_HERE
        case (
            (_State.QUOTE, _CharClass.STMD)
            | (_State.QUOTE_RV, _CharClass.E)
            | (_State.QUOTE_L, _CharClass.L)
        ):
            return _State.START, 0
        case _State.QUOTE, _CharClass.RV:
            return _State.QUOTE_RV, 0
        case _State.QUOTE, _CharClass.L:
            return _State.QUOTE_L, 0
        case _State.QUOTE, _:
            return _transition(_State.OTHERS, char_class)
        case _State.QUOTE_RV | _State.QUOTE_L, _:
            next_state, flags = _transition(_State.LETTERS, char_class)
            return next_state, flags | _STARTED_BEFORE
    return (run_state, 0) if run_state == state else (entry_state, _STARTS_HERE)


def _build_char_class_table() -> np.ndarray:
    chars_by_class = {
        _CharClass.LETTER: characters_matching(r"\p{L}"),
        _CharClass.DIGIT: characters_matching(r"\p{N}"),
        _CharClass.BLANK: characters_matching(r"\s"),
        _CharClass.SPACE: " ",
        _CharClass.QUOTE: "'",
        _CharClass.STMD: "stmd",
        _CharClass.RV: "rv",
        _CharClass.E: "e",
        _CharClass.L: "l",
    }
    class_table = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    for char_class, characters in chars_by_class.items():
        class_table[list(map(ord, characters))] = char_class
    return class_table
