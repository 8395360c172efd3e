"""Vectorized text utilities on flat NumPy arrays, avoiding per-byte or per-word Python objects."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Kernels need tens of bytes of working memory per byte of text in a batch.
TEXT_BATCH_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in order; text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``spellings[code]`` gives a word's bytes. ``starts`` and ``ends`` hold each word's byte offsets
    in the concatenated texts.
    """

    codes: np.ndarray
    spellings: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        return hash_strings(self.spellings)[self.codes]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts on ASCII ``separators``, lowercasing A-Z if ``lower`` is set."""
    data, offsets = concat_texts(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = (data.lower() if lower else data).translate(None, separators)
    encoded = split_at_offsets(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return Words(encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    data, offsets = _buffers(texts)
    return bytes(data[offsets[0] : offsets[-1]]), offsets - offsets[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets; the inverse of ``concat_texts``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield similarly sized batches of whole texts.

    A batch may exceed ``max_bytes``, but by less than the size of one text.
    """
    _, offsets = _buffers(texts)
    num_batches = (offsets[-1] - offsets[0]) // max_bytes + 1
    splits = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], num_batches + 1)[1:-1]
    )
    for start, end in pairwise(np.unique([0, *splits, len(texts)])):
        yield texts[start:end]


def row_slabs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice a record batch to match the ``iter_text_batches`` of its ``text`` column."""
    start = 0
    for batch in iter_text_batches(rows["text"]):
        yield rows.slice(start, len(batch))
        start += len(batch)


def iter_batch_ranges(
    offsets: np.ndarray, max_size: float
) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive segments that fit in ``max_size`` or hold a single segment."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and position within the segment."""
    offsets = sizes_to_offsets(sizes)
    segment_indices = segment_ids(offsets)
    return segment_indices, np.arange(offsets[-1]) - offsets[segment_indices]


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, count: int
) -> pa.Array:
    """Group values into ``count`` lists by ``group_ids``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(count + 1)), values
    )


def record(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def scramble(values: np.ndarray) -> np.ndarray:
    """Decorrelate unsigned 64-bit integers with the SplitMix64 mixing function."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _buffers(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    if not len(texts):
        return memoryview(b""), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    return memoryview(data or b""), np.frombuffer(
        offsets, np.int64, len(binary) + 1, 8 * binary.offset
    )
