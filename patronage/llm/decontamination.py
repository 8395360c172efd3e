"""Detect and remove benchmark contamination in training documents.

A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Benchmark items are
split into sliding windows (n-grams) of ``window_words`` words; a shorter item is a single window.
The window hashes are broadcast, and each task scans its documents and verifies every hash match
word by word.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tasks import unique_column_name, map_texts, text_or_empty
from patronage.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    GOLDEN_RATIO_64,
    group_into_lists,
    concat_texts,
    record,
    scramble,
    split_words,
    expand_segments,
)
from patronage.operators.ranks import with_running_total
from patronage.runtime import materialize, share

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20

# Indexing this much benchmark text takes about 100 MB. Larger benchmarks need multiple passes.
MAX_BROADCAST_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
OVERLAP_TYPE = f"struct<n_words: long, spans: {_SPANS_TYPE}, items: array<string>>"

_PREFILTER_BITS = 24


class WindowIndex(NamedTuple):
    """Inverted index from distinct windows to benchmark items, sorted by window hash.

    Window ``w`` is the ``lengths[w]`` words of ``codes`` starting at ``starts[w]``. Its posting list
    is ``holders[holder_bounds[w]:holder_bounds[w + 1]]``, whose entries index into ``item_ids``.
    """

    spellings: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    sieve: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray
    item_ids: pa.Array

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return each text's overlap with the indexed items, as ``OVERLAP_TYPE``."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        code_lookup = (
            pc.index_in(words.spellings, value_set=self.spellings)
            .fill_null(-1)
            .to_numpy()
        )
        first_word, window_idx = self._occurrences(code_lookup[words.codes])
        end_word = first_word + self.lengths[window_idx]
        text_idx = np.searchsorted(words.bounds, first_word, "right") - 1
        in_bounds = end_word <= words.bounds[text_idx + 1]
        first_word = first_word[in_bounds]
        end_word = end_word[in_bounds]
        text_idx = text_idx[in_bounds]
        window_idx = window_idx[in_bounds]

        running_max_end = np.maximum.accumulate(end_word)
        is_span_start = np.ones(len(first_word), bool)
        is_span_start[1:] = (first_word[1:] > running_max_end[:-1]) | (
            text_idx[1:] != text_idx[:-1]
        )
        first_word = first_word[is_span_start]
        end_word = running_max_end[np.roll(is_span_start, -1)]
        span_text_idx = text_idx[is_span_start]
        start_char, end_char = _byte_to_char_offsets(
            texts, span_text_idx, words.starts[first_word], words.ends[end_word - 1]
        )
        word_offset = words.bounds[span_text_idx]
        spans = record(
            first_word=first_word - word_offset,
            end_word=end_word - word_offset,
            start=start_char,
            end=end_char,
        )
        return record(
            n_words=np.diff(words.bounds),
            spans=group_into_lists(spans, span_text_idx, len(texts)),
            items=self._items(text_idx, window_idx, len(texts)),
        )

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and window index of every match in ``codes``, sorted by position."""
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for length, hashes in _window_hashes(
            codes, np.flatnonzero(np.bincount(self.lengths))
        ):
            positions = np.flatnonzero(self.sieve.take(_prefilter_slots(hashes)))
            lower_bounds = np.searchsorted(self.hashes, hashes[positions])
            candidate_idx, offset = expand_segments(
                np.searchsorted(self.hashes, hashes[positions], "right") - lower_bounds
            )
            positions = positions[candidate_idx]
            window_idx = lower_bounds[candidate_idx] + offset
            is_match = self.lengths[window_idx] == length
            for shift in range(length):
                expected = self.codes.take(self.starts[window_idx] + shift, mode="clip")
                is_match &= codes[positions + shift] == expected
            matches.append((positions[is_match], window_idx[is_match]))
        positions, window_idx = map(np.concatenate, zip(*matches))
        order = np.argsort(positions, kind="stable")
        return positions[order], window_idx[order]

    def _items(self, text: np.ndarray, window_idx: np.ndarray, count: int) -> pa.Array:
        text, window_idx = _distinct_pairs(text, window_idx)
        posting_starts = self.holder_bounds[window_idx]
        match_idx, offset = expand_segments(
            self.holder_bounds[window_idx + 1] - posting_starts
        )
        text, item_idx = _distinct_pairs(
            text[match_idx], self.holders[posting_starts[match_idx] + offset]
        )
        return group_into_lists(self.item_ids.take(item_idx), text, count)


def build_index(item_ids: pa.Array, texts: pa.Array, window_words: int) -> WindowIndex:
    """Build a window index for the given items, deduplicating windows across items."""
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    word_counts = np.diff(words.bounds)
    item_idx, position = expand_segments(
        np.where(word_counts > 0, np.maximum(word_counts - window_words, 0) + 1, 0)
    )
    starts = words.bounds[item_idx] + position
    lengths = np.minimum(word_counts, window_words)[item_idx]
    hashes = np.zeros(len(item_idx), np.uint64)
    for length, hashes_by_position in _window_hashes(words.codes, np.unique(lengths)):
        hashes[lengths == length] = hashes_by_position[starts[lengths == length]]
    order = np.argsort(hashes, kind="stable")
    item_idx = item_idx[order]
    starts = starts[order]
    lengths = lengths[order]
    hashes = hashes[order]

    is_new_window = np.ones(len(item_idx), bool)
    is_new_window[1:] = lengths[1:] != lengths[:-1]
    for shift in range(window_words):
        word_codes = words.codes[starts + np.minimum(shift, lengths - 1)]
        is_new_window[1:] |= word_codes[1:] != word_codes[:-1]
    unique_idx = np.flatnonzero(is_new_window)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(hashes)] = True
    return WindowIndex(
        spellings=words.spellings,
        codes=words.codes,
        hashes=hashes[unique_idx],
        sieve=prefilter,
        starts=starts[unique_idx].astype(np.int32),
        lengths=lengths[unique_idx].astype(np.int32),
        holders=item_idx.astype(np.int32),
        holder_bounds=np.append(unique_idx, len(item_idx)).astype(np.int32),
        item_ids=item_ids.cast(pa.string()),
    )


def with_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    output_col: str = "overlap",
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing the overlap between ``text`` and the benchmark.

    ``benchmark_df`` has the columns ``item_id`` and ``text``. The struct contains ``n_words``; the
    matched ``spans``, as word and character offsets (zero-based, end-exclusive); the matched word
    count ``n_hit``; the sorted IDs of the matched ``items``; and a ``contaminated`` flag.

    Null and empty texts have no words in either input. Duplicate documents each get a result, and
    duplicate items count once. Items with a null ID are matched but not listed. No shuffle is
    needed unless the benchmark exceeds ``max_broadcast_bytes``.
    """
    block_overlaps = [
        _find_block_overlaps(block_df, window_words)
        for block_df in _blocks(benchmark_df, max_broadcast_bytes)
    ]
    if len(block_overlaps) == 1:
        return docs_df.withColumn(output_col, block_overlaps[0]).withColumn(
            output_col, _flag_contamination(F.col(output_col))
        )

    digest_col = unique_column_name(docs_df, "digest")
    merged_col = unique_column_name(docs_df, "found")
    keyed_df = docs_df.withColumn(
        digest_col, F.unhex(F.sha2(text_or_empty("text"), 256))
    )
    partial_dfs = (
        keyed_df.select(digest_col, overlap.alias("part")) for overlap in block_overlaps
    )
    merged_overlap = F.struct(
        F.max("part.n_words").alias("n_words"),
        _merge_spans(F.flatten(F.collect_set("part.spans"))).alias("spans"),
        F.flatten(F.collect_set("part.items")).alias("items"),
    )
    overlaps_df = (
        reduce(DataFrame.union, partial_dfs)
        .groupBy(digest_col)
        .agg(merged_overlap.alias(merged_col))
    )
    result_df = keyed_df.join(materialize(overlaps_df), digest_col).withColumn(
        output_col, _flag_contamination(F.col(merged_col))
    )
    return result_df.drop(digest_col, merged_col)


def remove_contaminated_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Return the uncontaminated documents unchanged. See ``with_overlap`` for edge cases."""
    overlap_col = unique_column_name(docs_df, "overlap")
    flagged_df = with_overlap(docs_df, benchmark_df, overlap_col, **options)
    return flagged_df.filter(~F.col(overlap_col).contaminated).drop(overlap_col)


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Return every document with its matched spans removed from ``text``. Null text stays null."""
    overlap_col = unique_column_name(docs_df, "overlap")
    spans = F.col(overlap_col).spans
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length("text")))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substr("text", start + 1, end - start)
    )
    cleaned_text = F.when(
        F.size(spans) > 0, F.array_join(clean_segments, "")
    ).otherwise(F.col("text"))
    return (
        with_overlap(docs_df, benchmark_df, overlap_col, **options)
        .withColumn("text", cleaned_text)
        .drop(overlap_col)
    )


def _blocks(benchmark_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks. A block may exceed ``max_bytes`` by less than one item."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    item_bytes = F.octet_length("text").cast("long")
    total_bytes = items_df.agg(F.zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes <= max_bytes:
        return [items_df]
    cumulative_df = with_running_total(
        items_df.distinct(), "reach", item_bytes, [], ["item_id", "text"]
    )
    block_id = F.floor((F.col("reach") - item_bytes) / max_bytes)
    return [
        cumulative_df.filter(block_id == i)
        for i in range(math.ceil(total_bytes / max_bytes))
    ]


def _find_block_overlaps(block_df: DataFrame, window_words: int) -> Column:
    items = block_df.toArrow()
    item_ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
    broadcast_index = share(
        block_df.sparkSession, build_index(item_ids, texts, window_words)
    )
    return map_texts(
        lambda batch: broadcast_index.value.overlaps(batch), "text", OVERLAP_TYPE
    )


def _flag_contamination(overlap: Column) -> Column:
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        overlap.spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    items = F.array_sort(F.array_distinct(F.array_compact(overlap["items"])))
    return (
        overlap.withField("items", items)
        .withField("n_hit", n_hit)
        .withField(
            "contaminated", (n_hit > 0) & (WORDS_PER_HIT * n_hit >= overlap.n_words)
        )
    )


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end_word", F.greatest(last_span.end_word, span.end_word)
        )
        extended_span = extended_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        should_merge = span.first_word <= last_span.end_word
        return F.when(should_merge, merged_spans).otherwise(F.array_append(acc, span))

    return F.aggregate(
        F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_or_append
    )


def _window_hashes(
    codes: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length in ``lengths`` with the hashes of all sliding windows of that length."""
    word_hashes = scramble(codes.astype(np.uint64))
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1]
        hashes += word_hashes[length - 1 :]
        hashes *= GOLDEN_RATIO_64
        if length in lengths:
            yield length, hashes


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _byte_to_char_offsets(
    texts: pa.Array, text: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in the concatenated texts to character offsets within each given text."""
    data, text_offsets = concat_texts(texts)
    continuation_positions = np.flatnonzero(
        np.frombuffer(data, np.uint8) & 0xC0 == 0x80
    )
    text_char_starts = text_offsets[text] - np.searchsorted(
        continuation_positions, text_offsets[text]
    )
    return [
        offsets - np.searchsorted(continuation_positions, offsets) - text_char_starts
        for offsets in byte_offsets
    ]
