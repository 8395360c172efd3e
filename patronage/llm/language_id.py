"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is represented by the suffix automaton of a labelled reference text, which accepts
exactly that text's substrings. The automaton greedily parses a document into the longest phrases
found in the reference text. Cross-entropy is estimated as phrase count times bits per phrase,
divided by document length, and the language with the lowest estimate is predicted.

Texts are normalised first: letters are lower-cased and each run of non-letters becomes one space.
"""

import math
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import InsufficientDataError
from patronage.llm.pretokens import characters_matching
from patronage.llm.tasks import unique_column_name, map_texts, text_or_empty
from patronage.llm.texts import (
    sizes_to_offsets,
    split_at_offsets,
    hash_strings,
    concat_texts,
    segment_ids,
    record,
)
from patronage.runtime import share

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang_pred: string, score: double, bits_per_byte: double>"

# Texts are split into blocks of this size for vectorised parsing. Phrases never span blocks.
BLOCK_BYTES = 256

# This byte never occurs in valid UTF-8, so it can safely pad a text's last block.
_PADDING_BYTE = 0xFF

# Baseline cost in bits per byte for text that matches no language.
_LITERAL_BITS = 8


class LanguageIdConfig(NamedTuple):
    """Model size limits. A model takes about 25 bytes per byte of reference text.

    Each language's reference text is built from the distinct lines of about ``sample_documents``
    documents, sampled by hash.
    """

    reference_bytes: int = 1 << 16
    sample_documents: int = 400
    max_languages: int = 256


class Automaton(NamedTuple):
    """The transitions of the suffix automaton of a text of ``size`` bytes. State 0 is the root."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    size: int

    @classmethod
    def of(cls, text: bytes) -> "Automaton":
        """Build the suffix automaton of ``text`` online in linear time (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and transitions[state].setdefault(byte, last) == last:
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = transitions[state][byte]
            if lengths[next_state] > lengths[state] + 1:
                transitions.append(dict(transitions[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = clone = last + 1
                while state >= 0 and transitions[state].get(byte) == next_state:
                    transitions[state][byte], state = clone, suffix_links[state]
        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        sources, labels, targets = np.array(edges, np.int32).reshape(-1, 3).T
        return cls(sources.copy(), labels.astype(np.uint8), targets.copy(), len(text))

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase as a reference text position or one of 256 literals."""
        return math.log2(self.size + 256)

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``blocks``. An unseen byte counts as one phrase."""
        byte_to_column, table = self._parser()
        entries = np.zeros(blocks.shape[1], np.int32)
        counts = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            entries = table.take((entries >> 1) + byte_to_column.take(row))
            counts += entries & 1
        return counts

    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column mapping and the flattened transition table.

        Each entry is twice the next state's row offset, plus 1 if it starts a new phrase.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels))
        width = len(alphabet) + 2
        columns = np.ones(256, np.int32)
        columns[alphabet], columns[_PADDING_BYTE] = np.arange(2, width), 0
        from_root = self.sources == 0
        fallback_row = np.ones(width, np.int32)
        fallback_row[columns[self.labels[from_root]]] += (
            2 * width * self.targets[from_root]
        )
        fallback_row[0] = 0
        table = np.tile(fallback_row, self.targets.max(initial=0) + 1)
        table[self.sources * width + columns[self.labels]] = (
            2 * width * self.targets + from_root
        )
        return columns, table


class LanguageIdentifier(NamedTuple):
    """A fitted model: one automaton per language and the case-folding table for normalisation."""

    automata: dict[str, Automaton]
    folding: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text, returning ``PREDICTION_TYPE`` structs."""
        blocks, text_ids = _blocks(normalise(texts, self.folding))
        block_sizes = np.count_nonzero(blocks != _PADDING_BYTE, axis=0)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, values, len(texts))

        lang_bits = [
            dfa.count_phrases(blocks) * dfa.phrase_bits
            for dfa in self.automata.values()
        ]
        block_bits = np.array([*lang_bits, _LITERAL_BITS * block_sizes], float)
        text_bits = np.array([sum_by_text(bits) for bits in lang_bits or block_bits])
        best_lang = text_bits.argmin(axis=0)
        sizes = sum_by_text(block_sizes)
        probs = np.exp2(-block_bits - np.logaddexp2.reduce(-block_bits, axis=0))
        lang_bytes = sum_by_text(
            block_sizes * probs[best_lang[text_ids], np.arange(len(text_ids))]
        )
        has_prediction = (sizes > 0) & bool(lang_bits)
        sizes = np.maximum(sizes, 1)
        labels = pa.array([*self.automata, UNDETERMINED])
        return record(
            lang_pred=labels.take(np.where(has_prediction, best_lang, len(lang_bits))),
            score=np.where(has_prediction, np.minimum(lang_bytes / sizes, 1), 0.0),
            bits_per_byte=pa.array(text_bits.min(axis=0) / sizes, mask=~has_prediction),
        )


def fit(
    docs: DataFrame, settings: LanguageIdConfig = LanguageIdConfig()
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language label or no letters."""
    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    labelled = labelled.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.xxhash64("text")
    counts_df = labelled.groupBy("lang").agg(
        F.approx_count_distinct(text_hash).alias("texts")
    )
    lang_counts = dict(counts_df.limit(settings.max_languages + 1).collect())
    if len(lang_counts) > settings.max_languages:
        raise InsufficientDataError(
            f"the labels name over {settings.max_languages} languages"
        )
    folding_table = build_case_folding_table()
    if not lang_counts:
        return LanguageIdentifier({}, folding_table)

    def build_reference(group: pa.Table) -> pa.Table:
        reference = _build_reference_text(
            group["text"].combine_chunks(), folding_table, settings.reference_bytes
        )
        return pa.table({"lang": group["lang"][:1], "reference": [reference]})

    count_map = F.create_map(
        *(F.lit(part) for entry in lang_counts.items() for part in entry)
    )
    is_sampled = (
        F.pmod(text_hash, F.greatest(count_map[F.col("lang")], F.lit(1)))
        < settings.sample_documents
    )
    by_lang = labelled.filter(is_sampled).distinct().groupBy("lang")
    references = sorted(
        by_lang.applyInArrow(build_reference, "lang string, reference binary").collect()
    )
    automata = {lang: Automaton.of(bytes(text)) for lang, text in references if text}
    return LanguageIdentifier(automata, folding_table)


def prediction(
    spark: SparkSession, model: LanguageIdentifier, text_col: str = "text"
) -> Column:
    """Return a ``PREDICTION_TYPE`` column with the language predicted from the full text alone.

    ``score`` is the expected fraction of the text in the predicted language: its posterior
    probability averaged over the text's blocks, with an unknown-language baseline of 8 bits per
    byte. Ties go to the first language name in code point order. The result is ``und`` with a
    score of 0 if the text is null, the text has no letters, or the model has no languages.
    """
    model_bc = share(spark, model)
    valid_text = F.make_valid_utf8(text_or_empty(text_col))
    return map_texts(
        lambda texts: model_bc.value.predict(texts),
        valid_text,
        PREDICTION_TYPE,
        3 << 20,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.45,
) -> DataFrame:
    """Return the unmodified rows whose text is in one of ``languages`` (default: any in the model).

    The default ``min_score`` requires the language to cover about half of the text. Null texts and
    texts without letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.automata:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "language")
    is_allowed = F.col(pred_col).lang_pred.isin(
        list(model.automata if languages is None else languages)
    )
    scored_docs = docs.withColumn(pred_col, prediction(docs.sparkSession, model))
    return scored_docs.filter(is_allowed & (F.col(pred_col).score >= min_score)).drop(
        pred_col
    )


def build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lower case and non-letters to a space."""
    letters = characters_matching(r"\p{L}")
    folding_table = np.full(ord(letters[-1]) + 2, ord(" "), np.uint32)
    folding_table[list(map(ord, letters))] = [
        ord(letter.lower()[0]) for letter in letters
    ]
    return folding_table


def normalise(texts: pa.Array, folding_table: np.ndarray) -> pa.Array:
    """Reduce each text to its lower-cased runs of letters, each followed by one space."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        concat_texts(terminated)[0].decode().encode("utf-32-le"), np.uint32
    )
    folded = folding_table.take(code_points, mode="clip")
    is_letter = folded != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    starts = sizes_to_offsets(pc.utf8_length(terminated).to_numpy())[:-1]
    char_offsets = sizes_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    data = folded[keep_mask].tobytes().decode("utf-32-le").encode()
    continuation_idx = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    extra_bytes = np.searchsorted(
        continuation_idx - np.arange(len(continuation_idx)), char_offsets, "right"
    )
    return split_at_offsets(data, char_offsets + extra_bytes)


def _blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded columns of ``BLOCK_BYTES``; also return each column's text index."""
    data, offsets = concat_texts(texts)
    sizes = np.diff(offsets)
    block_offsets = sizes_to_offsets(-(-sizes // BLOCK_BYTES))
    run_lengths = np.column_stack([sizes, -sizes % BLOCK_BYTES]).ravel()
    blocks = np.full(block_offsets[-1] * BLOCK_BYTES, _PADDING_BYTE, np.uint8)
    blocks[np.repeat(np.tile([True, False], len(texts)), run_lengths)] = np.frombuffer(
        data, np.uint8
    )
    return blocks.reshape(-1, BLOCK_BYTES).T.copy(), segment_ids(block_offsets)


def _build_reference_text(
    texts: pa.Array, folding_table: np.ndarray, max_bytes: int
) -> bytes:
    lines = normalise(pc.split_pattern(texts, "\n").flatten(), folding_table).unique()
    return concat_texts(lines.take(np.argsort(hash_strings(lines))))[0][:max_bytes]
