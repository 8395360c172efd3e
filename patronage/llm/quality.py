"""Text quality classifier trained on graded ratings with ordinal regression (``ordinal``).

A linear model over hashed features scores each text, and ordered thresholds map the score to
grades. This yields an expected grade for ranking and the probability of reaching a minimum grade
for filtering.

The features are word and stem presence, plus the relative frequencies of character-class trigrams,
word lengths and consecutive repeated words. Word features are not length-normalized, because a few
words can disqualify a text of any length. A stem counts double when several distinct words share
it, which helps the model generalize to word forms not seen in training.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from patronage.llm.tasks import unique_column_name, map_texts
from patronage.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    sizes_to_offsets,
    hash_strings,
    concat_texts,
    segment_ids,
    record,
    split_words,
)
from patronage.runtime import materialize, share

PREDICTION_TYPE = "struct<expected_grade: double, tail_probability: double>"

_WORD_BITS, _SHAPE_BITS = 20, 12
NUM_FEATURES = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)

_STEM_BYTES = (4, 6)

# Relative frequencies are below 1, so scale them up to be regularized comparably to word features.
_SHARE_SCALE = 8.0

# Smoothing terms added to the text length, because frequencies in short texts are mostly noise.
_EXTRA_WORDS, _EXTRA_BYTES = 20, 120

# Byte classes for trigram features. All other bytes are treated as lowercase letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"`",
    b"()[]{}<>",
    b"-_=+~^",
    b"/\\@",
    b"|",
    b"#$%&*",
    bytes(range(9)),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
# Class 15 is unused, so its trigram index range holds the word length and repetition features.
_WORD_TRAITS = 15 << 8
_LONG_WORD_LENGTH = 24


class QualityModelConfig(NamedTuple):
    """Training settings for the quality model.

    Training uses at most ``max_examples`` rated documents, sampled by hash, or fewer if their total
    feature count exceeds ``max_features``. The sample takes 8 bytes per feature.
    """

    max_examples: int = 10_000
    max_features: int = 5_000_000
    l1_penalty: float = 0.15


class OrdinalModel(NamedTuple):
    """Fitted model with ascending ``grades`` and an ascending threshold for each but the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, min_grade: float) -> pa.Array:
        """Return each text's expected grade and its probability of ``min_grade`` or higher."""
        margins = extract_features(texts).times(self.weights)
        tail_probs = tail_probabilities(margins, self.thresholds)
        return record(
            expected_grade=-np.diff(tail_probs) @ self.grades,
            tail_probability=tail_probs[
                :, np.searchsorted(self.grades, min_grade)
            ].copy(),
        )


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    config: QualityModelConfig = QualityModelConfig(),
) -> OrdinalModel:
    """Train on documents (``doc_id``, ``text``) and their ratings (``doc_id``, ``grade``).

    Ratings with no grade or no matching document are ignored. A document with multiple ratings
    uses the lowest, and null text is treated as empty. If no document is rated, the model has no
    grades.
    """
    grade = F.col("grade").cast("double")
    min_grades = ratings.groupBy("doc_id").agg(F.min(grade).alias("grade")).dropna()
    matched_ratings = min_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    sorted_ratings = matched_ratings.withColumn("lot", F.xxhash64("doc_id")).orderBy(
        "lot"
    )
    sampled_ratings = sorted_ratings.limit(config.max_examples)
    features = map_texts(
        _feature_lists, "text", "array<struct<index: int, value: float>>"
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .select(
            "lot",
            "grade",
            F.xxhash64("text").alias("version"),
            features.alias("features"),
        )
        .groupBy("lot", "grade")
        .agg(F.min_by("features", "version").alias("features"))
    )
    sizes = (
        examples.select("lot", F.size("features").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    if not len(sizes):
        return OrdinalModel(
            np.empty(0), np.empty(0), np.zeros(NUM_FEATURES, np.float32)
        )
    sample_size = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), config.max_features, "right"
    )
    max_hash = sizes["lot"][max(int(sample_size) - 1, 0)].as_py()
    model = _fit_sample(examples.filter(F.col("lot") <= max_hash), config.l1_penalty)
    pa.default_memory_pool().release_unused()
    return model


def prediction(
    spark: SparkSession, model: OrdinalModel, min_grade: float, text_col: str = "text"
) -> Column:
    """Return a column with the expected grade and the probability of ``min_grade`` or higher.

    The column has type ``PREDICTION_TYPE``. Texts are scored in full, and null text is treated as
    empty. The result is null if the model has no grades.
    """
    if not len(model.grades):
        return F.lit(None).cast(PREDICTION_TYPE)
    shared = share(spark, model)
    return map_texts(
        lambda texts: shared.value.predict(texts, min_grade), text_col, PREDICTION_TYPE
    )


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Keep rows whose probability of ``min_grade`` or higher is at least ``min_probability``.

    Rows are scored independently and returned unchanged. A model with no grades keeps every row.
    """
    temp_col = unique_column_name(docs, "quality")
    scored = docs.withColumn(temp_col, prediction(docs.sparkSession, model, min_grade))
    return scored.filter(
        meets_quality_threshold(F.col(temp_col), min_probability)
    ).drop(temp_col)


def meets_quality_threshold(
    prediction_col: Column, min_probability: float = 0.5
) -> Column:
    """Check that the tail probability is at least ``min_probability``. Null predictions pass."""
    return F.coalesce(prediction_col.tail_probability >= min_probability, F.lit(True))


def extract_features(texts: pa.Array) -> SparseRows:
    """Build a sparse feature vector for each text.

    Word and stem features are 1 or 2. Trigram and word shape (length or repetition) features are
    the scaled square root of their relative frequency.
    """
    words, (data, offsets) = split_words(texts, ASCII_NON_ALPHANUMERIC), concat_texts(
        texts
    )
    text_ids = segment_ids(words.bounds)
    word_keys, _ = _count_unique(text_ids << 32 | words.codes)
    slots = _word_and_stem_slots(words.spellings)[word_keys & 0xFFFFFFFF]
    term_keys, term_counts = _count_unique(
        ((word_keys >> 32 << 32)[:, None] | slots)[slots > 0]
    )

    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    word_shapes = np.where(
        is_repeat, 0, np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH)
    )
    shape_keys, shape_counts = _count_unique(
        text_ids << 32 | _WORD_TRAITS + word_shapes
    )

    classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8).astype(
        np.uint16
    )
    trigrams = np.zeros(len(data) + 2, np.uint16)
    trigrams[2 : len(data)] = classes[:-2] << 8 | classes[1:-1] << 4 | classes[2:]
    trigrams[offsets] = trigrams[offsets + 1] = 0
    positions = np.flatnonzero(trigrams)
    trigram_text_ids = segment_ids(np.searchsorted(positions, offsets))
    trigram_keys, trigram_counts = _count_unique(
        trigram_text_ids << 32 | trigrams[positions]
    )

    keys = np.concatenate([term_keys, shape_keys, trigram_keys])
    frequencies = np.r_[
        shape_counts / (np.diff(words.bounds) + _EXTRA_WORDS)[shape_keys >> 32],
        trigram_counts / (np.diff(offsets) + _EXTRA_BYTES)[trigram_keys >> 32],
    ]
    values = np.r_[np.minimum(term_counts, 2), _SHARE_SCALE * np.sqrt(frequencies)]
    order = np.argsort(keys, kind="stable")
    row_offsets = sizes_to_offsets(np.bincount(keys >> 32, minlength=len(texts)))
    return SparseRows(
        keys[order].astype(np.int32), values[order].astype(np.float32), row_offsets
    )


def _fit_sample(examples: DataFrame, l1_penalty: float) -> OrdinalModel:
    sample = examples.toArrow().sort_by("lot")
    feature_lists = sample["features"].combine_chunks()
    indices, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    feature_matrix = SparseRows(indices, values, feature_lists.offsets.to_numpy())
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_ordinal(feature_matrix, labels, NUM_FEATURES, l1_penalty)
    return OrdinalModel(grades, thresholds, weights.astype(np.float32))


def _feature_lists(texts: pa.Array) -> pa.Array:
    indices, values, offsets = extract_features(texts)
    return pa.ListArray.from_arrays(offsets, record(index=indices, value=values))


def _word_and_stem_slots(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word with the feature indices of the word and its stems.

    A stem that spans the whole word gets index 0.
    """
    lengths = pc.binary_length(vocabulary).to_numpy()
    stem_slots = [
        np.where(
            lengths > stem_length,
            _word_slots(pc.binary_slice(vocabulary, 0, stem_length)),
            0,
        )
        for stem_length in _STEM_BYTES
    ]
    return np.column_stack([_word_slots(vocabulary), *stem_slots])


def _word_slots(terms: pa.Array) -> np.ndarray:
    encoded = terms.dictionary_encode()
    slots = (hash_strings(encoded.dictionary) >> np.uint64(64 - _WORD_BITS)).view(
        np.int64
    )
    return slots[encoded.indices.to_numpy()] + (1 << _SHAPE_BITS)


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)
