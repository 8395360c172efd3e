"""Document scoring with a gated recurrent language model trained on the corpus itself.

Each text is tokenised into lower-cased words followed by an end token. The network (``gru``) uses a
fixed set of symbols: the most frequent tokens get their own, and all other words map to the symbol
of their suffix class. Within a class, word probabilities come from corpus counts with add-one
smoothing, so the model is a proper distribution over a vocabulary of any size.

The vocabulary stays in a DataFrame. Frequent words are broadcast; the rest are looked up by a join.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.gru import Network, NetworkShape, Trainer
from patronage.llm.tasks import set_default_arrow_batch_size, text_or_empty
from patronage.llm.texts import (
    Words,
    sizes_to_offsets,
    concat_texts,
    segment_ids,
    row_slabs,
    iter_text_batches,
    split_words,
)
from patronage.operators.sums import tree_sum_partitions
from patronage.runtime import materialize, share

# Words are never empty, so the empty string is a safe end token.
END_TOKEN = b""

# Above this many buffered word counts, a task merges them, and flushes if over half as many remain.
_MAX_BUFFERED_COUNTS = 1_000_000

# Tokens per scoring batch. Large enough that even long texts are batched with others.
_TOKENS_PER_BATCH = 4_000_000

# Resolution of the log-scale count histogram used to select the words to broadcast.
_LEVELS_PER_DOUBLING = 4
_MAX_BROADCAST_WORD_BYTES = 64


class LanguageModelConfig(NamedTuple):
    """Model hyperparameters. Training runs one round per learning rate, each on its own shard."""

    shape: NetworkShape = NetworkShape()
    endings: int = 509
    window: int = 24
    learning_rates: Sequence[float] = (0.03, 0.02, 0.01)
    max_broadcast_words: int = 500_000


class Lexicon(NamedTuple):
    """The most frequent tokens with their counts and symbols, and each suffix class's symbol."""

    spellings: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    ending_symbols: np.ndarray
    end: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count (0 if absent). ``tokens`` must be distinct."""
        positions = (
            pc.index_in(self.spellings, value_set=tokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        symbols = self.ending_symbols[suffix_classes(tokens, len(self.ending_symbols))]
        counts = np.zeros(len(tokens), np.int64)
        symbols[positions[hits]], counts[positions[hits]] = (
            self.symbols[hits],
            self.counts[hits],
        )
        return symbols, counts

    def sequence(self, words: Words, symbols: np.ndarray) -> np.ndarray:
        """Encode texts as one symbol sequence, with the end symbol after each text."""
        return np.insert(symbols[words.codes], words.bounds[1:], self.end)

    def leading(self, size: int) -> "Lexicon":
        """Return this lexicon truncated to its ``size`` most frequent tokens."""
        tokens = pa.concat_arrays([self.spellings[:size]])
        counts = self.counts[:size]
        symbols = self.symbols[:size]
        return self._replace(spellings=tokens, counts=counts, symbols=symbols)


class LanguageModel(NamedTuple):
    """A trained model. ``vocabulary`` holds the ``count`` of every ``word`` and of the end token.

    A symbol's mass is the sum of ``count + 1`` over its words, plus 1 if it is a suffix class.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    train_texts: int
    lexicon: Lexicon
    masses: np.ndarray
    network: Network
    window: int


def fit(
    docs: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    text_col: str = "text",
) -> LanguageModel:
    """Build the vocabulary from ``docs``, then train the network on them for one epoch.

    In each round, every task trains a replica on its partition, and the replicas are averaged,
    weighted by token count. Null texts are treated as empty, and duplicate rows count each time.
    Empty input gives a model that is uniform over its symbols.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    vocabulary = materialize(count_tokens(texts, settings.endings))
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING).alias("level")
    histogram = (
        vocabulary.groupBy(
            "ending", level, (F.col("word") == END_TOKEN).alias("is_end")
        )
        .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
        .to_pandas()
    )
    word_stats = histogram[~histogram.is_end]
    n_texts = int(histogram.tokens[histogram.is_end].sum())
    cum_words = (
        word_stats.groupby("level").words.sum().sort_index(ascending=False).cumsum()
    )
    cutoff_level = max(
        cum_words.index[cum_words > settings.max_broadcast_words], default=-1
    )
    is_short = F.length("word").between(1, _MAX_BROADCAST_WORD_BYTES)
    frequent_words = vocabulary.where((level > int(cutoff_level)) & is_short).toArrow()
    suffix_masses = np.bincount(
        word_stats.ending, word_stats.words + word_stats.tokens, settings.endings
    )
    lexicon, masses = _build_lexicon(
        frequent_words, suffix_masses, n_texts, settings.shape.symbols
    )

    network = Network.untrained(settings.shape, lexicon.end, masses)
    shard_id = F.pmod(F.xxhash64("text"), F.lit(len(settings.learning_rates)))
    for round_idx, learning_rate in enumerate(settings.learning_rates):
        shard = texts.where(shard_id == round_idx)
        network = _train(
            shard, lexicon.leading(len(masses)), network, settings.window, learning_rate
        )
    totals = int(histogram.tokens.sum()), int(histogram.words.sum()), n_texts
    return LanguageModel(vocabulary, *totals, lexicon, masses, network, settings.window)


def score(
    docs: DataFrame,
    model: LanguageModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each document's log10 probability as ``score``.

    Also returns ``base_score`` (the same under an add-one unigram model), ``n_tokens`` and
    ``n_known`` (tokens seen in training). A null or empty text is scored as the end token alone,
    and long texts are not truncated. Rows with the same key (including null) and text are
    deduplicated. Other columns are dropped.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    model_bc = share(
        docs.sparkSession, (model.lexicon, model.masses, model.network, model.window)
    )
    texts = docs.select(
        F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    partial_scores = texts.withColumn("version", F.hash("text")).mapInArrow(
        lambda batches: _score_partition(batches, *model_bc.value),
        f"key {texts.schema['key'].dataType.simpleString()}, version int, n_tokens long,"
        " n_listed long, listed_logs double, unlisted array<binary>, symbol_logs double",
    )
    # Attach a document's statistics to its first exploded row only. Documents with no
    # out-of-lexicon words get a placeholder join key that cannot match a real word.
    doc_stats = F.struct("n_tokens", "n_listed", "listed_logs", "symbol_logs")
    placeholder_key = F.concat(F.lit(" "), F.hash("key").cast("string")).cast("binary")
    lookups = partial_scores.select("*", F.posexplode_outer("unlisted")).select(
        "key",
        "version",
        F.when(F.zeroifnull("pos") == 0, doc_stats).alias("figures"),
        F.coalesce("col", placeholder_key).alias("word"),
    )
    n_copies = F.count("figures")
    doc_totals = (
        lookups.join(model.vocabulary.select("word", "count"), "word", "left")
        .groupBy("key", "version")
        .agg(
            F.max("figures.n_tokens").alias("n_tokens"),
            F.max("figures.symbol_logs").alias("symbol_logs"),
            (F.max("figures.n_listed") + F.count("count") / n_copies)
            .cast("long")
            .alias("n_known"),
            (
                F.max("figures.listed_logs")
                + F.zeroifnull(F.sum(F.log1p("count"))) / n_copies
            ).alias("count_logs"),
        )
    )
    log_count_sum = F.col("count_logs") + math.log1p(model.train_texts)
    total_mass = model.train_tokens + model.distinct_tokens + 1
    return doc_totals.select(
        F.col("key").alias(key_col),
        "n_tokens",
        (F.col("n_known") + int(model.train_texts > 0)).alias("n_known"),
        (
            (log_count_sum - F.col("n_tokens") * math.log(total_mass)) / math.log(10)
        ).alias("base_score"),
        ((log_count_sum + F.col("symbol_logs")) / math.log(10)).alias("score"),
    )


def count_tokens(texts: DataFrame, n_suffix_classes: int) -> DataFrame:
    """Return the ``count`` and suffix class (``ending``) of each ``word`` and of the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in _count_partition_tokens(
            chunk for batch in batches for chunk in iter_text_batches(batch["text"])
        ):
            for counts in merged.to_batches(max_chunksize=100_000):
                suffix_ids = suffix_classes(counts["word"], n_suffix_classes).astype(
                    np.int32
                )
                yield counts.append_column("ending", pa.array(suffix_ids))

    partial_counts = texts.mapInArrow(
        count_partition, "word binary, count long, ending int"
    )
    agg_exprs = F.sum("count").alias("count"), F.max("ending").alias("ending")
    return partial_counts.groupBy("word").agg(*agg_exprs)


def suffix_classes(tokens: pa.Array, n_suffix_classes: int) -> np.ndarray:
    """Hash the last three bytes of each token into one of ``n_suffix_classes`` classes."""
    data, offsets = concat_texts(tokens)
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    sizes = np.diff(offsets)
    suffixes = np.zeros(len(sizes), np.int64)
    for i in range(3):
        suffixes += (padded[offsets[1:] + 2 - i] * (sizes > i)).astype(
            np.int64
        ) << 8 * i
    return suffixes % n_suffix_classes


def _count_partition_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Table]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        return by_word.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer: list[pa.Table] = []
    for batch in text_batches:
        words = split_words(batch)
        tokens = pa.concat_arrays(
            [words.spellings.cast(pa.binary()), pa.array([END_TOKEN])]
        )
        counts = np.append(np.bincount(words.codes), len(batch))
        buffer.append(pa.table({"word": tokens, "count": counts}))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                yield buffer.pop()
    if buffer:
        yield merge_counts(buffer)


def _build_lexicon(
    frequent_words: pa.Table, suffix_masses: np.ndarray, n_texts: int, n_symbols: int
) -> tuple[Lexicon, np.ndarray]:
    """Build the lexicon and the symbol masses.

    Symbols are numbered by descending mass, so each class holds symbols of similar frequency.
    """
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = frequent_words["count"].to_numpy()
    suffix_ids = frequent_words["ending"].to_numpy()
    top_k = min(len(frequent_words), n_symbols - len(suffix_masses) - 1)
    tail_masses = (
        suffix_masses
        + 1
        - np.bincount(suffix_ids[:top_k], counts[:top_k] + 1, len(suffix_masses))
    )
    masses = np.concatenate([tail_masses, [n_texts + 1], counts[:top_k] + 1]).astype(
        float
    )
    masses = np.pad(masses, (0, n_symbols - len(masses)), constant_values=1e-6)
    mass_order = np.argsort(-masses, kind="stable")
    suffix_symbols, (end_symbol,), word_symbols = np.split(
        np.argsort(mass_order).astype(np.int16),
        [len(suffix_masses), len(suffix_masses) + 1],
    )
    symbols = np.concatenate([word_symbols[:top_k], suffix_symbols[suffix_ids[top_k:]]])
    tokens = frequent_words["word"].combine_chunks().cast(pa.large_binary())
    return (
        Lexicon(tokens, counts, symbols, suffix_symbols, int(end_symbol)),
        masses[mass_order],
    )


def _train(
    texts: DataFrame,
    lexicon: Lexicon,
    network: Network,
    window: int,
    learning_rate: float,
) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        trainer = Trainer(network, window, learning_rate)
        for batch in batches:
            for words in map(split_words, iter_text_batches(batch["text"])):
                trainer.learn(
                    lexicon.sequence(words, lexicon.look_up(words.spellings)[0])
                )
        n_tokens = trainer.symbols_seen
        return np.append(trainer.network.vector, 1.0) * n_tokens if n_tokens else None

    total = tree_sum_partitions(texts, train_partition)
    if total is None:
        return network
    return Network(
        network.shape, network.end, (total[:-1] / total[-1]).astype(np.float32)
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    masses: np.ndarray,
    network: Network,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores from the broadcast model, plus the words that need a vocabulary join."""

    def score_buffer(
        buffer: list[tuple[pa.RecordBatch, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        chunks, sequences = zip(*buffer)
        rows = pa.Table.from_batches(chunks)
        sequence = np.concatenate(sequences)
        offsets = sizes_to_offsets(rows["n_tokens"].to_numpy())
        log_probs = network.log_likelihoods(sequence, offsets, window)
        log_probs -= np.add.reduceat(np.log(masses)[sequence], offsets[:-1])
        return rows.append_column("symbol_logs", [log_probs]).to_batches()

    buffer = []
    for batch in batches:
        buffer += [_look_up_symbols(rows, lexicon) for rows in row_slabs(batch)]
        if sum(len(sequence) for _, sequence in buffer) > _TOKENS_PER_BATCH:
            yield from score_buffer(buffer)
            buffer = []
    if buffer:
        yield from score_buffer(buffer)


def _look_up_symbols(
    rows: pa.RecordBatch, lexicon: Lexicon
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return per-row token statistics and out-of-lexicon words, plus the symbol sequence."""
    words = split_words(rows["text"])
    symbols, counts = lexicon.look_up(words.spellings)
    log_counts = np.log1p(counts)[words.codes]
    rare_idx = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_idx, words.bounds)
    rare_words = words.spellings.take(words.codes[rare_idx]).cast(pa.binary())
    # Copy the key columns, since a slice would keep the whole batch's texts in memory.
    keys = {name: pa.concat_arrays([rows[name]]) for name in ("key", "version")}
    doc_stats = {
        "n_tokens": np.diff(words.bounds) + 1,
        "n_listed": np.diff(words.bounds - rare_offsets),
        "listed_logs": np.bincount(
            segment_ids(words.bounds), log_counts, len(rows)
        ).astype(float),
        "unlisted": pa.ListArray.from_arrays(rare_offsets, rare_words),
    }
    return pa.record_batch(keys | doc_stats), lexicon.sequence(words, symbols)
