"""Check the GRU against a reference and finite differences, and counts against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.llm import lm_scoring
from patronage.llm.gru import Network, NetworkShape
from tests.llm.support import EDGE_CASE_TEXTS, column, make_documents_df, generate_text

TINY_SHAPE = NetworkShape(classes=3, class_size=4, embedding=3, hidden=5)
SMALL_SETTINGS = lm_scoring.LanguageModelConfig(
    NetworkShape(8, 8, 8, 12), endings=13, max_broadcast_words=40
)


def tokens(text):
    return [*(text or "").encode().lower().split(), lm_scoring.END_TOKEN]


def make_random_network():
    num_params = len(
        Network.untrained(TINY_SHAPE, 0, np.ones(TINY_SHAPE.symbols)).vector
    )
    return Network(TINY_SHAPE, 0, np.random.default_rng(3).normal(0, 0.7, num_params))


def reference_log_likelihood(network, symbols):
    w, total = network.weights(), 0.0
    state = np.zeros(network.shape.hidden)
    for input_symbol, target_symbol in zip([network.end, *symbols], symbols):
        input_proj = np.split(
            w.input_gates @ w.embedding[input_symbol] + w.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(w.state_gates @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_idx, member_idx = divmod(target_symbol, network.shape.class_size)
        class_logits = w.class_output @ state + w.class_bias[:, 0]
        member_logits = (
            w.symbol_output[class_idx] @ state + w.symbol_bias[class_idx, :, 0]
        )
        total += class_logits[class_idx] - np.logaddexp.reduce(class_logits)
        total += member_logits[member_idx] - np.logaddexp.reduce(member_logits)
    return total


@pytest.mark.parametrize("window", [1, 7, 200])
def test_state_is_carried_across_windows_of_any_size(window):
    rng = np.random.default_rng(1)
    network = make_random_network()
    sequences = [[*rng.integers(1, 12, size), 0] for size in (0, 3, 100, 7, 8, 0)]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = network.log_likelihoods(np.concatenate(sequences), offsets, window)
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    batch = np.array([[3, 7, 0, 11, 5, 0], [1, 1, 9, 4, 2, 0]])

    def compute_loss(delta):
        perturbed = Network(TINY_SHAPE, 0, network.vector + delta)
        return (
            -perturbed.log_likelihoods(batch.ravel(), np.array([0, 3, 6, 12]), 6).sum()
            / 12
        )

    gradient, _ = network.gradient(np.roll(batch, 1).T, batch.T, network.blank_state(2))
    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_counts_and_scores_match_brute_force_for_broadcast_and_joined_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(30)),
        generate_text(99, 6000),
        "KA Ri\x0bÄ",
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"word": F.lit(1), "score": F.lit("stale")}
    )
    model = lm_scoring.fit(docs.filter("doc_id % 3 > 0"), SMALL_SETTINGS)
    counts = Counter(
        word for doc_id, text in enumerate(texts) if doc_id % 3 for word in tokens(text)
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert 0 < len(model.lexicon.spellings) <= 40 < len(counts)

    def encode_words(words):
        encoded = pa.array(words[:-1], pa.large_binary()).dictionary_encode()
        symbols, _ = model.lexicon.look_up(encoded.dictionary)
        return [*symbols[encoded.indices.to_numpy()], model.lexicon.end]

    vocabulary = sorted(counts, reverse=True)
    masses = np.bincount(
        encode_words(vocabulary), [counts[word] + 1 for word in vocabulary], 64
    )
    masses[model.lexicon.ending_symbols] += 1
    assert model.masses == pytest.approx(masses, abs=1e-5)

    for row, text in zip(
        sorted(lm_scoring.score(docs, model).collect()), texts, strict=True
    ):
        words = tokens(text)
        train_counts = np.array([counts[word] for word in words])
        assert (row.n_tokens, row.n_known) == (
            len(words),
            np.count_nonzero(train_counts),
        )
        unigram_score = np.log10(
            (train_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        emission_score = np.log10(
            (train_counts + 1) / masses[encode_words(words)]
        ).sum()
        network_score = reference_log_likelihood(
            model.network, encode_words(words)
        ) / math.log(10)
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10)
        assert row.score == pytest.approx(network_score + emission_score, rel=1e-4)


def test_model_learns_word_order(spark):
    rng = random.Random(5)
    cycle = [f"w{i}" for i in range(20)] * 8
    texts = [" ".join(cycle[rng.randrange(20) :][:100]) for _ in range(120)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 100))
    model = lm_scoring.fit(make_documents_df(spark, texts[1:]), SMALL_SETTINGS)
    scored_df = lm_scoring.score(
        make_documents_df(spark, [texts[0], shuffled_text]), model
    )
    ordered_row, shuffled_row = sorted(scored_df.collect())
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 4 * ordered_row.score


def test_fits_empty_corpus_and_scores_duplicate_rows_once(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (2, "c"), (None, None)]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    model = lm_scoring.fit(docs.limit(0), SMALL_SETTINGS)
    scored_rows = lm_scoring.score(docs, model).orderBy("doc_id", "n_tokens").collect()
    assert [row[:2] for row in scored_rows] == [(None, 1), (1, 3), (2, 2), (2, 3)]
    assert {(row.n_known, row.base_score) for row in scored_rows} == {(0, 0)}
    assert (
        scored_rows[1].score == pytest.approx(scored_rows[3].score)
        and scored_rows[1].score < 0
    )
    assert column(lm_scoring.score(docs.limit(0), model), "score") == []
