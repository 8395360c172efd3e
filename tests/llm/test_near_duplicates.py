"""Test DartMinHash weighted Jaccard estimates and check clusters against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.llm import darts, near_duplicates
from patronage.llm.components import find_component_roots
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    ids,
    generate_text,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    shingle_counts, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted((labels[i], labels[j]))
        if low != high and similarity(shingle_counts[i], shingle_counts[j]) >= 0.8:
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["", "x", f"y{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.02, 1, 300])
def test_signature_match_rate_estimates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    weights = rng.exponential(scale, 40)
    all_weights = np.r_[weights, weights * rng.uniform(0.4, 1.8, 40)]
    elements = np.tile(np.arange(40, dtype=np.uint64), 2)
    sets = darts.WeightedSets(elements, all_weights, np.array([0, 40, 80]))
    left, right = darts.compute_signatures(sets, 4096)
    assert (left == right).mean() == pytest.approx(sets.similarity(0, 1), abs=0.025)


def test_signatures_are_finite_and_independent_of_batch():
    texts = pa.array(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            *(generate_text(n, 9 * n) for n in range(60)),
        ]
    )
    batched = darts.compute_signatures(darts.build_shingle_sets(texts, 5), 160)
    unbatched = [
        darts.compute_signatures(darts.build_shingle_sets(texts[n : n + 1], 5), 160)[0]
        for n in range(73)
    ]
    assert np.isfinite(batched).all() and (batched == unbatched).all()


def test_similarity_counts_repeated_shingles():
    texts = ["a b c d e " * 4, "A b c d e " * 3 + "f", "a b", "a  B", ""]
    sets = darts.build_shingle_sets(pa.array(texts), 5)
    for i, j in combinations(range(5), 2):
        expected = similarity(shingles(texts[i]), shingles(texts[j]))
        assert sets.similarity(i, j) == expected


def test_finds_connected_components_of_chain_and_star_across_tasks(spark, many_tasks):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 250)),
        (7, 7),
        (500, 500),
    ]
    edges_df = create_local_dataframe(spark, edges * 2, "a long, b long").repartition(
        5, "a"
    )
    roots = dict(find_component_roots(edges_df, links_per_task=30).table.collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 250), 300], 200
    )


def test_clusters_match_brute_force_for_many_texts_near_threshold(spark):
    rng = random.Random(3)
    template = generate_text(1, 150)
    passage = generate_text(2, 120)
    revisions = [generate_text(3, 200)]
    for _ in range(25):
        revisions.append(apply_random_edits(revisions[-1], rng, 4))
    texts = [
        *(apply_random_edits(template, rng, rng.randrange(7)) for _ in range(120)),
        *(
            f"{passage} {generate_text(seed, rng.randrange(5, 60))}"
            for seed in range(10, 70)
        ),
        *(generate_text(seed, 50) for seed in range(100, 120)),
        *revisions,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    clusters_df = near_duplicates.find_duplicate_clusters(
        make_documents_df(spark, texts)
    )
    assert column(clusters_df, "class_id") == brute_force_clusters(texts)


def test_shared_passage_requires_few_comparisons_per_text(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    suffix_lengths = [2 + n % 40 for n in range(2000)]
    passage = " ".join(f"shared{i}" for i in range(104))
    texts = [
        " ".join([passage, *(f"{n}-{i}" for i in range(suffix_lengths[n]))])
        for n in range(2000)
    ]

    clusters_df = near_duplicates.find_duplicate_clusters(
        make_documents_df(spark, texts)
    )

    assert column(clusters_df, "class_id") == [
        0 if length <= 23 else n for n, length in enumerate(suffix_lengths)
    ]
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(5, 40_000)
    rows = [
        (9, long_text),
        (8, f"{long_text} more"),
        (7, long_text[: len(long_text) // 2]),
        (3, None),
        (4, " "),
    ]
    rows += [(1, "twice"), (1, "twice"), (2, "Twice"), (None, "no id"), (None, "no id")]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    docs = docs.select(F.lit("mine").alias("class_id"), "*", F.lit(0).alias("digest"))
    deduplicated_df = near_duplicates.deduplicate_documents(docs)
    assert (ids(deduplicated_df), deduplicated_df.columns) == (
        [1, 3, 7, 8, None, None],
        docs.columns,
    )


def test_empty_input_has_no_clusters(spark):
    assert (
        near_duplicates.find_duplicate_clusters(make_documents_df(spark, [])).collect()
        == []
    )
