"""Test that Merkle root hashes distinguish texts and tree comparison locates edits."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm import fingerprints
from patronage.llm.fingerprints import build_tree, compare_trees
from tests.llm.support import EDGE_CASE_TEXTS, column, make_documents_df, generate_text

TEXTS = st.text("abé\n", max_size=40)
SENTENCES = st.lists(
    st.sampled_from(["a. ", "bé!? ", "c.\n", "文。", "d\n"]), max_size=30
)


@given(TEXTS, TEXTS)
def test_roots_and_similarity_match_naive_paragraph_comparison(text, original):
    tree = build_tree(text.encode())
    original_tree = build_tree(original.encode())
    similarity, edits = compare_trees(tree, original_tree)
    shared_paragraphs = Counter(text.splitlines(True)) & Counter(
        original.splitlines(True)
    )
    shared_length = len("".join(shared_paragraphs.elements()))
    assert (tree.root == original_tree.root) == (text == original)
    assert similarity == pytest.approx(
        2 * shared_length / len(text + original) if text or original else 1
    )
    assert sum(end - start for start, end in edits) == len(text) - shared_length


@given(SENTENCES, SENTENCES)
def test_similarity_matches_naive_sentence_comparison(sentences, original_sentences):
    texts = "".join(sentences), "".join(original_sentences)
    similarity, edits = compare_trees(*(build_tree(text.encode()) for text in texts))
    shared_length = len(
        "".join((Counter(sentences) & Counter(original_sentences)).elements())
    )
    assert similarity == pytest.approx(
        2 * shared_length / len("".join(texts)) if any(texts) else 1
    )
    assert sum(end - start for start, end in edits) == len(texts[0]) - shared_length


def test_edit_within_line_is_localized_to_sentence():
    original = "Één. Two is old! Three?"
    edited = "Één. Two is new! Three?"
    similarity, edits = compare_trees(
        build_tree(edited.encode()), build_tree(original.encode())
    )
    assert [edited[start:end] for start, end in edits] == ["Two is new! "]
    assert similarity == pytest.approx(11 / 23)


def test_edits_are_located_and_change_few_section_digests():
    lines = generate_text(1, 5000, "bb").splitlines(True)
    edited = "".join(
        [*lines[:20], "a new paragraph\n", *lines[20:200], "ö\n", "ü\n", *lines[202:]]
    )
    tree = build_tree(edited.encode())
    original_tree = build_tree("".join(lines).encode())
    _, edits = compare_trees(tree, original_tree)
    assert [edited[start:end] for start, end in edits] == [
        "a new paragraph\n",
        "ö\nü\n",
    ]
    changed = {section.digest for section in tree.sections} - {
        section.digest for section in original_tree.sections
    }
    assert len(changed) <= 5 and len(tree.sections) > 25


def test_empty_line_ends_section():
    sizes = [
        [size for _, size, _ in section.paragraphs]
        for section in build_tree(b"ab\n\ncde").sections
    ]
    assert sizes[-1] == [3] and sizes[-2][-1] == 1


def test_trees_cover_full_text_of_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 1000) * 320, "twice", "twice"]
    trees_df = (
        make_documents_df(spark, texts)
        .withColumn("tree", F.lit("stale"))
        .withColumns(
            {
                "tree": fingerprints.merkle_tree("text"),
                "longer": fingerprints.merkle_tree(
                    F.concat_ws("", F.lit("new\n"), "text")
                ),
            }
        )
    )
    assert column(trees_df, "tree.root") == [
        build_tree((text or "").encode()).root for text in texts
    ]
    comparison_df = trees_df.withColumn(
        "found", fingerprints.compare_tree_columns("longer", "tree")
    )
    assert column(comparison_df, "found.edits") == [[{"start": 0, "end": 4}]] * len(
        texts
    )
    assert trees_df.limit(0).collect() == []


def test_comparison_with_null_tree_returns_null(spark):
    tree = fingerprints.merkle_tree("text")
    comparison_col = fingerprints.compare_tree_columns(
        tree, F.when(F.col("doc_id") > 0, tree)
    )
    comparison_df = (
        make_documents_df(spark, ["a", None])
        .coalesce(1)
        .withColumn("found", comparison_col)
    )
    assert column(comparison_df, "found") == [None, {"likeness": 1.0, "edits": []}]
