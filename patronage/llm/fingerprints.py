"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is one line, including its line ending. A section ends at an empty line or at a paragraph
whose digest is below a threshold. This is content-defined chunking, so an insertion leaves the other
sections unchanged. Equal root hashes imply equal texts, and edits are located by descending into
the subtrees that differ.

Each leaf also stores a short hash per sentence. These hashes do not contribute to the root. They
locate edits within a changed paragraph, which matters most for texts without line breaks.
"""

import hashlib
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.llm.tasks import map_texts

TREE_TYPE = (
    "struct<root: string, sections: array<struct<digest: binary, n_chars: int,"
    " paragraphs: array<struct<digest: binary, n_chars: int, sentences: binary>>>>>"
)
COMPARISON_TYPE = "struct<likeness: double, edits: array<struct<start: int, end: int>>>"

_NODE_FIELDS = {"digest": pa.binary(), "n_chars": pa.int32()}
_PARAGRAPHS_ARROW_TYPE = pa.list_(pa.struct({**_NODE_FIELDS, "sentences": pa.binary()}))
_SECTIONS_ARROW_TYPE = pa.list_(
    pa.struct({**_NODE_FIELDS, "paragraphs": _PARAGRAPHS_ARROW_TYPE})
)
_TREE_ARROW_TYPE = pa.struct({"root": pa.string(), "sections": _SECTIONS_ARROW_TYPE})
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON_ARROW_TYPE = pa.struct(
    {"likeness": pa.float64(), "edits": _SPANS_ARROW_TYPE}
)

_PARAGRAPH_PATTERN = re.compile(rb"[^\n]*+\n|[^\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。！？]*+[.!?。！？]++\s*+|[^.!?。！？]++")
_EMPTY_LINES = (b"\n", b"\r\n")
_MEAN_SECTION_PARAGRAPHS = 8
_DIGEST_BYTES = 16

# Binary layout of a sentence record: hash, then length in characters.
_SENTENCE_RECORD_FORMAT = "<QI"

# (digest, length in characters, packed sentence records)
Paragraph = tuple[bytes, int, bytes]

# (character offset, node). A node is a section, paragraph or sentence, starting with (hash, length).
_NodeWithOffset = tuple[int, tuple]


class Section(NamedTuple):
    """An internal Merkle tree node that groups consecutive paragraphs."""

    digest: bytes
    n_chars: int
    paragraphs: list[Paragraph]


class MerkleTree(NamedTuple):
    """A text fingerprint with a hex-encoded root hash."""

    root: str
    sections: list[Section]


def merkle_tree(text: Column | str) -> Column:
    """Return the Merkle tree of each full text, as ``TREE_TYPE``.

    Null text is treated as empty and produces a tree with no sections. Rows are processed
    independently, so duplicates, extra columns and empty DataFrames need no special handling.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(list(map(build_tree, encoded_texts)), _TREE_ARROW_TYPE)

    return map_texts(build_trees, text, TREE_TYPE)


def compare_tree_columns(new_tree: Column | str, old_tree: Column | str) -> Column:
    """Diff ``new_tree`` against ``old_tree``, returning ``COMPARISON_TYPE`` (null if either is null).

    ``edits`` lists the character spans (zero-based, end-exclusive) of sentences with no match in the
    old text. ``likeness`` is the fraction of characters across both texts that belong to shared
    sentences. It is 1 for two empty texts, and moving a paragraph does not lower it.
    """

    @F.arrow_udf(COMPARISON_TYPE)
    def compare_all(new_trees: pa.Array, old_trees: pa.Array) -> pa.Array:
        pairs = zip(_read_trees(new_trees), _read_trees(old_trees))
        comparisons = [
            compare_trees(new, old) if new and old else None for new, old in pairs
        ]
        return pa.array(comparisons, _COMPARISON_ARROW_TYPE)

    return compare_all(new_tree, old_tree)


def build_tree(text: bytes) -> MerkleTree:
    """Build the Merkle tree of one text. Each level uses its own hash prefix for domain separation."""
    sections, paragraphs = [], []
    lines = _PARAGRAPH_PATTERN.findall(text)
    for line_number, line in enumerate(lines, 1):
        digest = hashlib.sha256(b"P" + line).digest()[:_DIGEST_BYTES]
        decoded_line = line.decode(errors="replace")
        paragraphs.append(
            (digest, len(decoded_line), _pack_sentence_records(decoded_line))
        )
        is_section_end = (
            line in _EMPTY_LINES or digest[0] < 256 // _MEAN_SECTION_PARAGRAPHS
        )
        if is_section_end or line_number == len(lines):
            sections.append(
                Section(
                    _parent_digest(b"S", paragraphs)[:_DIGEST_BYTES],
                    _total_chars(paragraphs),
                    paragraphs,
                )
            )
            paragraphs = []
    return MerkleTree(_parent_digest(b"D", sections).hex(), sections)


def compare_trees(
    new_tree: MerkleTree, old_tree: MerkleTree
) -> tuple[float, list[tuple[int, int]]]:
    """Return similarity and edits as in ``compare_tree_columns``, expanding only nodes that differ."""
    if new_tree.root == old_tree.root:
        return 1.0, []
    new_nodes, old_nodes = _with_offsets(0, new_tree.sections), _with_offsets(
        0, old_tree.sections
    )
    for unpack in (iter, partial(struct.iter_unpack, _SENTENCE_RECORD_FORMAT)):
        new_nodes, old_nodes = (
            [
                child
                for start, node in unmatched
                for child in _with_offsets(start, unpack(node[2]))
            ]
            for unmatched in (
                _unmatched_nodes(new_nodes, old_nodes),
                _unmatched_nodes(old_nodes, new_nodes),
            )
        )
    edits: list[tuple[int, int]] = []
    for start, (_, n_chars) in _unmatched_nodes(new_nodes, old_nodes):
        edit_start = edits.pop()[0] if edits and edits[-1][1] == start else start
        edits.append((edit_start, start + n_chars))
    new_chars = _total_chars(new_tree.sections)
    old_chars = _total_chars(old_tree.sections)
    shared_chars = new_chars - sum(end - start for start, end in edits)
    return 2 * shared_chars / (new_chars + old_chars), edits


def _pack_sentence_records(paragraph: str) -> bytes:
    sentences = _SENTENCE_PATTERN.findall(paragraph)
    hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, sentences))
    return b"".join(
        map(partial(struct.pack, _SENTENCE_RECORD_FORMAT), hashes, map(len, sentences))
    )


def _with_offsets(start: int, nodes: Iterable[tuple]) -> list[_NodeWithOffset]:
    nodes_with_offsets = []
    for node in nodes:
        nodes_with_offsets.append((start, node))
        start += node[1]
    return nodes_with_offsets


def _unmatched_nodes(
    nodes: list[_NodeWithOffset], other_nodes: list[_NodeWithOffset]
) -> Iterator[_NodeWithOffset]:
    """Yield the multiset difference of ``nodes`` and ``other_nodes``, comparing by hash."""
    remaining_counts = Counter(node[0] for _, node in other_nodes)
    for start, node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            yield start, node


def _total_chars(nodes: list[Paragraph] | list[Section]) -> int:
    return sum(node[1] for node in nodes)


def _parent_digest(tag: bytes, children: list[Paragraph] | list[Section]) -> bytes:
    return hashlib.sha256(tag + b"".join(child[0] for child in children)).digest()


def _read_trees(trees: pa.Array) -> Iterator[MerkleTree | None]:
    """Deserialize trees level by level, which is much faster than converting each nested value."""
    roots, sections = trees.flatten()
    digests, sizes, paragraphs = sections.values.flatten()
    paragraph_nodes = list(zip(*map(_to_python_list, paragraphs.values.flatten())))
    section_nodes = [
        Section(digest, size, paragraph_nodes[start:end])
        for digest, size, (start, end) in zip(
            _to_python_list(digests), _to_python_list(sizes), _list_bounds(paragraphs)
        )
    ]
    for root, (start, end) in zip(_to_python_list(roots), _list_bounds(sections)):
        yield root and MerkleTree(root, section_nodes[start:end])


def _list_bounds(lists: pa.Array) -> Iterator[tuple[int, int]]:
    return pairwise(_to_python_list(lists.offsets) if len(lists) else [])


def _to_python_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
