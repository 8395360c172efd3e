"""Near-duplicate document clustering with DartMinHash signatures (``darts``).

Two texts match if the weighted Jaccard similarity of their word shingle counts reaches a threshold.
A cluster is a connected component of the match graph. Clustering has three steps:

1. Compute all signatures in one pass, split them into LSH bands, and remove exact duplicates.
2. Group texts that share a band into a bucket. Compare each only with the bucket's most central
   text, so a bucket of any size costs one comparison per member.
3. Buckets that still span several clusters may contain further matches. Prefix filtering on their
   members' rarest shingles finds all of these exactly (Xiao et al., 2008).

Every candidate pair is verified on the full texts. Only candidate texts are ever shuffled.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm import darts
from patronage.llm.components import find_component_roots
from patronage.llm.tasks import Counted, map_texts, store_and_count, text_or_empty
from patronage.llm.texts import (
    TEXT_BATCH_BYTES,
    concat_texts,
    segment_ids,
    row_slabs,
    iter_batch_ranges,
)
from patronage.operators.joins import salted_lookup

# Similarities are integer ratios; this stops rounding error from dropping a pair at the threshold.
_ROUNDING_TOLERANCE = 1e-9

_SIGNATURES_PER_TASK = 10_000
_TEXTS_PER_TASK = 1_000


class NearDedupConfig(NamedTuple):
    """Similarity and LSH settings. The default bands miss 1 in 300,000 pairs at similarity 0.8."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5


class _DuplicateClusters(NamedTuple):
    """All ids with their row counts (``rows``), and the ids that are not their cluster's lowest."""

    ids: DataFrame
    duplicates: Counted


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with the lowest id in its cluster as ``class_id``.

    Null texts are treated as empty, and all texts without words form one cluster. Rows that share
    an id count as one document, using one of their texts. Null ids and other columns are ignored.
    """
    ids, duplicates = _cluster_documents(docs, settings)
    labelled = ids.join(duplicates.for_join(), "doc_id", "left")
    return labelled.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def deduplicate_documents(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one unmodified row with the lowest id per cluster, plus all rows with a null id."""
    ids, duplicates = _cluster_documents(docs, settings)
    result = docs.join(duplicates.for_join(), "doc_id", "left_anti")
    repeated_ids = Counted.of(ids.filter(F.col("rows") > 1))
    if repeated_ids.rows:
        deduped = result.join(
            repeated_ids.for_join(), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        result = result.join(repeated_ids.for_join(), "doc_id", "left_anti").union(
            deduped
        )
    return result.to(docs.schema)


def _cluster_documents(
    docs: DataFrame, settings: NearDedupConfig
) -> _DuplicateClusters:
    texts = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", text_or_empty("text").alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    signatures = store_and_count(
        _compute_document_signatures(texts, settings), _SIGNATURES_PER_TASK
    ).table
    exact_dups = store_and_count(_find_exact_duplicates(signatures))
    members = store_and_count(
        _bucket_members(signatures.join(exact_dups.for_join(), "doc_id", "left_anti"))
    )
    candidates = texts.join(members.for_join(), "doc_id", "left_semi").groupBy("doc_id")
    candidates = candidates.agg(F.min_by("text", "digest").alias("text"))
    roots = _link_similar_documents(
        members, store_and_count(candidates, _TEXTS_PER_TASK).table, settings
    )

    exact_dup_roots = exact_dups.table.join(
        roots.for_join(), F.col("first") == F.col("node"), "left"
    )
    duplicates = roots.table.union(
        exact_dup_roots.select("doc_id", F.coalesce("root", "first"))
    )
    return _DuplicateClusters(
        signatures.select("doc_id", "rows"),
        store_and_count(duplicates.toDF("doc_id", "class_id")),
    )


def _link_similar_documents(
    members: Counted, texts: DataFrame, settings: NearDedupConfig
) -> Counted:
    roots = find_component_roots(_verified(_star_pairs(members), texts, settings).table)
    unresolved_ids = store_and_count(_unresolved_members(members, roots))
    if not unresolved_ids.rows:
        return roots
    unresolved_texts = texts.join(unresolved_ids.for_join(), "doc_id", "left_semi")
    prefixes = store_and_count(_prefix_filter_entries(unresolved_texts, settings)).table
    # Check the top candidates first so that large groups merge before the all-pairs comparison.
    for top_only in (True, False):
        entries = _with_class_id(prefixes, roots)
        probes = store_and_count(_probe_entries(entries))
        if not probes.rows:
            break
        pairs = (
            _top_candidate_pairs(probes)
            if top_only
            else _all_candidate_pairs(probes, entries)
        )
        new_edges = _verified(pairs, texts, settings)
        if new_edges.rows:
            roots = find_component_roots(
                Counted.of(roots.table.union(new_edges.table)).table
            )
    return roots


def _compute_document_signatures(
    texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return each ``doc_id`` with its row count and one text's ``digest`` and ``bands``."""
    by_id = texts.withColumn("bands", _lsh_band_keys(F.col("text"), settings)).groupBy(
        "doc_id"
    )
    signature = F.min(F.struct("digest", "bands")).alias("least")
    return by_id.agg(F.count("*").alias("rows"), signature).select(
        "doc_id", "rows", "least.*"
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``doc_id`` to the lowest id with the same text (``first``)."""
    by_digest = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("ids")
    )
    duplicates = signatures.join(
        store_and_count(by_digest.filter(F.col("ids") > 1)).for_join(), "digest"
    )
    return duplicates.filter(F.col("doc_id") != F.col("first")).select(
        "doc_id", "first"
    )


def _lsh_band_keys(text: Column, settings: NearDedupConfig) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = darts.build_shingle_sets(texts, settings.shingle_words)
        signatures = darts.compute_signatures(
            shingle_sets, settings.bands * settings.band_rows
        )
        keys = darts.compute_band_keys(signatures, settings.bands)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * settings.bands, keys.ravel()
        )

    return map_texts(hash_batch, text, "array<long>")


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and bucket ``size`` for buckets with multiple members."""
    banded = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size"))
    return banded.join(
        store_and_count(sizes.filter(F.col("size") > 1)).for_join(), "bucket"
    )


def _star_pairs(members: Counted) -> DataFrame:
    """Pair each member with its bucket's centre: the one with most collisions across all bands."""
    collisions = F.sum(F.col("size") - 1).over(Window.partitionBy("doc_id"))
    centre_id = F.max_by("doc_id", F.struct("meetings", "doc_id")).alias("other")
    centres = (
        members.table.withColumn("meetings", collisions)
        .groupBy("bucket")
        .agg(centre_id)
    )
    pairs = members.table.join(store_and_count(centres).for_join(), "bucket")
    return pairs.select(F.col("doc_id").alias("one"), "other").filter("one != other")


def _with_class_id(df: DataFrame, roots: Counted) -> DataFrame:
    with_roots = df.join(roots.for_join(), F.col("doc_id") == F.col("node"), "left")
    return with_roots.select(
        *df.columns, F.coalesce("root", "doc_id").alias("class_id")
    )


def _unresolved_members(members: Counted, roots: Counted) -> DataFrame:
    """Return the members of buckets that span several clusters and have unchecked pairs."""
    candidates = _with_class_id(members.table.filter(F.col("size") > 2), roots)
    is_mixed = (F.min("class_id") < F.max("class_id")).alias("is_mixed")
    mixed_buckets = candidates.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    return (
        candidates.join(store_and_count(mixed_buckets).for_join(), "bucket")
        .select("doc_id")
        .distinct()
    )


def _prefix_filter_entries(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return each text's prefix shingles along with its ``total`` shingle weight.

    Shingles are ordered by ascending document frequency. The overlap of two texts is at most the
    weight either has from their first shared shingle onwards. This gives each shingle an upper
    bound, ``room``, on the total weight of a matching text that first overlaps at that shingle.
    Frequent shingles sort last, where the bound is too low for a match, and are pruned.
    """
    shingles = _explode_shingles(texts, settings)
    doc_freqs = store_and_count(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    freq_window = Window.partitionBy("doc_id").orderBy("count", "shingle")
    total, running_total = (
        F.sum("weight").over(freq_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.unboundedFollowing, Window.currentRow)
    )
    upper_bound = (total - running_total + F.col("weight")) * (
        1 + _ROUNDING_TOLERANCE + 1 / settings.threshold
    ) - total
    return (
        shingles.join(doc_freqs.for_join(), "shingle", "left")
        .select(
            "doc_id",
            "shingle",
            "count",
            total.alias("total"),
            upper_bound.alias("room"),
        )
        .filter(
            F.isnotnull("count")
            & (F.col("room") >= settings.threshold * F.col("total"))
        )
        .drop("count")
    )


def _probe_entries(entries: DataFrame) -> DataFrame:
    """Return the probe-side entries, each with its shingle's lowest-weight text (``lightest``).

    Entries in a shingle's most common cluster are excluded to avoid joining them to each other.
    """
    by_cluster = entries.groupBy("shingle", "class_id").agg(
        F.count("*").alias("texts"),
        F.min(F.struct("total", "doc_id")).alias("lightest"),
    )
    by_shingle = by_cluster.groupBy("shingle").agg(
        F.max_by("class_id", F.struct("texts", "class_id")).alias("commonest"),
        F.min("lightest").alias("lightest"),
        F.count("*").alias("classes"),
    )
    joined = entries.join(
        store_and_count(by_shingle.filter("classes > 1")).for_join(), "shingle"
    )
    return joined.filter("room >= lightest.total AND class_id != commonest")


def _top_candidate_pairs(probes: Counted) -> DataFrame:
    pairs = probes.table.selectExpr("doc_id AS one", "lightest.doc_id AS other")
    return pairs.filter("one != other")


def _all_candidate_pairs(probes: Counted, entries: DataFrame) -> DataFrame:
    """Return every cross-cluster pair that could reach the similarity threshold."""
    joined = entries.alias("other").join(probes.for_join().alias("one"), "shingle")
    return joined.filter(
        (F.col("one.class_id") != F.col("other.class_id"))
        & (F.col("one.room") >= F.col("other.total"))
        & (F.col("other.room") >= F.col("one.total"))
    ).select(
        F.greatest("one.doc_id", "other.doc_id").alias("one"),
        F.least("one.doc_id", "other.doc_id").alias("other"),
    )


def _explode_shingles(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chain.from_iterable(map(row_slabs, batches)):
            sets = darts.build_shingle_sets(rows["text"], settings.shingle_words)
            ids = rows["doc_id"].take(segment_ids(sets.bounds))
            shingles = sets.elements.view(np.int64)
            yield pa.record_batch(
                {"doc_id": ids, "shingle": shingles, "weight": sets.weights}
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        explode_partition, f"doc_id {id_type}, shingle long, weight double"
    )


def _verified(pairs: DataFrame, texts: DataFrame, settings: NearDedupConfig) -> Counted:
    """Return the pairs whose similarity reaches the threshold. ``other`` may be heavily skewed."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = (
                concat_texts(batch["text"])[1] + concat_texts(batch["other_text"])[1]
            )
            for start, end in iter_batch_ranges(offsets, TEXT_BATCH_BYTES):
                chunk = batch[start:end]
                encoded = pa.concat_arrays(
                    [chunk["text"], chunk["other_text"]]
                ).dictionary_encode()
                sets = darts.build_shingle_sets(
                    encoded.dictionary, settings.shingle_words
                )
                scores = map(
                    sets.similarity, *encoded.indices.to_numpy().reshape(2, -1)
                )
                is_match = (
                    np.fromiter(scores, float)
                    >= settings.threshold - _ROUNDING_TOLERANCE
                )
                yield chunk.select(["one", "other"]).filter(is_match)

    distinct_pairs = store_and_count(pairs.distinct(), _TEXTS_PER_TASK)
    if not distinct_pairs.rows:
        return distinct_pairs
    with_other_text = salted_lookup(
        distinct_pairs.table, texts.toDF("other", "other_text"), ["other"], "one"
    )
    return store_and_count(
        with_other_text.join(texts.toDF("one", "text"), "one").mapInArrow(
            verify_partition, pairs.schema
        )
    )
