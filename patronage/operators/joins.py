"""Join helpers that handle key skew and reduce shuffling when one side is small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import shuffle_tasks

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits in a single word.
_SIEVE_WORDS = 2_000_000
_BITS_PER_KEY = 4

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row ``count`` is within the broadcast limit."""
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, salting the join keys to handle skew.

    ``lookup_df`` must be unique on ``keys``. Rows sharing a key are spread across tasks by hashing
    ``id_col``. Lookup rows are replicated only for the salts in use, so rare keys add no overhead.
    """
    num_salts = _SALTS_PER_TASK * shuffle_tasks(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Prefilter a large ``df``, keeping at least the rows that match ``keys_df`` on ``keys``.

    If ``keys_df`` is small enough to broadcast, a semi join drops unmatched rows during the scan,
    before the downstream join. Otherwise ``df`` is returned unchanged.
    """
    if row_count > MAX_BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*keys).alias("_digest")
    broadcast_hashes = F.broadcast(keys_df.select(key_hash))
    return (
        df.select("*", key_hash)
        .join(broadcast_hashes, "_digest", "left_semi")
        .drop("_digest")
    )


def prefilter_with_bloom(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Prefilter like ``prefilter_by_keys``, using a Bloom filter when ``keys_df`` is large.

    The filter is broadcast and has a bounded size. It has no false negatives, and its false
    positive rate grows as it fills, reaching a few percent at 20 million keys.
    """
    if row_count <= MAX_BROADCAST_KEYS:
        return prefilter_by_keys(df, keys_df, keys, row_count)
    bit_masks = (
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    word_index = F.shiftrightunsigned("_digest", 6 * _BITS_PER_KEY) % _SIEVE_WORDS
    bloom_columns = {"_word": word_index, "_bits": F.expr(" | ".join(bit_masks))}

    def with_bloom_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_digest", F.xxhash64(*keys)).withColumns(
            bloom_columns
        )

    bloom_filter = (
        with_bloom_columns(keys_df)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    candidates = (
        with_bloom_columns(df)
        .join(F.broadcast(bloom_filter), "_word")
        .filter("(_set & _bits) = _bits")
    )
    return candidates.select(df.columns)


def unseen(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` whose ``keys`` are not in ``existing_df`` (a null-safe anti join)."""
    join_key = F.struct(*keys).alias("_key")
    return (
        df.select("*", join_key)
        .join(existing_df.select(join_key), "_key", "left_anti")
        .drop("_key")
    )
