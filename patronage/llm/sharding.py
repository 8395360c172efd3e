"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one, and adding or removing
a shard moves few slots between the others. Assigning a document to a shard takes a single lookup.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537

# Cap the table size because it is broadcast. 100 slots per shard balance the shards to within 1%.
MAX_SLOTS = 1 << 22


def generate_shard_names(num_shards: int) -> list[str]:
    """Generate shard names. Adding shards preserves existing names, keeping assignments stable."""
    return [f"shard-{index:05}" for index in range(num_shards)]


def build_lookup_table(
    shards: Sequence[str], num_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return the shard assigned to each slot, ignoring input order and duplicate names."""
    names = sorted(set(shards))
    if not 0 < len(names) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
        raise ValueError(
            f"need a shard, and a prime from the shard count to {MAX_SLOTS} as slots"
        )
    lookup_table: list[str | None] = [None] * num_slots
    round_robin = cycle((name, _slot_permutation(name, num_slots)) for name in names)
    for name, permutation in islice(round_robin, num_slots):
        lookup_table[
            next(slot for slot in permutation if lookup_table[slot] is None)
        ] = name
    return lookup_table


def with_shard(
    docs: DataFrame, table: Sequence[str], key_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The assignment depends only on ``key_col``, which is hashed as a string so that integer width
    does not matter. Rows with the same key go to the same shard, as do all rows with a null key.
    """
    mapping = pa.table(
        {"slot": pa.array(range(len(table)), pa.int64()), "shard": table}
    )
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(len(table)))
    hashed_df = docs.withColumn("slot", slot).drop("shard")
    lookup_df = F.broadcast(docs.sparkSession.createDataFrame(mapping))
    return hashed_df.join(lookup_df, hashed_df.slot == lookup_df.slot, "left").drop(
        lookup_df.slot
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, id_col: str = "doc_id"
) -> DataFrame:
    """Write rows to a new ``output_dir``, partitioned by shard, and read them back.

    Rows are range-partitioned by shard and hashed ``id_col``, so a large shard is written by many
    tasks. The file count is roughly tasks plus shards, and each file is in pseudorandom order.
    """
    sort_keys = [F.col("shard"), F.xxhash64(id_col)]
    sorted_df = sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_permutation(shard_name: str, num_slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. With a prime table size, any stride visits every slot."""
    offset = xxhash.xxh64_intdigest(shard_name.encode(), seed=1) % num_slots
    stride = xxhash.xxh64_intdigest(shard_name.encode(), seed=2) % (num_slots - 1) + 1
    return ((offset + step * stride) % num_slots for step in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
