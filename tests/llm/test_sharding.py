"""Test that the shard lookup table is balanced and stable, and each row is written exactly once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.functions.literals import create_local_dataframe
from patronage.llm.sharding import (
    build_lookup_table,
    generate_shard_names,
    with_shard,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, column, make_documents_df


def test_lookup_table_is_balanced_and_independent_of_name_order():
    table = build_lookup_table(generate_shard_names(7), 1009)
    assert sorted(set(Counter(table).values())) == [144, 145]
    assert table == build_lookup_table(generate_shard_names(7)[::-1] * 2, 1009)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_lookup_table(generate_shard_names(20))
    after = build_lookup_table(generate_shard_names(21))
    extra_reassignments = sum(
        old != new != "shard-00020" for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    ("count", "slots"), [(3, 1000), (0, 7), (8, 7), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_count(count, slots):
    with pytest.raises(ValueError):
        build_lookup_table(generate_shard_names(count), slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    table = build_lookup_table(generate_shard_names(5), 101)
    docs = spark.range(5000).toDF("doc_id")
    sharded_df = with_shard(docs, table)
    rows = sharded_df.collect()
    assert all(table[row.slot] == row.shard for row in rows)
    assert all(
        850 < size < 1150 for size in Counter(row.shard for row in rows).values()
    )
    assert sharded_df.rdd.getNumPartitions() == docs.rdd.getNumPartitions()
    int_key_df = with_shard(docs.select(F.col("doc_id").cast("int")), table)
    assert column(int_key_df, "shard") == column(sharded_df, "shard")


def test_written_shards_contain_all_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (None, "a"),
        (None, "b"),
        (50, "x" * 3_000_000),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    stale_df = docs.withColumns({"slot": F.lit("stale"), "shard": F.lit(-1)})
    sharded_df = with_shard(stale_df, build_lookup_table(generate_shard_names(3), 31))
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert len({row.shard for row in written_rows if row.doc_id is None}) == 1
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path, many_tasks):
    docs = make_documents_df(spark, ["text"] * 400)
    write_shards(
        with_shard(docs, build_lookup_table(["a", "b"], 7), "text"),
        str(tmp_path / "hot"),
    )
    assert len(list((tmp_path / "hot").glob("shard=*/*.parquet"))) > 4


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = with_shard(make_documents_df(spark, []), build_lookup_table(["a"], 7))
    assert write_shards(sharded_df, str(tmp_path / "none")).collect() == []
