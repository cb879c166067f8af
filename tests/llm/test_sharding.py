"""Test the shard lookup table's balance and stability, and the shards written with it."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from jobtrail.llm.sharding import (
    ShardTable,
    assign_shards,
    make_shard_names,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_physical_plan, rows


def test_slots_are_assigned_round_robin_by_preference():
    table = ShardTable(["c", "a", "b"], 13)
    free_slots = set(range(13))
    expected = {}
    for shard in ("abc" * 5)[:13]:
        preferences = list(table.preferences(shard))
        assert sorted(preferences) == list(range(13))
        preferred_slot = min(free_slots, key=preferences.index)
        free_slots.remove(preferred_slot)
        expected[preferred_slot] = shard
    assert dict(enumerate(table.owners())) == expected


def test_adding_shard_preserves_balance_and_reassigns_few_slots():
    before, after = (
        ShardTable(make_shard_names(n_shards)).owners() for n_shards in (50, 51)
    )
    slot_counts = Counter(after).values()
    assert len(slot_counts) == 51 and max(slot_counts) - min(slot_counts) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 1.5 * len(after) / 51


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("", 7), ("aa", 7), ("abc", 2), ("ab", 2**31 - 1)]
)
def test_rejects_invalid_shard_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(list(shards), slots)


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    table = ShardTable(make_shard_names(5), 101)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text("long", 50_000)),
        *[(21, "hot")] * 30,
        (None, "x"),
        (None, "y"),
    ]
    docs = make_documents_df(spark, records)
    sharded_docs = write_shards(
        docs.withColumn("shard", lit("old")), str(tmp_path / "shards"), table
    )
    assert rows(sharded_docs.drop("slot", "shard")) == rows(docs)
    owners = table.owners()
    for doc_id, slot, shard in rows(sharded_docs, "doc_id", "slot", "shard"):
        key_hash = 42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42)
        assert (
            slot == (key_hash - (key_hash >> 63 << 64)) % 101 and shard == owners[slot]
        )
    assert (
        write_shards(
            make_documents_df(spark, []), str(tmp_path / "none"), table
        ).count()
        == 0
    )


def test_shard_assignment_uses_broadcast_join(spark):
    plan = get_physical_plan(
        assign_shards(spark.range(10), ShardTable(["a", "b"], 7), ["id"])
    )
    assert "BroadcastHashJoin" in plan and not any(
        node in plan for node in ("hashpartitioning", "Python", "RDD")
    )
