"""Tests for tailing streams from per-shard offsets."""

from jobtrail.operators.shards import union_streams
from jobtrail.sources.tables import Table
from jobtrail.streaming import dispatch, runner
from tests.landing import make_entry, log
from tests.support import get_physical_plan, rows, settings


def test_join_with_shard_offsets_does_not_shuffle_entries(
    spark, landing, store, monkeypatch
):
    landing.land(
        log_stream=[make_entry(n, log("line", n), shard=n % 3) for n in range(1, 7)]
    )
    dispatch.pin(
        store,
        dispatch.TAIL,
        union_streams(landing.data.entries).filter("entry_id <= 2"),
    )
    written_batches = []
    original_materialize = dispatch.materialize
    original_append = Table.append
    monkeypatch.setattr(
        dispatch,
        "materialize",
        lambda batch: written_batches.append(batch) or original_materialize(batch),
    )
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, batch: written_batches.append(batch)
        or original_append(table, batch),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        runner.await_queries(dispatch.tail(landing.data, store))
        shuffled = [
            "hashpartitioning" in get_physical_plan(batch)
            for batch in written_batches
            if "data" in batch.columns
        ]
    assert shuffled == [False, False]
    tailed = rows(
        dispatch.get_tailed_entries_table(store).read(), "entry_id", "start_after"
    )
    assert tailed == [(3, None), (4, 1), (5, 2), (6, None)]
