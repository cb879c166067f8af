"""Test table storage: atomic commits, batch replays, upserts, compaction and retention."""

from pathlib import Path
from threading import RLock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from jobtrail.model import LOGS
from jobtrail.scratch import create_scratch_folder, scratch_scope, shared_root
from jobtrail.sources import tables
from jobtrail.sources.payloads import decode_events
from jobtrail.sources.schemas import ENTRY_SCHEMA
from tests.landing import at, make_entry, log
from tests.support import frame, rows, settings

KEY_VALUE_SCHEMA = "key string, value int"
SECONDS_PER_DAY = 86_400


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("t", KEY_VALUE_SCHEMA)
    assert rows(table.read()) == []
    table.append(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", raise_error("lost").cast("int")))
    assert rows(table.read()) == [("a", 1)]


def test_batch_replay_reads_prior_snapshot_and_is_idempotent(spark, store):
    store.table("t", KEY_VALUE_SCHEMA).append(
        frame(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    for _ in range(2):
        table = store.for_batch("b-1").table("t", KEY_VALUE_SCHEMA)
        assert rows(table.read()) == [("a", 1)]
        table.append(frame(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert rows(store.table("t", KEY_VALUE_SCHEMA).read()) == [("a", 1), ("b", 2)]


def test_versioned_upsert_applies_only_strictly_newer_rows(spark, store):
    schema = f"{KEY_VALUE_SCHEMA}, note string"
    table = store.keyed_table("t", schema, ["key"], newest_by="value")
    table.upsert(
        frame(spark, [(key, 5, "first") for key in ("older", "tie", "newer")], schema)
    )
    table.upsert(
        frame(
            spark,
            [("older", 4, "second"), ("tie", 5, "second"), ("newer", 6, "second")],
            schema,
        )
    )
    assert rows(table.read(), "key", "note") == [
        ("newer", "second"),
        ("older", "first"),
        ("tie", "first"),
    ]


def test_compaction_preserves_updates_and_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_COMPACTION", 3)
    table = store.keyed_table("t", KEY_VALUE_SCHEMA, ["key"])
    for change in [
        ("a", 1),
        ("b", 2),
        ("a", None),
        ("c", 3),
        ("b", 4),
        ("c", None),
        ("d", 2),
    ]:
        table.upsert(
            frame(spark, [change], KEY_VALUE_SCHEMA), delete_if=col("value").isNull()
        )
    assert rows(table.read()) == [("b", 4), ("d", 2)]
    assert rows(table.lookup(frame(spark, [("a", 0), ("d", 0)], KEY_VALUE_SCHEMA))) == [
        ("d", 2)
    ]
    assert len(list(Path(table.path).iterdir())) - len(table.retired_folders()) <= 3


def test_versioned_delete_removes_same_version_and_keeps_newer_rows(spark, store):
    table = store.keyed_table("t", KEY_VALUE_SCHEMA, ["key"], newest_by="value")
    table.upsert(frame(spark, [("same", 5), ("later", 6)], KEY_VALUE_SCHEMA))
    table.upsert(
        frame(spark, [("same", 5), ("later", 5)], KEY_VALUE_SCHEMA), delete_if=lit(True)
    )
    assert rows(table.read()) == [("later", 6)]


def inject_concurrent_write(table, monkeypatch, write_fn):
    """Simulate another application writing, without a shared lock, while `table` prepares its next write."""
    original_arrange = table._arranged

    def arrange_with_concurrent_write(new_rows):
        monkeypatch.setattr(table, "_arranged", original_arrange)
        other_writer = tables.Table(
            table.spark,
            table.path,
            KEY_VALUE_SCHEMA,
            batch=f"stranger-{table.version()}",
        )
        other_writer._lock = RLock()
        write_fn(other_writer)
        return original_arrange(new_rows)

    monkeypatch.setattr(table, "_arranged", arrange_with_concurrent_write)


def test_concurrent_writes_do_not_lose_data(spark, store, monkeypatch):
    table = store.table("t", KEY_VALUE_SCHEMA)
    inject_concurrent_write(
        table,
        monkeypatch,
        lambda other_writer: other_writer.append(
            frame(spark, [("b", 2)], KEY_VALUE_SCHEMA)
        ),
    )
    table.append(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    inject_concurrent_write(
        table,
        monkeypatch,
        lambda other_writer: other_writer.append(
            frame(spark, [("c", 3)], KEY_VALUE_SCHEMA)
        ),
    )
    table.rewrite(lambda df: df.withColumn("value", -col("value")))
    assert rows(table.read()) == [("a", -1), ("b", -2), ("c", 3)]

    inject_concurrent_write(
        table,
        monkeypatch,
        lambda other_writer: other_writer.rewrite(lambda df: df.filter("value < 0")),
    )
    with pytest.raises(tables.ConcurrentWriteError):
        table.replace(frame(spark, [("d", 4)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", -1), ("b", -2)]


def test_lookup_scan_stays_bounded_as_table_grows(spark, store):
    def count_scanned_rows(num_rows):
        table = store.keyed_table(f"t{num_rows}", KEY_VALUE_SCHEMA, ["key"])
        table.upsert(
            spark.range(num_rows, numPartitions=1).selectExpr(
                "string(id) AS key", "int(id) AS value"
            )
        )
        matched_df = table.lookup(
            frame(spark, [(str(key), 0) for key in (7, 8, 9)], KEY_VALUE_SCHEMA)
        )
        assert len(matched_df.collect()) == 3
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            3 <= count_scanned_rows(500_000) <= 2 * count_scanned_rows(50_000) < 50_000
        )


def test_log_index_add_and_expire_are_idempotent(spark, store):
    def add_entries(*entry_times):
        entries = [
            make_entry(entry_id, log("x", seconds)) for entry_id, seconds in entry_times
        ]
        store.log_index.add(decode_events(frame(spark, entries, ENTRY_SCHEMA), LOGS))

    add_entries((1, -2 * SECONDS_PER_DAY), (2, -1), (3, 0), (4, SECONDS_PER_DAY))
    add_entries((4, SECONDS_PER_DAY), (5, SECONDS_PER_DAY))
    assert rows(store.log_index.expire(at(0)), "entry_id") == [(1,), (2,)]
    assert rows(store.log_index.expire(at(0))) == []
    assert len(store.log_index.retired_folders()) == 2
    partition_paths = {
        str(folder) for folder in Path(store.log_index.path).glob("commit=*/log_date=*")
    }
    assert rows(
        spark.read.parquet(*partition_paths - set(store.log_index.retired_folders())),
        "entry_id",
    ) == [(3,), (4,), (5,)]
    add_entries((6, -2 * SECONDS_PER_DAY))
    assert rows(store.log_index.read(), "entry_id") == [(3,), (4,), (5,), (6,)]


def test_scratch_folders_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        folder = create_scratch_folder(spark, "test")
        assert folder.startswith(shared_root(spark))
        local_path = Path(folder.removeprefix("file:"))
        assert local_path.is_dir()
    assert not local_path.exists() and local_path.parent.is_dir()
