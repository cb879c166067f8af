"""Test the operators that split hot keys against brute-force Python implementations."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from jobtrail.analytics import lineage
from jobtrail.model import EVENT_TYPES
from jobtrail.operators import paging, subscriptions
from jobtrail.skew import intervals, ordered
from jobtrail.skew.keyed import skew_join
from tests.landing import at
from tests.support import frame, get_physical_plan, rows, settings

pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates(spark, descending):
    rng = Random(1)
    sort_values = rng.sample(range(-500, 500), 400)
    data = [
        (rng.choice("hhhhhggab"), n, rng.choice([None] * 9 + [n % 17]))
        for n in sort_values
    ]
    data.append(("alone", 0, None))
    value_col = col("value")
    result = ordered.running(
        frame(spark, data, "key string, n bigint, value int"),
        ["key"],
        ["n"],
        descending,
        total=ordered.total(value_col),
        highest=ordered.running_max(value_col),
        lowest=ordered.running_min(value_col).before,
        latest=ordered.running_last(value_col).before,
    )
    expected, values_by_key = [], {}
    for key, n, value in sorted(data, key=lambda row: row[1], reverse=descending):
        preceding = values_by_key.get(key, [])
        values_by_key[key] = cumulative = preceding + ([] if value is None else [value])
        previous = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                n,
                value,
                sum(cumulative),
                max(cumulative, default=None),
                min(preceding, default=None),
                previous,
            )
        )
    assert rows(result) == sorted(expected)


def test_only_hot_keys_are_split_into_balanced_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    skewed_df = spark.range(60_000).select(
        key.alias("key"), (col("id") ** 3).cast("long").alias("n")
    )
    with settings(spark, {ordered.SLICE_ROWS_SETTING: "1000"}):
        slices = rows(
            ordered.KeyOrder(skewed_df, ["key"], ["n"])
            .rows.groupBy("key", "_slice")
            .count()
        )
    assert max(size for _, _, size in slices) < 3000
    assert {slice_id for key, slice_id, _ in slices if key != -1} == {0}


def test_join_with_aggregate_uses_aqe_skew_join(spark):
    skewed_df = spark.range(40_000, numPartitions=8).withColumn(
        "key", col("id") % 2 * col("id")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        result = (
            skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_exact_percentiles(spark):
    rng = Random(2)
    groups = {
        "big": [rng.randrange(-50, 200) for _ in range(333)],
        "twenty": list(range(20)),
        "one": [7],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = ordered.exact_percentiles(
        frame(spark, data, "key string, v bigint"), ["key"], "v", p50=50, p95=95
    )
    assert rows(result) == [
        (
            key,
            *(
                sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in (50, 95)
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_points_join_to_covering_intervals(spark):
    rng = Random(3)
    points = sorted({(rng.choice("aab"), rng.randrange(-70, 70)) for _ in range(150)})
    starts = [rng.randrange(-70, 70) for _ in range(60)]
    interval_rows = [
        (rng.choice("aac"), low, low + rng.choice([-1, 0, 1, 5, 33, 2**50]), n)
        for n, low in enumerate(starts)
    ]
    input_dfs = (
        frame(spark, points, "key string, p bigint"),
        frame(spark, interval_rows, "key string, low bigint, high bigint, n int"),
    )
    bounds = col("low"), col("high")
    expected_pairs = [
        (key, p, n)
        for key, p in points
        for interval_key, low, high, n in interval_rows
        if key == interval_key and low <= p <= high
    ]
    assert (
        rows(
            intervals.interval_join(*input_dfs, ["key"], col("p"), *bounds),
            "key",
            "p",
            "n",
        )
        == expected_pairs
    )
    min_by_point = {(key, p): n for key, p, n in reversed(expected_pairs)}
    covered_df = intervals.min_over_covering_intervals(
        *input_dfs, ["key"], "p", *bounds, "n"
    )
    assert rows(covered_df) == sorted((*point, n) for point, n in min_by_point.items())


def test_pagination_does_not_rank_lines_added_after_last_call(spark, monkeypatch):
    ranked_counts = []

    def spy_numbered(lines_df, *args, **kwargs):
        ranked_counts.append(lines_df.count())
        return ordered.numbered(lines_df, *args, **kwargs)

    monkeypatch.setattr(paging, "numbered", spy_numbered)
    calls = [(1, "a", at(1), 0, 5), (2, "a", at(2), 0, 1), (3, "b", at(-1), 0, 5)]
    lines = [
        (job_id, at(n), at(n), first_entry_id + n)
        for job_id, first_entry_id in (("a", 0), ("b", 100))
        for n in range(100)
    ]
    result = paging.paginate_latest_lines(
        frame(
            spark,
            calls,
            "call_id bigint, job_id string, read_at timestamp, skip int, take int",
        ),
        frame(
            spark,
            lines,
            "job_id string, added_at timestamp, event_time timestamp, entry_id bigint",
        ),
    )
    expected = [(1, 1, 2, 0), (1, 2, 2, 1), (2, 1, 3, 2), (3, 0, 0, None)]
    assert rows(result, "call_id", "pos", "total", "entry_id") == expected
    assert ranked_counts == [3]


def test_pagination_across_multiple_block_levels(spark):
    rng = Random(4)
    lines = [
        (rng.choice("hhhhhhhab"), at(rng.randrange(50)), at(rng.randrange(50)), n)
        for n in range(150)
    ]
    calls = [
        (
            n,
            rng.choice("hhhaz"),
            at(rng.randrange(-2, 55)),
            *rng.choices([0, 1, 9, 17, 90, 500], k=2),
        )
        for n in range(80)
    ]
    result = paging.paginate_latest_lines(
        frame(
            spark,
            calls,
            "call_id bigint, job_id string, read_at timestamp, skip int, take int",
        ),
        frame(
            spark,
            lines,
            "job_id string, added_at timestamp, event_time timestamp, entry_id bigint",
        ),
        leaf_bits=2,
        fan_bits=2,
    )
    expected = []
    for call_id, job_id, read_at, offset, limit in calls:
        visible_lines = sorted(
            (line[2:] for line in lines if line[0] == job_id and line[1] <= read_at),
            reverse=True,
        )
        page = list(enumerate(reversed(visible_lines[offset : offset + limit]), 1)) or [
            (0, (None, None))
        ]
        expected += [
            (call_id, pos, len(visible_lines), entry_id) for pos, (_, entry_id) in page
        ]
    assert rows(result, "call_id", "pos", "total", "entry_id") == expected


def test_backlog_drops_oldest_events_on_queue_overflow(spark):
    rng = Random(5)
    events = [
        (at(rng.randrange(30)), rng.choice(EVENT_TYPES), n, rng.choice("hhha"), "id")
        for n in range(150)
    ]
    calls = [
        (
            n,
            rng.choice("hhaz"),
            rng.choice(["all", "logs"]),
            at(rng.randrange(30)),
            rng.choice([None, at(20)]),
        )
        for n in range(40)
    ]
    result = subscriptions.backlog(
        frame(
            spark,
            calls,
            "call_id bigint, job_id string, endpoint string, opened_at timestamp, closed_at timestamp",
        ),
        frame(
            spark,
            events,
            "added_at timestamp, event_type string, entry_id bigint, job_id string, event_id string",
        ),
        queue_size=4,
    )
    expected = []
    for call_id, subscribed_job_id, endpoint, opened_at, closed_at in calls:
        live_entry_ids = [
            entry_id
            for added_at, event_type, entry_id, job_id, _ in sorted(events)
            if job_id == subscribed_job_id
            and endpoint in ("all", event_type)
            and opened_at < added_at <= (closed_at or added_at)
        ]
        expected += [
            (call_id, pos, entry_id, len(live_entry_ids[:-4]))
            for pos, entry_id in enumerate(live_entry_ids[-4:], 1)
        ]
    assert rows(result, "call_id", "pos", "entry_id", "dropped") == expected


def test_lineage_resolves_deep_dependency_chain(spark):
    in_place_runs = [(f"j{n}", n, "dir", "dir") for n in range(300)]
    unrelated_runs = [("slash", 300, "dir/", ""), ("empty", 301, "", "")]
    runs_df = frame(
        spark,
        in_place_runs + unrelated_runs,
        "job_id string, request_id bigint, input_dirs string, output_dir string",
    )
    expected = [(f"j{n}", f"j{n - 1}" if n else None, "j0", n) for n in range(300)]
    assert set(rows(lineage.compute_lineage(runs_df))) == {
        *expected,
        ("slash", None, "slash", 0),
        ("empty", None, "empty", 0),
    }
