"""Tests for the log consumer's scans, writes and pending entries when index writes fail."""

from datetime import date
from itertools import compress, product

from jobtrail.jobs import delivery
from jobtrail.model import LOGS
from jobtrail.streaming import consumers
from jobtrail.streaming.runner import await_queries
from tests.landing import at, make_entry, log
from tests.support import rows, settings

SECONDS_PER_DAY = 86_400
MARCH = [date(2026, 3, day) for day in range(1, 32)]


def simulate_write_attempts(days, outage_days):
    """Simulate writes during an outage and return the failed days, failed attempts and successful attempts."""
    failed_attempts, successful_attempts = [], []

    def write(batch_days):
        if set(batch_days) & set(outage_days):
            failed_attempts.append(batch_days)
            raise OSError("made-up outage")
        successful_attempts.append(batch_days)

    return (
        consumers._write_days_with_bisection(write, days),
        failed_attempts,
        successful_attempts,
    )


def test_each_day_is_written_once_in_order_or_reported_as_failed():
    for size in range(1, 9):
        for outage_mask in product([False, True], repeat=size):
            days, outage_days = MARCH[:size], list(compress(MARCH, outage_mask))
            failed_days, _, successful_attempts = simulate_write_attempts(
                days, outage_days
            )
            assert failed_days == outage_days
            assert [
                day for batch_days in successful_attempts for day in batch_days
            ] == [day for day in days if day not in outage_days]


def test_sustained_outage_costs_one_attempt_per_day_after_detection():
    outage_days = MARCH[5:25]
    _, failed_attempts, _ = simulate_write_attempts(MARCH, outage_days)
    assert len(failed_attempts) <= len(outage_days) + len(MARCH).bit_length()


def test_write_attempt_scans_only_its_own_days(spark, landing, store):
    input_counts, scanned_counts = [], []

    def fail_write(_, log_events):
        input_counts.append(len(log_events.collect()))
        scan = log_events._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_counts.append(scan.metrics().apply("numOutputRows").value())
        raise OSError("made-up outage")

    landing.land(
        log_stream=[
            make_entry(n, log("line", n), added=n // 10 * SECONDS_PER_DAY)
            for n in range(40)
        ]
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        await_queries(
            consumers.consume_logs_fault_tolerant(
                landing.data.entry_stream(LOGS), store, fail_write
            )
        )
    assert min(input_counts) == 10
    assert scanned_counts == input_counts


def test_handles_out_of_order_duplicate_undated_and_invalid_entries(landing, store):
    outage_entry = make_entry(2, log("closed", 2), added=SECONDS_PER_DAY)
    later_entry = make_entry(4, log("later", 4), added=2 * SECONDS_PER_DAY)
    eos_entries = [
        make_entry(3, log("", 3, eos=True), added=SECONDS_PER_DAY),
        make_entry(5, log("", 5, job_id="b", eos=True), added=3 * SECONDS_PER_DAY),
    ]
    # These invalid entries are synthetic test data.
    invalid_entries = [
        make_entry(6, None, added=SECONDS_PER_DAY),
        make_entry(7, "{", added=SECONDS_PER_DAY),
        {**make_entry(8, log("undated", 8)), "added_at": None},
    ]
    landing.land(
        log_stream=[
            later_entry,
            outage_entry,
            *eos_entries,
            *invalid_entries,
            make_entry(1, log("", 1)),
            outage_entry,
            later_entry,
        ]
    )
    handler = delivery.make_log_handler_with_outage(
        at(SECONDS_PER_DAY), at(SECONDS_PER_DAY + 1)
    )
    await_queries(
        consumers.consume_logs_fault_tolerant(
            landing.data.entry_stream(LOGS), store, handler
        )
    )
    assert rows(store.log_index.read(), "entry_id", "line") == [
        (1, ""),
        (4, "later"),
        (4, "later"),
    ]
    assert rows(store.pending(LOGS).read(), "entry_id") == [(2,), (2,), (3,)]
    assert rows(store.flush_markers.read(), "job_id") == [("b",)]
