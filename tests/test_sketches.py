"""Verify that sketch estimates are within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from jobtrail.plans import logs, sql, streams
from tests.support import rows, run_sql, get_sample_folder


@pytest.fixture(params=["sample", "tangle"])
def folder(request, tangle):
    return get_sample_folder("sf0.1") if request.param == "sample" else tangle.path


def run_exact_query(statement, folder):
    return [tuple(row.values()) for row in run_sql(statement, folder).to_pylist()]


def test_approx_distinct_counts_within_error_bounds(spark, folder):
    statement = f"""
        SELECT period, count(*), count(DISTINCT job_id), count(DISTINCT line)
        FROM (
            SELECT *, unnest([strftime(event_time, '%Y-%m-%d'), strftime(event_time, '%Y-%m'), 'all']) AS period
            FROM ({sql.build_statement("log_consumer")}))
        GROUP BY period ORDER BY period"""
    for estimate, exact in zip(
        rows(logs.approx_active_jobs(spark, folder)),
        run_exact_query(statement, folder),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_frequent_terms_within_error_bounds(spark, folder):
    exact_counts = dict(
        run_exact_query(
            f"SELECT term, count(*) FROM ({sql.build_statement('line_tokens')}) GROUP BY term",
            folder,
        )
    )
    total = sum(exact_counts.values())
    estimates = rows(logs.approx_frequent_terms(spark, folder))
    assert {term for term, count in exact_counts.items() if count >= 0.005 * total} <= {
        term for term, _, _ in estimates
    }
    for term, occurrences, total_tokens in estimates:
        assert total_tokens == total
        assert exact_counts[term] >= 0.004 * total
        assert abs(occurrences - exact_counts[term]) <= 0.001 * total


def test_approx_lag_percentiles_within_error_bounds(spark, folder):
    statement = f"""
        SELECT event_type, added_at::DATE, list_sort(list(epoch_us(added_at) - epoch_us(event_time)))
        FROM ({sql.build_statement("all_events")}) GROUP BY ALL ORDER BY ALL"""
    estimates = rows(streams.approx_ingest_lag(spark, folder))
    for estimate, (*key, lags) in zip(
        estimates, run_exact_query(statement, folder), strict=True
    ):
        assert (*estimate[:3], estimate[-1]) == (*key, len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), estimate[3:]):
            assert lag in lags
            assert bisect_left(lags, lag) < math.ceil((quantile + 0.005) * len(lags))
            assert bisect_right(lags, lag) >= math.floor((quantile - 0.005) * len(lags))
