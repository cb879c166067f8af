"""Verify that each built-in query with a SQL equivalent returns exactly the same rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobtrail.cli import discover_queries
from jobtrail.plans import sql
from tests.support import (
    HOT_KEY_SETTINGS,
    assert_matches_sql,
    get_sample_folder,
    settings,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["sample", "tangle"])
def comparisons(request, spark, tangle):
    """Yield a future per selected query that compares its output with the reference SQL.

    Queries run concurrently because small queries leave cores idle. The fuzzed dataset also uses
    the hot-key settings and a session time zone far from UTC.
    """
    folder, conf_overrides = get_sample_folder("sf0.01"), {}
    if request.param == "tangle":
        folder, conf_overrides = tangle.path, {
            **HOT_KEY_SETTINGS,
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }

    def compare_with_sql(name):
        return assert_matches_sql(QUERIES[name](spark, folder), name, folder)

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in sorted(selected)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0
