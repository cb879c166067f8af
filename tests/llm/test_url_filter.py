"""Test URL rules on hand-picked cases and the boosted tree classifier on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from jobtrail.llm import url_filter
from jobtrail.llm.boosting import BoostingParams
from jobtrail.llm.queries import URL_RULES
from tests.llm.corpus import generate_text
from tests.support import frame, get_physical_plan, rows

LABELLED_SCHEMA = "page_id long, url string, blocked boolean"


def labelled_url(number):
    """Generate a labelled row. Blocked URLs differ only by a random hex host, many query parameters or their TLD."""
    rng = random.Random(number)
    host = generate_text(number, 1)
    tld = rng.choice(["example", "test"])
    query = rng.choice(["", "?page=2"])
    variant = rng.randrange(8)
    if variant == 0:
        host = f"{rng.getrandbits(80):x}"
    elif variant == 1:
        query = "?" + "&".join(f"{name}=x" for name in "abcdef"[: rng.randint(4, 6)])
    elif variant == 2:
        tld = "invalid"
    return (
        number,
        f"https://{host}.{tld}/{generate_text(-number, rng.randint(1, 3)).replace(' ', '/')}{query}",
        variant < 3,
    )


def test_classifier_generalizes_to_held_out_urls(spark):
    urls_df = frame(
        spark,
        [*map(labelled_url, range(3000)), (-2, None, True), (-4, "x", None)],
        LABELLED_SCHEMA,
    )
    classifier = url_filter.fit_classifier(
        urls_df.filter("page_id % 2 = 0"), BoostingParams(trees=3, max_rows=1000)
    )
    holdout_df = urls_df.filter("page_id % 2 = 1")
    verdicts_df = url_filter.classify_urls(holdout_df, classifier)
    assert not any(
        node in get_physical_plan(verdicts_df) for node in ("Python", "Arrow", "UDF")
    )
    assert (
        verdicts_df.join(holdout_df, "page_id")
        .filter("(verdict = 'block') = blocked")
        .count()
        >= 0.98 * 1500
    )


def test_rule_matching_and_url_edge_cases(spark):
    long_path = "/" + "a" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://Blog.EXAMPLE.com/en/A?x=/#y",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "https://example.com?to=http://example.net/es/",
            "example.com",
            "",
            None,
            "allow",
        ),
        ("://net/fr/\nx#/", "net", "/fr/\nx", "net/fr/", "block"),
        ("ftp://É.example.net:21/es/", "É.example.net:21", "/es/", None, "allow"),
        (f"http://example.com{long_path}", "example.com", long_path, "com/", "allow"),
    ]
    records = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    pages_df = frame(
        spark,
        [(page_id, case[0]) for page_id, case in records],
        "page_id long, url string",
    )
    pages_df = pages_df.withColumns(
        {name: lit("mine") for name in ("host", "rule", "verdict", "suffix", "entropy")}
    )
    untrained_classifier = url_filter.fit_classifier(frame(spark, [], LABELLED_SCHEMA))
    verdicts_df = url_filter.classify_urls(
        pages_df, untrained_classifier, URL_RULES
    ).drop("block_probability")
    assert sorted(rows(verdicts_df), key=str) == sorted(
        ((page_id, *case[1:]) for page_id, case in records), key=str
    )
    assert rows(
        url_filter.label_by_words(pages_df, ["www", "my"]).filter("blocked"), "url"
    ) == [(cases[4][0],)]
    assert (
        url_filter.classify_urls(pages_df.limit(0), untrained_classifier).count() == 0
    )


def test_entropy(spark):
    texts = ["", "aaaa", "aabb", "aab😀"]
    entropies = (
        spark.range(1)
        .select(*(url_filter.entropy(lit(text)) for text in texts))
        .first()
    )
    assert entropies == pytest.approx((0, 0, 1, 1.5))
