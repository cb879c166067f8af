"""URL filtering in built-in functions: explicit rules first, then boosted trees on what a URL looks like."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    replace,
    split,
    when,
)

from jobtrail.functions.binding import let
from jobtrail.llm.boosting import BoostingParams, Ensemble, draw_sample, train
from jobtrail.llm.columns import ascii_lower, or_empty
from jobtrail.llm.staging import stage
from jobtrail.skew.keyed import skew_join

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Words by which a host gives itself away as adult content, gambling, drug selling, spam or advertising.
BLOCKLIST_WORDS = (
    "adult porn xxx bets betting casino poker pills viagra spam ads adserver".split()
)

# The endings that statistics are kept on: the host's last one, two and three labels, and the path's file extension.
SUFFIXES = {
    "tld": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "extension": r"lower(regexp_extract(path, '\\.([^./]*)$', 1))",
}

# A URL's suffix statistics leave out its own fold, so the trees never see a label through its own features.
NUM_FOLDS = 5
SMOOTHING = 4

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(query, '[^&;]+')",
    "tracking_parameters": "regexp_count(query, '(?:^|[&;])(?:utm_[a-z]+|ref|gclid|fbclid)=')",
}
FEATURES = (*LEXICAL_FEATURES, "entropy", *(f"{name}_block_rate" for name in SUFFIXES))


@dataclass(frozen=True)
class Rule:
    """A verdict for a lower-case host and all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract("url", _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return urls.withColumns({"host": ascii_lower(host), "path": path, "query": query})


def _with_matching_rule(parsed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest fitting `rule` and its `verdict`. Among equally long ones the longer host wins, then block."""
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    dotted = concat(lit("."), "host")
    fits = [
        (rule, dotted.endswith(f".{rule.host}") & col("path").startswith(rule.path))
        for rule in ranked
    ]
    nothing = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(when(fit, rule.host + rule.path) for rule, fit in fits), nothing
            ),
            "verdict": coalesce(
                *(when(fit, rule.verdict) for rule, fit in fits), nothing
            ),
        }
    )


def entropy(text: Column) -> Column:
    """Bits per character, by the text's own character frequencies."""

    def term(character: Column) -> Column:
        return let(
            1 - length(replace(text, character)) / length(text),
            lambda share: -share * log2(share),
        )

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(
        characters, lit(0.0), lambda total, character: total + term(character)
    )


def _fold() -> Column:
    return pmod(F.hash("url"), lit(NUM_FOLDS))


def _suffix(name: str) -> Column:
    return concat(lit(f"{name} "), expr(SUFFIXES[name]))


def _suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Per suffix, the labelled and the blocked URLs outside each fold."""
    suffix = explode(array(*map(_suffix, SUFFIXES))).alias("suffix")
    rows = labelled.select(suffix, _fold().alias("fold"), "blocked")
    outside = [col("fold") != fold for fold in range(NUM_FOLDS)]
    return rows.groupBy("suffix").agg(
        array(*map(count_if, outside)).alias("suffix_urls"),
        array(*(count_if(other & col("blocked")) for other in outside)).alias(
            "suffix_blocked"
        ),
    )


def _with_features(
    parsed: DataFrame, statistics: DataFrame, base_rate: float
) -> DataFrame:
    urls, blocked = (
        coalesce(get(column, _fold()), lit(0))
        for column in ("suffix_urls", "suffix_blocked")
    )
    rate = (blocked + SMOOTHING * base_rate) / (urls + SMOOTHING)
    for name in SUFFIXES:
        joined = skew_join(
            parsed.withColumn("suffix", _suffix(name)), statistics, ["suffix"], "left"
        )
        parsed = joined.withColumn(f"{name}_block_rate", rate).drop(*statistics.columns)
    lexical = {name: expr(formula) for name, formula in LEXICAL_FEATURES.items()}
    return parsed.withColumns({**lexical, "entropy": entropy(col("url"))})


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted trees over `FEATURES`, with the table of suffix statistics that some of those come from."""

    ensemble: Ensemble
    suffix_statistics: DataFrame
    base_rate: float


def label_by_words(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS, url_column: str = "url"
) -> DataFrame:
    """(url, blocked) for every row, by whether the host has one of the `words`: labels where there are no better."""
    parsed = _with_url_parts(pages.select(or_empty(url_column).alias("url")))
    blocked = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(words)).cast("array<string>")
    )
    return parsed.select("url", blocked.alias("blocked"))


def fit_classifier(
    labelled: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlClassifier:
    """Learn which URLs to block. Suffix statistics cover all labelled rows, the trees `boosting.max_rows` of them.

    Rows without a label are skipped, repeated rows count each time, and with no labels everything is allowed.
    """
    rows = labelled.select(
        or_empty(url_column).alias("url"),
        col(label_column).cast("boolean").alias("blocked"),
    )
    parsed = stage(_with_url_parts(rows.filter("blocked IS NOT NULL")))
    statistics = stage(_suffix_statistics(parsed))
    base_rate = parsed.select(avg(col("blocked").cast("int"))).first()[0] or 0.0
    sample = draw_sample(parsed, "url", boosting.max_rows)
    ensemble = train(
        _with_features(sample, statistics, base_rate), FEATURES, "blocked", boosting
    )
    return UrlClassifier(ensemble, statistics, base_rate)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) for every row.

    The host runs from the first '://' to the next '/', '?' or '#', with A to Z lower-cased, and the path from
    there to '?' or '#'. Both are empty for a null URL or one without '://'. A fitting rule decides; otherwise
    `rule` is null and the URL is blocked if its probability exceeds `threshold`. Each row stands alone,
    repeated rows and null ids included. Other columns are ignored, and an empty table gives an empty result.
    """
    parsed = _with_url_parts(
        pages.select(col(id_column).alias("page_id"), or_empty(url_column).alias("url"))
    )
    described = _with_features(
        parsed, classifier.suffix_statistics, classifier.base_rate
    )
    scored = _with_matching_rule(
        described.withColumn("block_probability", classifier.ensemble.probability()),
        rules,
    )
    verdict = coalesce(
        "verdict", when(col("block_probability") > threshold, BLOCK), lit(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability"
    )
