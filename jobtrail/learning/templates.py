"""Mine log message templates from token frequencies, without hand-written masks.

A message's constant tokens appear at the same position in every line it produces, whereas each variable
value appears in only some of them. Tokens are therefore counted by line length and position, and a
token is treated as a variable if it is much rarer than the typical token in its line. This follows the
frequent-word methods of Vaarandi (2003) and of Nagappan and Vouk (2010). No pairwise line comparison is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    get,
    min_by,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from jobtrail.functions.text import WILDCARD, words
from jobtrail.operators.events import distinct_lines
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import skew_join

# A constant token must occur at its position in at least MIN_SUPPORT lines and reach MIN_RATIO of its line's
# typical support: the value one third of the way through the line's frequent tokens, in descending order.
MIN_SUPPORT = 3
MIN_RATIO = 0.5

_SLOT_KEY = ["length", "place", "word"]


def _texts(log_events: DataFrame) -> DataFrame:
    """Deduplicate lines by text, keyed by the first `entry_id`, so that repeats are parsed only once."""
    return (
        distinct_lines(log_events, "event_time", "line")
        .groupBy("line")
        .agg(
            F.min("entry_id").alias("entry_id"),
            count("*").alias("lines"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )


def extract_templates(
    log_events: DataFrame, min_support: int = MIN_SUPPORT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Parse each distinct line with tokens into a `template` and variable `values`, keyed by its first `entry_id`."""
    summary_cols = ["entry_id", "lines", "first_at", "last_at"]
    tokens = (
        materialize(_texts(log_events))
        .withColumn("words", words("line"))
        .withColumn("length", array_size("words"))
        .select(*summary_cols, "length", posexplode("words").alias("place", "word"))
    )
    frequent_tokens = (
        tokens.groupBy(*_SLOT_KEY)
        .agg(F.sum("lines").alias("support"))
        .filter(col("support") >= min_support)
    )
    sorted_supports = sort_array(collect_list("support"), asc=False)

    def is_constant(token: Column) -> Column:
        return (token["support"] >= col("typical") * min_ratio).eqNullSafe(True)

    template_tokens = transform(
        "slots",
        lambda token: when(is_constant(token), token["word"]).otherwise(WILDCARD),
    )
    return (
        skew_join(tokens, frequent_tokens, _SLOT_KEY, "left")
        .groupBy(*summary_cols)
        .agg(
            sort_array(collect_list(struct("place", "word", "support"))).alias("slots"),
            get(sorted_supports, (array_size(sorted_supports) / 3).cast("int")).alias(
                "typical"
            ),
        )
        .select(
            *summary_cols,
            array_join(template_tokens, " ").alias("template"),
            F.filter("slots", lambda token: ~is_constant(token))["word"].alias(
                "values"
            ),
        )
        .withColumn("template_id", substring(sha2("template", 256), 1, 24))
    )


def _profile_template_fields(parsed: DataFrame) -> DataFrame:
    """Infer the value type and approximate cardinality of each variable, for templates that have variables."""
    value = col("value")
    value_type = (
        when(bool_and(value.rlike(r"^[^\p{L}0-9]*+[0-9]\P{L}*+$")), "number")
        .when(bool_and(value.contains("/") | value.contains("\\")), "path")
        .otherwise("text")
    )
    return (
        parsed.select("template_id", posexplode("values").alias("place", "value"))
        .groupBy("template_id", "place")
        .agg(value_type.alias("kind"), approx_count_distinct(value).alias("variety"))
        .groupBy("template_id")
        .agg(
            sort_array(collect_list(struct("place", "kind", "variety"))).alias("fields")
        )
    )


def discover_templates(log_events: DataFrame) -> DataFrame:
    """Return one row per template with its line count, time range, and each field's type, cardinality and first value."""
    parsed = materialize(extract_templates(log_events))
    templates = parsed.groupBy("template_id", "template").agg(
        F.sum("lines").alias("lines"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        min_by("values", "entry_id").alias("example_values"),
    )
    return templates.join(
        _profile_template_fields(parsed), "template_id", "left"
    ).select(
        *templates.columns,
        coalesce("fields.kind", array()).alias("field_kinds"),
        coalesce("fields.variety", array()).alias("field_varieties"),
    )
