"""Parse chunks of raw container output into lines and log events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from jobtrail.functions.ids import log_event_id
from jobtrail.functions.text import is_line_break, split_lines
from jobtrail.functions.times import parse_time
from jobtrail.skew.keyed import first_per_key, skew_join
from jobtrail.skew.ordered import KeyOrder, running_last, total


def _parse_timestamps(raw_lines: DataFrame) -> DataFrame:
    """Split `raw_line` into its leading timestamp and message. Lines without a timestamp use `received_at`."""
    prefix = substring_index("raw_line", " ", 1)
    has_timestamp = col("_stamp").isNotNull()
    return (
        raw_lines.withColumn("_stamp", parse_time(prefix))
        .withColumns(
            {
                "stamped": has_timestamp,
                "event_time": coalesce("_stamp", "received_at"),
                "line": when(
                    has_timestamp, substr("raw_line", length(prefix) + 2)
                ).otherwise(col("raw_line")),
            }
        )
        .drop("_stamp", "raw_line", "text")
    )


def text_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into non-empty lines with a 1-based `line_no`, `stamped`, `event_time` and `line`."""
    raw_lines = chunks.select(
        "*", posexplode(split_lines("text")).alias("line_no", "raw_line")
    )
    return _parse_timestamps(raw_lines.withColumn("line_no", col("line_no") + 1))


def build_log_events(chunks: DataFrame, sources: DataFrame) -> DataFrame:
    """Build one log event per line, appending an end-of-log marker to chunks closed with 'eof'.

    `sources` maps each `source_id` to `container_name`, `job_id` and `job_type`; chunks from unknown
    sources are dropped. `part` is the event's 1-based position in its chunk. Runtimes merge stdout
    and stderr, so `stream` is empty.
    """
    # Lines are never empty at this point, so an empty string is a safe sentinel for the marker.
    eos_marker = array_repeat(lit(""), col("closed").eqNullSafe("eof").cast("int"))
    raw_lines = concat(coalesce(split_lines("text"), array()), eos_marker)
    enriched = skew_join(
        chunks,
        sources.select("source_id", "container_name", "job_id", "job_type"),
        ["source_id"],
    )
    events = enriched.select(
        "*", posexplode(raw_lines).alias("part", "raw_line")
    ).withColumns(
        {
            "part": col("part") + 1,
            "eos": col("raw_line") == "",
            "stream": lit(""),
            "added_at": col("received_at"),
        }
    )
    return _parse_timestamps(events).withColumn("event_id", log_event_id())


def first_tails(chunks: DataFrame) -> DataFrame:
    """Return each source's first connection, ignoring those closed while waiting for the container to start."""
    connected = chunks.filter(~col("closed").eqNullSafe("waiting")).select(
        "source_id", "seq", "tail_id"
    )
    return first_per_key(connected, ["source_id"], "seq").drop("seq")


def reassemble_lines(chunks: DataFrame) -> DataFrame:
    """Reassemble each tail's lines across chunk boundaries and number them from 1.

    A tail's full text is never concatenated. A running count of line starts assigns each fragment
    its line number, and only fragments at a chunk boundary are grouped and concatenated.
    """
    order = KeyOrder(
        chunks.filter(col("text") != "").select("tail_id", "seq", "text"),
        ["tail_id"],
        ["seq"],
    )
    ends_mid_line = ~is_line_break(substring("text", -1, 1))
    is_continuation = col("after_open").eqNullSafe(True) & ~is_line_break(
        substring("text", 1, 1)
    )
    rows = order.scan(
        order.rows, after_open=running_last(ends_mid_line).before
    ).withColumns(
        {
            "pieces": split_lines("text"),
            "continues": is_continuation,
            "ends_open": ends_mid_line,
        }
    )
    rows = rows.withColumn("size", array_size("pieces"))
    rows = order.scan(rows, begun=total(col("size") - col("continues").cast("int")))

    index = col("index")
    fragments = rows.select(
        "*", posexplode("pieces").alias("index", "raw_line")
    ).select(
        "tail_id",
        (col("begun") - col("size") + index + 1).alias("line_no"),
        "raw_line",
        "seq",
        (
            ((index == 0) & col("continues"))
            | ((index == col("size") - 1) & col("ends_open"))
        ).alias("partial"),
    )
    complete_lines = fragments.filter(~col("partial")).select(
        "tail_id",
        "line_no",
        "raw_line",
        col("seq").alias("first_seq"),
        col("seq").alias("last_seq"),
    )
    sorted_fragments = sort_array(collect_list(struct("seq", "raw_line")))["raw_line"]
    reassembled_lines = (
        fragments.filter("partial")
        .groupBy("tail_id", "line_no")
        .agg(
            array_join(sorted_fragments, "").alias("raw_line"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return complete_lines.unionByName(reassembled_lines)
