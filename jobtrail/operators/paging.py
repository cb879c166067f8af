"""Point-in-time pagination of a job's latest log lines.

Lines are sorted by event time but become visible in arrival order, so every call sees a different
snapshot. Joining each call to all lines of its job would be quadratic for a high-volume job.
Instead, a job's lines are ranked once and grouped into a hierarchy of blocks by rank. Each call
traverses it top-down, counts the visible lines per block and prunes blocks that do not overlap its
page. Most jobs fit in a single leaf block and skip the traversal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from jobtrail.scratch import materialize
from jobtrail.skew.keyed import semi_join, zero_if_null, skew_join, union_all
from jobtrail.skew.ordered import numbered, running, total

# A leaf block holds 2 ** LEAF_BITS lines; each parent block holds 2 ** FANOUT_BITS child blocks.
LEAF_BITS = 10
FANOUT_BITS = 10


def _is_block_needed(count: Column) -> Column:
    """Return whether a block of `count` visible lines at offset `newer` overlaps the page or is first.

    The first block is kept so that a call with an empty page still gets its total.
    """
    offset = col("newer")
    return (offset == 0) | ((offset < col("stop")) & (offset + count > col("skip")))


def _refine_blocks(
    blocks: DataFrame, ranked: DataFrame, child_bits: int, fan_bits: int
) -> DataFrame:
    """Split each call's blocks into child blocks of 2 ** child_bits lines and prune those it does not need."""
    first_child = shiftleft("block", fan_bits)
    last_child = least(
        first_child + (1 << fan_bits) - 1, shiftright(col("size") - 1, child_bits)
    )
    probes = blocks.withColumn(
        "block", explode(sequence(first_child, last_child))
    ).withColumns({"at": col("read_at"), "is_probe": lit(True), "id": col("call_id")})
    arrivals = semi_join(
        ranked.withColumn("block", shiftright("rank", child_bits + fan_bits)),
        blocks,
        ["job_id", "block"],
    ).select(
        "job_id",
        shiftright("rank", child_bits).alias("block"),
        col("added_at").alias("at"),
        lit(False).alias("is_probe"),
        col("rank").alias("id"),
    )
    visible_count = col("visible")
    block_counts = running(
        materialize(union_all([probes, arrivals])),
        ["job_id", "block"],
        ["at", "is_probe", "id"],
        visible=total((~col("is_probe")).cast("int")),
    ).filter(col("is_probe") & (visible_count > 0))
    sibling_window = Window.partitionBy("call_id", shiftright("block", fan_bits))
    block_offsets = block_counts.withColumns(
        {
            "newer": col("newer")
            + F.sum(visible_count).over(sibling_window.orderBy("block"))
            - visible_count,
            "total": coalesce("total", F.sum(visible_count).over(sibling_window)),
        }
    )
    return block_offsets.filter(_is_block_needed(visible_count)).select(*blocks.columns)


def _filter_visible_lines(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Keep the lines of requested jobs, excluding those known to have arrived after the job's last call."""
    last_reads = calls.groupBy("job_id").agg(
        expr("if(every(read_at IS NOT NULL), max(read_at), NULL) AS last_read")
    )
    is_after_last_read = (col("added_at") > col("last_read")).eqNullSafe(True)
    return (
        skew_join(lines, last_reads, ["job_id"])
        .filter(~is_after_last_read)
        .drop("last_read")
    )


def paginate_latest_lines(
    calls: DataFrame,
    lines: DataFrame,
    leaf_bits: int = LEAF_BITS,
    fan_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Return up to `take` lines of each call's job, skipping the latest `skip` lines.

    `calls` has one row per `call_id`, with `job_id`, `read_at`, `skip` and `take`. A call sees the
    `lines` with `added_at` <= `read_at`, ordered by `event_time` and `entry_id`. The result has
    `call_id`, `pos` (1 for the page's oldest line), the `total` number of visible lines and the
    line's columns. An empty page is a single row with `pos` 0 and null line columns.
    """
    line_columns = [name for name in lines.columns if name != "job_id"]
    candidate_lines = materialize(_filter_visible_lines(lines, calls))
    newest_first = numbered(
        candidate_lines, ["job_id"], ["event_time", "entry_id"], "rank", descending=True
    )
    ranked = materialize(newest_first.withColumn("rank", col("rank") - 1))
    line_counts = ranked.groupBy("job_id").agg(F.count("*").alias("size"))
    blocks = skew_join(calls, line_counts, ["job_id"]).select(
        "call_id",
        "job_id",
        "read_at",
        "skip",
        (col("skip").cast("long") + col("take")).alias("stop"),
        "size",
        lit(0).cast("long").alias("block"),
        lit(0).cast("long").alias("newer"),
        lit(None).cast("long").alias("total"),
    )

    rank_bits = (ranked.agg(F.max("rank")).first()[0] or 0).bit_length()
    for bits in reversed(range(leaf_bits, rank_bits, fan_bits)):
        blocks = materialize(blocks)
        is_large = col("size") > (1 << bits)
        blocks = blocks.filter(~is_large).unionByName(
            _refine_blocks(blocks.filter(is_large), ranked, bits, fan_bits)
        )

    block_window = Window.partitionBy("call_id", "block")
    is_on_page = (col("newer") >= col("skip")) & (col("newer") < col("stop"))
    page_rows = (
        skew_join(
            blocks,
            ranked.withColumn("block", shiftright("rank", leaf_bits)),
            ["job_id", "block"],
        )
        .filter(col("added_at") <= col("read_at"))
        .withColumns(
            {
                "newer": col("newer")
                + row_number().over(block_window.orderBy("rank"))
                - 1,
                "total": coalesce("total", F.count("*").over(block_window)),
            }
        )
        .filter(
            is_on_page | ((col("newer") == 0) & (least("total", "stop") <= col("skip")))
        )
        .select(
            "call_id",
            when(is_on_page, least("total", "stop") - col("newer")).alias("pos"),
            "job_id",
            "total",
            *(when(is_on_page, col(name)).alias(name) for name in line_columns),
        )
    )
    first_arrivals = ranked.groupBy("job_id").agg(F.min("added_at").alias("first_at"))
    has_no_lines = col("first_at").isNull() | (col("first_at") > col("read_at"))
    empty_pages = (
        skew_join(calls, first_arrivals, ["job_id"], "left")
        .filter(has_no_lines)
        .select("call_id", "job_id")
    )
    return union_all([page_rows, empty_pages]).withColumns(
        {"pos": zero_if_null("pos"), "total": zero_if_null("total")}
    )
