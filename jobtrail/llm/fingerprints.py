"""SimHash fingerprints (Charikar, 2002) as a plain aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

BITS = 64
_HALF = BITS // 2

# The votes of one row are first added in lanes of four bits. With this many, none reaches the sign bit.
FEATURES_PER_ROW = 7
_NIBBLE_LOW_BIT_MASK = 0x1111111111111111


def simhash(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str] = ("feature",)
) -> DataFrame:
    """The keys with a `fingerprint` whose bits are those set in over half of the hashes in a key's `features`.

    Null features do not vote, and a key without votes gets zero. Each sum counts two bits, one in either
    half of a long, which keeps the aggregation within generated code and cannot overflow for any one text.
    """
    tallies = [
        " + ".join(
            f"(shiftrightunsigned(coalesce({name}, 0L), {bit}) & {_NIBBLE_LOW_BIT_MASK}L)"
            for name in features
        )
        for bit in range(4)
    ]
    present = " + ".join(f"int({name} IS NOT NULL)" for name in features)
    rows = rows.selectExpr(
        *keys,
        f"{present} AS voters",
        *(f"{text} AS tally{n}" for n, text in enumerate(tallies)),
    )
    lanes = (1 << _HALF) | 1
    sums = [
        expr(
            f"sum(shiftrightunsigned(tally{bit % 4}, {bit - bit % 4}) & {15 * lanes}L) AS votes{bit}"
        )
        for bit in range(_HALF)
    ]
    counted = rows.groupBy(*keys).agg(F.sum("voters").alias("voters"), *sums)
    # Adding this to a sum carries into the top bit of each half that holds a majority.
    boost = expr(
        f"({(1 << _HALF - 1) - 1}L - shiftright(voters, 1)) * {lanes}L + {-1 << BITS - 1}L"
    )
    majorities = " | ".join(
        f"shiftleft((shiftrightunsigned(votes{bit} + boost, {_HALF - 1}) & {lanes}L) ^ {1 << _HALF}L, {bit})"
        for bit in range(_HALF)
    )
    return counted.withColumn("boost", boost).select(
        *keys, expr(f"{majorities} AS fingerprint")
    )
