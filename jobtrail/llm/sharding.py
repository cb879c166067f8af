"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their next
preferred free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard moves few rows between the other shards. A row is assigned to the shard that owns the slot its key hashes to.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from jobtrail.llm.columns import PassthroughColumns

DEFAULT_NUM_SLOTS = 65_537

# Caps the size of the broadcast lookup table while allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1 << 20


def make_shard_names(num_shards: int) -> list[str]:
    """Return `num_shards` sequentially numbered shard names."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


@dataclass(frozen=True)
class ShardTable:
    """A slot-to-shard lookup table, determined only by the slot count and the shard names, regardless of their order."""

    shards: Sequence[str]
    slots: int = DEFAULT_NUM_SLOTS

    def __post_init__(self) -> None:
        if not 2 <= self.slots <= MAX_SLOTS or any(
            self.slots % n == 0 for n in range(2, isqrt(self.slots) + 1)
        ):
            raise ValueError(f"slots must be a prime below {MAX_SLOTS}")
        if not 1 <= len(set(self.shards)) == len(self.shards) <= self.slots:
            raise ValueError(
                "shards must be distinct names, at least one and no more than there are slots"
            )

    def preferences(self, shard: str) -> Iterator[int]:
        """Return all slots in the shard's preference order. The slot count is prime, so any stride visits every slot."""
        digest = hashlib.sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        stride = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))

    def owners(self) -> list[str]:
        """Return the shard assigned to each slot."""
        shard_preferences = [
            (shard, self.preferences(shard)) for shard in sorted(self.shards)
        ]
        slot_to_shard: dict[int, str] = {}
        for step in range(self.slots):
            shard, preferred_slots = shard_preferences[step % len(shard_preferences)]
            slot_to_shard[
                next(slot for slot in preferred_slots if slot not in slot_to_shard)
            ] = shard
        return [slot_to_shard[slot] for slot in range(self.slots)]

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a (slot, shard) DataFrame, exploded from a single literal."""
        shard_to_index = {shard: str(index) for index, shard in enumerate(self.shards)}
        owner_indices = split(
            lit(",".join(shard_to_index[shard] for shard in self.owners())), ","
        ).cast("array<int>")
        slots = spark.range(1, numPartitions=1).select(
            posexplode(owner_indices).alias("slot", "number")
        )
        return slots.select(
            "slot", lit(list(self.shards))[col("number")].alias("shard")
        )


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `slot` and `shard` columns, replacing any existing columns with those names. Requires no shuffle.

    Keys are hashed as strings, so their numeric type does not matter. Rows with equal keys, including null keys,
    go to the same shard regardless of their other columns. Empty input produces an empty result.
    """
    slot = pmod(
        xxhash64(*(col(key).cast("string") for key in keys)), lit(table.slots)
    ).cast("int")
    passthrough = PassthroughColumns(df.select("*", slot.alias("slot")))
    sharded = passthrough.rows.join(
        broadcast(table.frame(df.sparkSession)),
        col(passthrough.seats[-1]) == col("slot"),
    )
    other_columns = passthrough.seats_except("slot", "shard")
    return sharded.select(*other_columns, "slot", "shard").toDF(
        *other_columns.values(), "slot", "shard"
    )


def write_shards(
    df: DataFrame, path: str, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the output of `assign_shards` to a new `path`, partitioned by shard, and read it back.

    A shard that is too large for one task, for example because of a hot key, is split across several files.
    """
    sharded = assign_shards(df, table, keys)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
