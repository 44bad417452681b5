"""Shard rows by jump consistent hashing, using only built-in Spark functions.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", which needs no
hash ring or lookup table. When shards are added, rows move only to the new shards, and only as
many as are needed to keep the shards balanced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    raise_error,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from quotefolio.llm.frames import add_group_row_number

# The paper's linear congruential generator multiplies by 2862933555777941757 and adds 1, modulo
# 2^64. Spark raises on overflow, so the arithmetic uses 32-bit halves. The multiplier's low half is
# negative to keep all products in range.
MULTIPLIER = 2862933555777941757
MULTIPLIER_HIGH = (MULTIPLIER >> 32) + 1
MULTIPLIER_LOW = MULTIPLIER - (MULTIPLIER_HIGH << 32)
LOW_32_MASK = 0xFFFFFFFF

# A key needs about ln(shards) jumps. Exceeding this limit (probability < 1e-30) raises an error.
MAX_JUMPS = 100


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard id for ``key``, interpreted as an unsigned 64-bit integer."""
    if not 1 <= n_shards < 2**31:
        raise ValueError("shards must be between 1 and 2^31 - 1")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def jump(state: Column, _: Column) -> Column:
        low = state.low * MULTIPLIER_LOW + 1
        high = (
            state.high * MULTIPLIER_LOW
            + state.low * MULTIPLIER_HIGH
            + shiftright(low, 32)
        )
        high = high.bitwiseAND(LOW_32_MASK)
        target = floor((state.target + 1) * (float(2**31) / (shiftright(high, 1) + 1)))
        next_state = make_state(high, low.bitwiseAND(LOW_32_MASK), state.target, target)
        return when(state.target < n_shards, next_state).otherwise(state)

    def get_shard(state: Column) -> Column:
        max_jumps_error = raise_error("A key has not settled on a shard.")
        return when(state.target < n_shards, max_jumps_error).otherwise(
            state.shard.cast("int")
        )

    initial = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(LOW_32_MASK), lit(0), lit(0)
    )
    return aggregate(
        array_repeat(lit(0), min(n_shards, MAX_JUMPS)), initial, jump, get_shard
    )


def shard_of(key: str, n_shards: int) -> Column:
    """Return the shard id for a key column of any type, cast to string. Nulls share one shard."""
    return jump_hash(_key_hash(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard.

    Slots follow a deterministic pseudorandom order. The shard depends only on the key and the
    shard count, so null, empty and long texts do not affect it. Rows with equal or null keys share
    a shard and get consecutive slots. Existing ``shard`` and ``slot`` columns are replaced and all
    others are preserved. Empty input yields empty output.
    """
    # Use the full-row hash as a tiebreaker so the sort can split a hot key across partitions.
    sort_keys = [_key_hash(key), xxhash64(to_json(struct("*")))]
    return add_group_row_number(
        df.withColumn("shard", shard_of(key, n_shards)), "shard", sort_keys, "slot"
    )


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_of(key, n_shards),
        "new_shard": shard_of(key, new_n_shards),
    }
    return df.withColumns(shard_cols).filter(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
    sharded = df.withColumn("shard", shard_of(key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _key_hash(key: str) -> Column:
    return xxhash64(col(key).cast("string"))
