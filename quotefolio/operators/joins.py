"""Skew-resistant joins that stay distributed when one key dominates the data.

Broadcast hints are used only for inputs whose size has a fixed bound. For any other input, Spark
decides whether to broadcast based on its size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotefolio.functions.logic import all_of

# A key is hot if it is among the MAX_HOT_KEYS most frequent, accounts for at least
# 1 / MAX_HOT_KEYS of all rows, and has at least MIN_HOT_KEY_ROWS rows.
MAX_HOT_KEYS = 100
MIN_HOT_KEY_ROWS = 10_000

NUM_SALT_BUCKETS = 1024

# Approximate number of members per block when generating pairs within a group.
PAIR_BLOCK_SIZE = 256


def look_up(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to ``facts``, which has one row per key.

    Rows with hot keys are never shuffled: the few matching ``facts`` rows are broadcast instead.
    ``rows`` is scanned once up front to detect hot keys, so it should be cheap to compute.
    """
    hot_hashes = find_hot_key_hashes(rows, keys)
    fact_keys = {key: f"fact {key}" for key in keys}
    facts = facts.withColumnsRenamed(fact_keys)
    row_hash = xxhash64(*keys)
    fact_hash = xxhash64(*fact_keys.values())
    # Adaptive execution handles milder skew, but only if both sides come directly from a shuffle.
    # Adding the hash to the join keys ensures that, even if facts was just grouped by the keys.
    # Storing the hash as a column would add eight incompressible bytes to every shuffled row.
    on = [row_hash == fact_hash, *[col(key) == col(fact_keys[key]) for key in keys]]
    joined = rows.filter(~row_hash.isin(hot_hashes)).join(facts, on, how)
    if hot_hashes:
        hot_facts = broadcast(facts.filter(fact_hash.isin(hot_hashes)))
        joined = joined.union(
            rows.filter(row_hash.isin(hot_hashes)).join(hot_facts, on, how)
        )
    return joined.drop(*fact_keys.values())


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, detected with a fixed-size frequent-items sketch."""
    sketch_size = 10 * MAX_HOT_KEYS
    top_keys, total_rows = rows.agg(
        call_function(
            "approx_top_k", xxhash64(*keys), lit(MAX_HOT_KEYS), lit(sketch_size)
        ),
        F.count("*"),
    ).first()
    min_count = max(MIN_HOT_KEY_ROWS, total_rows / MAX_HOT_KEYS)
    return sorted(key for key, count in top_keys if count >= min_count)


def with_group_total(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add a column per ``name=(aggregate, value)``, computed over rows sharing non-null keys.

    A window would put a whole group in one task. Instead, groups are salted by the hash of
    ``spread_by``, aggregated in two stages, and joined back on the keys and salt. The aggregate
    must be applicable to its own partial results: sum, min or max.
    """
    group_window = Window.partitionBy(*keys)
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    partial_totals = salted.groupBy(*keys, "salt").agg(
        *[aggregate(value).alias(name) for name, (aggregate, value) in totals.items()]
    )
    group_totals = partial_totals.withColumns(
        {
            name: aggregate(col(name)).over(group_window)
            for name, (aggregate, _) in totals.items()
        }
    )
    return salted.join(group_totals, [*keys, "salt"]).select(*rows.columns, *totals)


def generate_pairs_within_groups(members: DataFrame) -> DataFrame:
    """Generate all member pairs ``a < b`` within each group from (group, size, member) rows.

    Each group is split into blocks, and each pair of blocks is joined independently. The partition
    count is fixed because adaptive execution would coalesce partitions with so little input.
    """
    members = members.toDF("group", "size", "member")
    num_blocks = ceil(col("size") / PAIR_BLOCK_SIZE)
    block_id = pmod(xxhash64("member"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    join_keys = ["group", "block_a", "block_b"]
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def make_join_side(name: str, block_a: Column, block_b: Column) -> DataFrame:
        with_blocks = members.withColumn("block_a", block_a).withColumn(
            "block_b", block_b
        )
        return with_blocks.select(*join_keys, col("member").alias(name)).repartition(
            num_partitions, *join_keys
        )

    pairs = make_join_side("a", block_id, all_block_ids).join(
        make_join_side("b", all_block_ids, block_id).hint("merge"), join_keys
    )
    return pairs.filter(col("a") < col("b")).select("a", "b")


def join_on_date(rows: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Broadcast join on ``dt`` to a table with one narrow row per day (~36,500 per century)."""
    return rows.join(broadcast(daily_values), "dt")


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``others`` (null-safe semi join). For nearly unique keys."""
    return _filter_by_keys(rows, others, keys, "left_semi")


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in ``others`` (null-safe anti join). For nearly unique keys."""
    return _filter_by_keys(rows, others, keys, "left_anti")


def broadcast_cross_join(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``others``, for reports that have one row per combination.

    ``rows`` is salted, and ``others``, the smaller side, is replicated to every salt bucket through
    the shuffle. Neither side has to fit in memory, and the work is proportional to the output size.
    """
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), lit(num_buckets)))
    replicated = others.withColumn(
        "salt", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted.join(replicated, "salt").drop("salt")


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = others.select([col(key).alias(f"known_{key}") for key in keys])
    join_condition = all_of(col(key).eqNullSafe(col(f"known_{key}")) for key in keys)
    return rows.join(other_keys, join_condition, how)
