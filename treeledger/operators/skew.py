"""Skew-resistant joins and set comparisons that distribute hot keys across tasks."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from treeledger.operators.ordering import get_group_limit
from treeledger.session import fits_broadcast, get_max_parallelism, configure_session
from treeledger.sources.scratch import materialize

SIGNATURE_COLUMNS = ("set_size", "hash_a", "hash_b")
BLOCK_ROWS = 128
SALT_COLUMN = "_lane"

_SLOTS_PER_TASK = 8


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with an aggregate grouped by the join keys.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a shuffle.
    An aggregate that is already partitioned by the keys does not, so it is rebalanced unless it can be broadcast.
    """
    configure_session(df.sparkSession)
    aggregated = (
        aggregated if fits_broadcast(aggregated) else aggregated.hint("rebalance")
    )
    return df.join(aggregated, keys if isinstance(keys, str) else list(keys), how)


def salt_hot_keys_and_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Salt hot keys and run an inner, left, semi or anti join with a lookup table that has one row per key.

    Unless the lookup can be broadcast, `df` is scanned an extra time, so it should be materialized. Its keys are
    hashed into a few slots per task, which bounds the number of counts collected regardless of key cardinality. A slot
    with more than one task's share of the rows is salted by `spread_by`, and only its lookup rows are replicated.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    num_tasks = get_max_parallelism(df.sparkSession)
    typed_keys = (col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    slot = pmod(xxhash64(*typed_keys), lit(num_tasks * _SLOTS_PER_TASK)).cast("int")
    slot_counts = dict(df.groupBy(slot).count().collect())
    rows_per_task = sum(slot_counts.values()) / num_tasks
    hot_slots = {
        slot_id: ceil(count / rows_per_task)
        for slot_id, count in slot_counts.items()
        if count > rows_per_task
    }
    if not hot_slots:
        return join_aggregate(df, lookup, keys, how)
    num_salts = (
        try_element_at(
            map_from_arrays(lit(list(hot_slots)), lit(list(hot_slots.values()))), slot
        )
        * _SLOTS_PER_TASK
    )
    salted = df.withColumn(
        "_salt",
        when(num_salts.isNotNull(), pmod(xxhash64(spread_by), num_salts)).otherwise(0),
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), coalesce(num_salts - 1, lit(0))))
    )
    return join_aggregate(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join with a lookup table that has one row per key, handling skew in the first key, such as a tree ID.

    If the lookup is too large to broadcast, both sides are co-partitioned. Each hot value of the first key is salted
    across several partitions by `spread_by`, and its lookup rows are replicated to each. The partition ID is kept in
    `SALT_COLUMN`, so a window or aggregate over that column, the first key and `spread_by` needs no further shuffle.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys)).withColumn(SALT_COLUMN, lit(0))
    spark, skewed_key = df.sparkSession, keys[0]
    num_partitions = get_max_parallelism(spark)
    required_salts = least(
        F.ceil(col("count") / get_group_limit(spark)), lit(num_partitions)
    )
    # At most `num_partitions` values can each exceed one partition's share of the rows.
    hot_keys = (
        df.groupBy(skewed_key)
        .count()
        .withColumn("_salts", required_salts)
        .filter("_salts > 1")
    )
    hot_keys = (
        hot_keys.orderBy(desc("count"), skewed_key).limit(num_partitions).drop("count")
    )
    hot_keys, num_salts = broadcast(materialize(hot_keys)), coalesce("_salts", lit(1))

    def partition_by_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = side.join(hot_keys, skewed_key, "left").withColumn("_salt", salt)
        partition_id = pmod(
            F.hash(skewed_key) + col("_salt"), lit(num_partitions)
        ).cast("int")
        return (
            salted.withColumn(SALT_COLUMN, partition_id)
            .drop("_salts", "_salt")
            .repartitionById(num_partitions, SALT_COLUMN)
        )

    replicated = partition_by_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return partition_by_salt(df, pmod(xxhash64(spread_by), num_salts)).join(
        replicated.hint("shuffle_hash"), [*keys, SALT_COLUMN]
    )


def blocked_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Run a many-to-many equi-join whose output may be much larger than its input.

    Both sides must have the same per-key row count estimate in the `size` column. Left rows are salted into blocks
    by `spread_by` and right rows are replicated to every block, which distributes the output across tasks. A key with
    at most `BLOCK_ROWS` rows has one block and is not replicated.
    """
    num_tasks = get_max_parallelism(left.sparkSession)
    num_blocks = least(F.ceil(col(size) / BLOCK_ROWS), lit(num_tasks))

    def partition_by_block(side: DataFrame, block: Column) -> DataFrame:
        # Spark sizes tasks by their input and would coalesce the blocks, so assign each block to its own partition.
        partition_id = pmod(F.hash(*keys) + col("_block"), lit(num_tasks)).cast("int")
        return (
            side.withColumn("_block", block)
            .withColumn("_task", partition_id)
            .drop("_block")
            .repartitionById(num_tasks, "_task")
        )

    salted = partition_by_block(left, pmod(xxhash64(spread_by), num_blocks))
    replicated = partition_by_block(
        right, explode(sequence(lit(0), num_blocks - 1))
    ).drop(size)
    return salted.join(replicated, [*keys, "_task"]).drop("_task")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a `blocked_join`, using the left side's row count per key as the size estimate."""
    left = materialize(left)
    hot_keys = (
        left.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > BLOCK_ROWS)
    )
    left, right = (
        join_aggregate(side, hot_keys, key, "left").fillna({"_rows": 1})
        for side in (left, right)
    )
    return blocked_join(left, right, [key], "_rows", spread_by).drop("_rows")


def set_signature(*element_cols: Column | str) -> list[Column]:
    """Return the `SIGNATURE_COLUMNS` aggregates, which fingerprint a group of distinct elements without collecting it.

    The signature is the set size and an order-independent 128-bit hash, so even very large sets are combined map-side.
    """
    hashes = [
        bit_xor(xxhash64(lit(name), *element_cols)).alias(name)
        for name in SIGNATURE_COLUMNS[1:]
    ]
    return [F.count("*").alias("set_size"), *hashes]


def deduplicate_sets(
    df: DataFrame, group_col: str, element_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one group per distinct set of elements, adding `set_size` and the number of identical groups as `weight`.

    Input rows must be distinct. Groups are compared only if they have the same values in the `within` columns.
    """
    signatures = df.groupBy(*within, group_col).agg(*set_signature(element_col))
    representatives = signatures.groupBy(*within, *SIGNATURE_COLUMNS).agg(
        F.min(group_col).alias(group_col), F.count("*").alias("weight")
    )
    return df.join(
        representatives.select(*within, group_col, "weight", "set_size"),
        [*within, group_col],
    )
