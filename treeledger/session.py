"""SparkSession setup, and helpers for size estimation and parallelism."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# The jobs rely on these AQE settings to split a skewed join key across tasks. The last one enables this even when
# the operator downstream of the join then needs an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch needs more generated classes than the default cache holds, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("treeledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `SKEW_SETTINGS` to an existing session without overriding explicitly set values, and return it."""
    if spark not in _configured_sessions:
        for key, value in SKEW_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from the actual size of its source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the inputs to `df`. Unlike the output size estimate, it is not inflated by joins."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def fits_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether the estimated size of `df`, times `growth_factor`, is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * growth_factor <= threshold


def choose_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Choose a task count for rows whose size does not reflect their processing cost, such as paths of files to read.

    Uses one task per core, scaling up to the maximum parallelism if there are enough rows. May trigger a count of `df`.
    Tasks have similar durations, so the result is rounded up to keep every core busy in the last wave too.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_parallelism = get_max_parallelism(df.sparkSession)
    target_tasks = (
        cores
        if max_parallelism == cores
        else min(max_parallelism, max(cores, df.count() // rows_per_task))
    )
    return ceil(target_tasks / cores) * cores


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that a small action does not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
