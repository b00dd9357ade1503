"""Window functions that stay parallel on skewed data.

A standard window sorts each group in one task. `with_window_columns` checks the group sizes first. If a group is too
large, it range-partitions the rows, evaluates the window within each range, and corrects the results using one
summary row per group and range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from treeledger.session import get_max_parallelism
from treeledger.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.treeledger.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000


@dataclass(frozen=True)
class RunningWindowFunction:
    """A window function that can be evaluated across range partitions.

    `within` is evaluated over the rows of one range, and `summary` aggregates those rows to one value. `across` is
    evaluated over a group's summaries, and `merge` combines the `within` and `across` results.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _max_preceding(value: Column | str, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _lag(value: Column | str, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column | str, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _add_offset(within: Column, across: Column) -> Column:
    return within + coalesce(across, lit(0))


def position() -> RunningWindowFunction:
    """Compute the 1-based row number within the group, as a long."""
    return RunningWindowFunction(
        lambda window: row_number().over(window).cast("long"),
        count("*"),
        _sum_preceding,
        _add_offset,
    )


def sum_preceding(value: Column | str) -> RunningWindowFunction:
    """Compute the sum over the group's preceding rows, or 0 if there are none."""
    return RunningWindowFunction(
        lambda window: _sum_preceding(value, window),
        F.sum(value),
        _sum_preceding,
        _add_offset,
    )


def max_preceding(value: Column | str) -> RunningWindowFunction:
    """Compute the maximum over the group's preceding rows, or null if there are none."""
    return RunningWindowFunction(
        lambda window: _max_preceding(value, window),
        F.max(value),
        _max_preceding,
        greatest,
    )


def lag_value(value: Column | str) -> RunningWindowFunction:
    """Get the previous row's value, or null for the group's first row. Input values must be non-null."""
    return RunningWindowFunction(
        lambda window: _lag(value, window), max_by(value, "_row"), _lag, coalesce
    )


def lead_value(value: Column | str) -> RunningWindowFunction:
    """Get the next row's value, or null for the group's last row. Input values must be non-null."""
    return RunningWindowFunction(
        lambda window: _lead(value, window), min_by(value, "_row"), _lead, coalesce
    )


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to process in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_max_group_size(df: DataFrame, *keys: str) -> int:
    """Return the number of rows in the largest group."""
    largest = df.groupBy(*keys).count().select("count").orderBy(desc("count")).first()
    return largest[0] if largest else 0


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    largest: int | None = None,
    **window_functions: RunningWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` (no nulls) and sorted by `order_by` (no ties).

    If an upper bound on the group size is known, pass it as `largest` to skip computing the group sizes.
    """
    spark = df.sparkSession
    if (
        get_max_group_size(df, *keys) if largest is None else largest
    ) <= get_group_limit(spark):
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: func.within(group_window) for name, func in window_functions.items()}
        )

    # Range bounds are sampled, so materialize the result to give both branches of the plan the same partitions.
    partitioned = df.repartitionByRange(
        get_max_parallelism(spark), *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    position_columns = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(position_columns))

    summary_window = Window.partitionBy(*keys).orderBy("_range")
    correction_functions = {f"_{name}": func for name, func in window_functions.items()}
    corrections = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(func.summary.alias(name) for name, func in correction_functions.items()))
        .withColumns(
            {
                name: func.across(col(name), summary_window)
                for name, func in correction_functions.items()
            }
        )
        .withColumn("_ranges", count("*").over(Window.partitionBy(*keys)))
        .filter("_ranges > 1")
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy("_row")
    by_range = partitioned.repartitionById(get_max_parallelism(spark), "_range")
    partial_results = by_range.withColumns(
        {name: func.within(range_window) for name, func in window_functions.items()}
    )
    # Only a range's first and last groups can span ranges, so the broadcast has at most two corrections per range.
    return partial_results.join(
        broadcast(corrections), [*keys, "_range"], "left"
    ).select(
        *df.columns,
        *(
            func.merge(col(name), col(f"_{name}")).alias(name)
            for name, func in window_functions.items()
        ),
    )


def assign_surrogate_ids(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    existing_tables: Sequence[DataFrame],
) -> DataFrame:
    """Fill nulls in `id_column` with surrogate ids greater than any id in `existing_tables`.

    Rows are hashed by key into buckets with interleaved id sequences. This avoids sending all rows to one task,
    keeps ids deterministic across retries, and leaves few gaps.
    """
    num_buckets = get_max_parallelism(df.sparkSession)
    existing_ids = reduce(
        DataFrame.union, (table.select(id_column) for table in existing_tables)
    )
    max_id = existing_ids.agg(coalesce(F.max(id_column), lit(0))).scalar()
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("_lane").orderBy(asc_nulls_first(id_column), *keys)
        )
        - 1
    )
    new_id = max_id + index_in_bucket.cast("long") * num_buckets + col("_lane") + 1
    bucketed = df.withColumn("_lane", pmod(xxhash64(*keys), lit(num_buckets)))
    return bucketed.withColumn(id_column, coalesce(id_column, new_id)).drop("_lane")
