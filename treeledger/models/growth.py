"""Per-tree growth forecasts for capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    lit,
    regr_slope,
    unix_micros,
    when,
)

from treeledger.functions.times import DAY
from treeledger.operators.skew import join_aggregate


def forecast_growth(imports: DataFrame, days_ahead: float = 90) -> DataFrame:
    """Fit a least-squares trend to each tree's entry count and extrapolate it `days_ahead` days past its last import.

    Requires at least three finished imports and two distinct timestamps per tree. Time is measured relative to the
    last import, which keeps the fit numerically stable even for closely spaced imports.
    """
    observations = imports.filter("finished_at IS NOT NULL AND entry_count IS NOT NULL")
    time_ranges = observations.groupBy("tree_id").agg(
        count("*").alias("points"),
        F.min("finished_at").alias("first"),
        F.max("finished_at").alias("last"),
    )
    day_offset = (unix_micros("finished_at") - unix_micros("last")) / DAY
    slope = when(F.min("entry_count") == F.max("entry_count"), 0.0).otherwise(
        regr_slope("entry_count", "day")
    )
    forecast = avg("entry_count") + slope * (days_ahead - avg("day"))
    return (
        join_aggregate(
            observations, time_ranges.filter("points >= 3 AND first < last"), "tree_id"
        )
        .withColumn("day", day_offset)
        .groupBy("tree_id", "points")
        .agg(
            slope.alias("entries_per_day"),
            greatest(forecast, lit(0.0)).alias("forecast_entries"),
        )
    )
