"""Statistics computed with mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from treeledger.functions.entries import is_file
from treeledger.functions.paths import basename
from treeledger.operators.listings import filter_listed_entries
from treeledger.sources.tables import FILE_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_size_quantiles(entries: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate file size quantiles per tree, plus an overall row with a null `tree_id`."""
    estimates = percentile_approx(
        "bytes", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        entries.filter(is_file())
        .rollup("tree_id")
        .agg(count("*").alias("file_count"), estimates.alias("sizes"))
        .selectExpr(
            "tree_id",
            "file_count",
            *(f"sizes[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def distinct_paths(
    entries: DataFrame, tombstones: DataFrame, listings: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct paths ever seen per tree, plus an overall row with a null `tree_id`.

    Uses HyperLogLog, with a standard error of about 2 ** (-precision / 2). Counts for small sets are nearly exact.
    """
    listed = filter_listed_entries(listings).filter("path IS NOT NULL")
    observations = (
        entries.select(FILE_KEY)
        .union(tombstones.select(FILE_KEY))
        .union(listed.select(FILE_KEY))
    )
    # Hash the paths first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("path"), precision)
    tree_sketches = observations.groupBy("tree_id").agg(
        count("*").alias("sightings"), sketch.alias("sketch")
    )
    return tree_sketches.rollup("tree_id").agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_paths"),
    )


def find_frequent_names(entries: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return exact counts for the file names used by at least a `min_support` fraction (0.0002 or more) of all files.

    A Misra-Gries pass finds at most 2 / min_support candidates, with no false negatives. Only the candidates are
    counted, so the long tail of unique names is never shuffled.
    """
    names = entries.filter(is_file()).select(basename("path").alias("name"))
    candidates = names.freqItems(["name"], min_support / 2).selectExpr(
        "explode(name_freqItems) AS name"
    )
    counts = (
        names.join(broadcast(candidates), "name")
        .groupBy("name")
        .agg(count("*").alias("file_count"))
    )
    return counts.filter(
        col("file_count") / names.agg(count("*")).scalar() >= min_support
    )
