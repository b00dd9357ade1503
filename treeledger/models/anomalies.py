"""Anomaly detection for imports that deviate from their tree's baseline: ransomware, runaway jobs and lost mounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    count,
    expr,
    regexp_replace,
    sqrt,
)

from treeledger.functions.entries import is_file
from treeledger.operators.ledger import completed
from treeledger.operators.skew import join_aggregate
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import IMPORT_KEY

# Each signal is a proportion of entries, defined as (numerator, denominator).
SIGNALS = {
    "rewritten": ("changed_count", "size_before"),
    "deleted": ("deleted_count", "size_before"),
    "added": ("new_count", "size_before + new_count"),
    "resuffixed": ("resuffixed_count", "size_before"),
}

# Weight of the global baseline, expressed as an equivalent number of the tree's own imports.
_PRIOR_IMPORTS = 2
# The median and the 90th percentile of a normal distribution's absolute deviation, in standard deviations.
_MEDIAN_DEVIATION = 0.6745
_TAIL_DEVIATION = 1.6449


def compute_anomaly_scores(
    imports: DataFrame,
    tombstones: DataFrame,
    entries: DataFrame,
    threshold: float = 4.0,
) -> DataFrame:
    """Return one row per completed import into a non-empty tree, with each signal's proportion and an anomaly score.

    `score` is the highest z-score of any signal against the tree's baseline, and `cause` names that signal. If no
    signal exceeds its baseline, `score` is 0 and `cause` is null. `anomalous` is true when `score >= threshold`.

    Baselines use medians so that past incidents do not mask new ones. Proportions are arcsine square root transformed,
    giving a sampling variance of 1 / 4n for any proportion, so a few files in a small tree cause no false positive.
    """
    stack_args = ", ".join(
        f"'{name}', {numerator}, {denominator}"
        for name, (numerator, denominator) in SIGNALS.items()
    )
    signals = materialize(
        completed(imports)
        .withColumn("size_before", expr("entry_count - new_count + deleted_count"))
        .filter("size_before > 0")
        .join(_count_appended_extensions(entries, tombstones), IMPORT_KEY, "left")
        .fillna({"resuffixed_count": 0})
        .selectExpr(
            *IMPORT_KEY,
            "size_before",
            f"stack({len(SIGNALS)}, {stack_args}) AS (signal, part, whole)",
        )
        .selectExpr("*", "least(1, greatest(0, try_divide(part, whole))) AS share")
        .withColumn("angle", asin(sqrt("share")))
    )
    median_expr = "percentile_approx(angle, 0.5)"
    with_baseline = materialize(
        _with_smoothed_baseline(signals, "level", own=median_expr, overall=median_expr)
    )
    # Whole-folder additions and deletions show up only in the tail, which one tree has too few imports to estimate.
    scored = _with_smoothed_baseline(
        with_baseline,
        "spread",
        own=f"percentile_approx(abs(angle - level), 0.5) / {_MEDIAN_DEVIATION}",
        overall=f"percentile_approx(abs(angle - level), 0.9) / {_TAIL_DEVIATION}",
    ).selectExpr(
        "*",
        "(angle - level) / sqrt(spread * spread + 0.25 / greatest(whole, 1)) AS excess",
    )
    return (
        scored.groupBy("import_id", "tree_id", "size_before")
        .agg(
            *(
                expr(f"max(share) FILTER (WHERE signal = '{name}') AS {name}_share")
                for name in SIGNALS
            ),
            expr("greatest(max(excess), 0) AS score"),
            expr(
                "if(max(excess) > 0, max_by(signal, struct(excess, signal)), NULL) AS cause"
            ),
        )
        .withColumn("anomalous", col("score") >= threshold)
    )


def _count_appended_extensions(entries: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Count each import's new files whose path is one it deleted plus an extra extension, a sign of ransomware."""
    original_paths = entries.filter(is_file()).select(
        "tree_id",
        col("first_discovery_at").alias("removed_at"),
        regexp_replace("path", r"\.[^./]*\z", "").alias("path"),
    )
    replaced_files = original_paths.join(
        tombstones, original_paths.columns, "left_semi"
    )
    return (
        replaced_files.groupBy("tree_id", "removed_at")
        .count()
        .toDF(*IMPORT_KEY, "resuffixed_count")
    )


def _with_smoothed_baseline(
    signals: DataFrame, output_col: str, own: str, overall: str
) -> DataFrame:
    """Add the per-tree aggregate `own`, shrunk towards the global aggregate `overall` for trees with few imports."""
    global_stats = signals.groupBy("signal").agg(expr(overall).alias("overall"))
    tree_stats = signals.groupBy("tree_id", "signal").agg(
        expr(own).alias("own"), (count("*") - 1).alias("others")
    )
    baseline_expr = f"(others * own + {_PRIOR_IMPORTS} * overall) / (others + {_PRIOR_IMPORTS}) AS {output_col}"
    # Safe to broadcast: there is only one row per entry in `SIGNALS`.
    baselines = tree_stats.join(broadcast(global_stats), "signal").selectExpr(
        "tree_id", "signal", baseline_expr
    )
    return join_aggregate(signals, baselines, ["tree_id", "signal"])
