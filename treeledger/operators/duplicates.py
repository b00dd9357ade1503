"""Duplicate detection for files, directories and entire trees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from treeledger.functions.entries import is_file
from treeledger.functions.paths import basename, relative_to
from treeledger.operators.hierarchy import explode_ancestors
from treeledger.operators.skew import (
    SIGNATURE_COLUMNS,
    blocked_join,
    deduplicate_sets,
    join_aggregate,
    set_signature,
)
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import FILE_KEY


def _find_duplicate_rows(
    df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return rows duplicated on `group_cols`, with each group's size (`copies`) and minimum id (`first`)."""
    groups = df.groupBy(*group_cols).agg(
        count("*").alias("copies"), F.min(struct(*id_cols)).alias("first")
    )
    return join_aggregate(df, groups.filter("copies > 1"), group_cols)


def find_duplicate_candidates(entries: DataFrame) -> DataFrame:
    """Find groups of distinct paths with the same name, size and mtime. A path in multiple trees counts as one file."""
    files = entries.filter(is_file() & (col("bytes") > 0))
    return (
        files.groupBy(basename("path").alias("name"), "bytes", "mtime")
        .agg(
            count_distinct("path").alias("copies"),
            count_distinct("tree_id").alias("tree_count"),
            expr("min(DISTINCT path) AS first_path"),
        )
        .filter("copies > 1")
        .selectExpr("*", "bytes * (copies - 1) AS wasted_bytes")
    )


def find_duplicate_contents(file_contents: DataFrame) -> DataFrame:
    """Find files with identical non-empty content, reading it only once. `keep` marks each group's minimum file key."""
    non_empty = file_contents.filter("length(content) > 0")
    hashed = non_empty.selectExpr(
        *FILE_KEY,
        "sha2(content, 256) AS sha256",
        "CAST(length(content) AS long) AS bytes",
    )
    return _find_duplicate_rows(materialize(hashed), ["sha256"], FILE_KEY).selectExpr(
        *hashed.columns, "copies", "first = struct(tree_id, path) AS keep"
    )


def find_duplicate_directories(entries: DataFrame, min_files: int = 3) -> DataFrame:
    """Find directories whose files, compared recursively, have identical relative paths and sizes."""
    files = explode_ancestors(entries.filter(is_file())).filter("directory != ''")
    signatures = (
        files.groupBy("tree_id", "directory")
        .agg(
            *set_signature(relative_to("path", "directory"), "bytes"),
            F.sum("bytes").alias("total_bytes"),
        )
        .filter(col("set_size") >= min_files)
    )
    return _find_duplicate_rows(
        signatures, [*SIGNATURE_COLUMNS, "total_bytes"], ["tree_id", "directory"]
    ).selectExpr(
        "tree_id",
        "directory",
        "first.tree_id AS first_tree_id",
        "first.directory AS first_directory",
        "copies",
        "set_size AS file_count",
        "total_bytes",
    )


def find_overlapping_trees(entries: DataFrame) -> DataFrame:
    """Find pairs of trees with common paths, counting paths that are shared, shared but differing, or unique to each.

    To avoid a self-join per path, paths that occur in the same set of trees are collapsed into one weighted
    representative, as are exactly matching entries. Pairs are then generated once per distinct set of trees.
    """
    shared_paths = entries.groupBy("path").count().filter("count > 1")
    memberships = join_aggregate(entries, shared_paths, "path", "left_semi").selectExpr(
        "tree_id",
        "stack(2, false, path, true, concat_ws(':', type, bytes, unix_micros(mtime), path)) AS (exact, fact)",
    )
    tree_sets = materialize(
        deduplicate_sets(
            materialize(memberships), "fact", "tree_id", within=["exact"]
        ).filter("set_size > 1")
    )
    left = tree_sets.withColumnRenamed("tree_id", "tree_a")
    right = tree_sets.withColumnRenamed("tree_id", "tree_b").drop("weight")
    pairs = (
        blocked_join(
            left, right, ["exact", "fact"], size="set_size", spread_by="tree_a"
        )
        .filter("tree_a < tree_b")
        .groupBy("tree_a", "tree_b")
        .agg(
            expr("sum(if(exact, 0, weight)) AS shared_paths"),
            expr("sum(if(exact, weight, 0)) AS equal_paths"),
        )
    )
    tree_sizes = entries.groupBy("tree_id").count()
    for side in "ab":
        pairs = join_aggregate(
            pairs, tree_sizes.toDF(f"tree_{side}", f"size_{side}"), f"tree_{side}"
        )
    return pairs.selectExpr(
        "tree_a",
        "tree_b",
        "shared_paths",
        "shared_paths - equal_paths AS differing_paths",
        "size_a - shared_paths AS only_a",
        "size_b - shared_paths AS only_b",
    )
