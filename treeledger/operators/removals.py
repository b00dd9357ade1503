"""Reports on removed entries, based on the tombstones table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from treeledger.frames import prefilter_by_keys
from treeledger.functions.entries import has_picture_extension
from treeledger.functions.paths import parent
from treeledger.operators.hierarchy import explode_path_prefixes, with_topmost_ancestor
from treeledger.operators.ordering import sum_preceding, with_window_columns
from treeledger.operators.skew import join_aggregate
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import FILE_KEY


def _summarize_removed_paths(tombstones: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `removals` and `last_removed_at` for each removed path, plus `returned_at` if it exists again."""
    removed_paths = tombstones.groupBy(FILE_KEY).agg(
        count("*").alias("removals"), F.max("removed_at").alias("last_removed_at")
    )
    current_paths = prefilter_by_keys(entries, tombstones, FILE_KEY).selectExpr(
        *FILE_KEY, "first_discovery_at AS returned_at"
    )
    return removed_paths.join(current_paths, FILE_KEY, "left")


def find_reappearing_paths(
    tombstones: DataFrame, entries: DataFrame, imports: DataFrame
) -> DataFrame:
    """Find paths that were removed repeatedly or exist again, counting finished imports during their last absence.

    To avoid a range join between paths and imports, the start and end of each absence are merged into the tree's
    import timeline. The count is the difference between the running import counts at those two points.
    """
    paths = materialize(
        _summarize_removed_paths(tombstones, entries).filter(
            "removals > 1 OR returned_at IS NOT NULL"
        )
    )
    absence_bounds = paths.filter("returned_at IS NOT NULL").selectExpr(
        *FILE_KEY,
        "stack(2, last_removed_at, -1, returned_at, 1) AS (import_id, sign)",
        "0 AS finished"
    )
    finished_imports = imports.filter("finished_at IS NOT NULL").selectExpr(
        "tree_id", "import_id", "1 AS finished"
    )
    timeline = absence_bounds.unionByName(finished_imports, allowMissingColumns=True)
    order_by = ["import_id", "finished", "path", "sign"]
    running_counts = with_window_columns(
        timeline, ["tree_id"], order_by, before=sum_preceding("finished")
    )
    missed_import_counts = (
        running_counts.filter("finished = 0")
        .groupBy(FILE_KEY)
        .agg(expr("greatest(sum(sign * before), 0) AS imports_missed"))
    )
    return paths.join(missed_import_counts, FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "removals",
        "last_removed_at",
        "returned_at IS NOT NULL AS present",
        "returned_at",
        "imports_missed"
    )


def find_deleted_subtrees(tombstones: DataFrame) -> DataFrame:
    """Return the root of each subtree deleted in an import, with counts of the entries and images removed."""
    return (
        with_topmost_ancestor(tombstones, ["tree_id", "removed_at"])
        .groupBy("tree_id", "removed_at", col("top").alias("path"))
        .agg(
            count("*").alias("entries_removed"),
            count_if(has_picture_extension()).alias("images_removed"),
        )
    )


def find_superseded_tombstones(
    tombstones: DataFrame, imports: DataFrame, entries: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return tombstones from imports finished before `cutoff` whose path was later 'removed_again' or 'returned'."""
    old_imports = imports.filter(col("finished_at") < cutoff).selectExpr(
        "import_id AS removed_at"
    )
    old_tombstones = tombstones.join(old_imports, "removed_at", "left_semi")
    reason = """CASE WHEN removed_at < last_removed_at THEN 'removed_again'
                     WHEN returned_at IS NOT NULL THEN 'returned' END AS reason"""
    with_summary = join_aggregate(
        old_tombstones, _summarize_removed_paths(tombstones, entries), FILE_KEY
    )
    return with_summary.selectExpr(*FILE_KEY, "removed_at", reason).filter(
        "reason IS NOT NULL"
    )


def compute_directory_churn(entries: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Count edited files and removals at any depth under each directory, and the imports in which they occurred."""
    edited_files = entries.filter(
        "type = 'file' AND last_change_at != first_discovery_at"
    )
    events = edited_files.selectExpr(
        *FILE_KEY, "last_change_at AS import_id", "1 AS edits", "0 AS removals"
    ).union(tombstones.selectExpr(*FILE_KEY, "removed_at", "0", "1"))
    sum_exprs = F.sum("edits").alias("edits"), F.sum("removals").alias("removals")
    folder_counts = events.groupBy(
        "tree_id", parent("path").alias("folder"), "import_id"
    ).agg(*sum_exprs)
    return (
        explode_path_prefixes(folder_counts, "folder", "directory")
        .filter("directory != ''")
        .groupBy("tree_id", "directory")
        .agg(
            *sum_exprs,
            count_distinct("import_id").alias("active_imports"),
            F.max("import_id").alias("last_import")
        )
    )
