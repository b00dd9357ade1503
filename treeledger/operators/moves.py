"""Detect moves and renames, which an import records as one removal and one new entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from treeledger.functions.paths import basename, folder_prefix, parent
from treeledger.operators.components import connected_components
from treeledger.operators.hierarchy import explode_path_prefixes
from treeledger.operators.listings import filter_listed_entries
from treeledger.operators.skew import join_aggregate
from treeledger.operators.snapshots import with_catalog_rows
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import FILE_KEY, IMPORT_KEY


def detect_file_moves(entry_history: DataFrame) -> DataFrame:
    """Pair deleted and new files in the same import that match one-to-one on size and mtime, ignoring empty files.

    Files are grouped by size and mtime rather than joined, so the cost stays linear when many share the same values.
    """
    changes = entry_history.filter("type = 'file' AND bytes > 0").selectExpr(
        "tree_id",
        "bytes",
        "mtime_ms",
        """stack(2, next_import_id, if(fate = 'deleted', path, NULL), NULL,
                    import_id, NULL, if(status = 'new', path, NULL)) AS (import_id, gone, fresh)""",
    )
    matched_pairs = (
        changes.filter("gone IS NOT NULL OR fresh IS NOT NULL")
        .groupBy(*IMPORT_KEY, "bytes", "mtime_ms")
        .agg(
            F.max("gone").alias("old_path"),
            F.max("fresh").alias("new_path"),
            expr("count(gone) = 1 AND count(fresh) = 1 AS unambiguous"),
        )
        .filter("unambiguous")
    )
    kind = when(
        folder_prefix("old_path") == folder_prefix("new_path"), "renamed"
    ).otherwise("moved")
    return matched_pairs.select(
        "import_id", "old_path", "tree_id", "new_path", "bytes", kind.alias("kind")
    )


def detect_directory_moves(
    moves: DataFrame, listings: DataFrame, min_files: int = 2
) -> DataFrame:
    """Find folders that are entirely absent from the listing and whose files moved to another under the same names."""
    candidates = materialize(
        moves.filter(basename("old_path") == basename("new_path"))
        .withColumns(
            {"old_directory": parent("old_path"), "new_directory": parent("new_path")}
        )
        .dropna(subset=["old_directory", "new_directory"])
        .groupBy("import_id", "old_directory", "new_directory", "tree_id")
        .agg(count("*").alias("file_count"), F.sum("bytes").alias("total_bytes"))
        .filter(col("file_count") >= min_files)
    )
    join_keys = [*IMPORT_KEY, "old_directory"]
    listed_entries = join_aggregate(
        filter_listed_entries(listings),
        candidates.select(IMPORT_KEY).distinct(),
        IMPORT_KEY,
        "left_semi",
    )
    parents = listed_entries.select(
        *IMPORT_KEY, parent("path").alias("path")
    ).distinct()
    existing_paths = (
        explode_path_prefixes(parents, "path", "path")
        .distinct()
        .union(listed_entries.select(*IMPORT_KEY, "path"))
        .toDF(*join_keys)
    )
    remaining_directories = join_aggregate(
        existing_paths, candidates.select(join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    return join_aggregate(
        candidates, remaining_directories, join_keys, "left_anti"
    ).select(candidates.columns)


def build_file_lineage(entry_history: DataFrame) -> DataFrame:
    """Return one row per chain of moves, linking each move to the one that created its source path."""
    required_columns = (
        *FILE_KEY,
        "import_id",
        "next_import_id",
        "type",
        "bytes",
        "mtime_ms",
        "status",
        "fate",
    )
    added_or_deleted = with_catalog_rows(entry_history).filter(
        "status = 'new' OR fate = 'deleted'"
    )
    changes = materialize(
        added_or_deleted.select(*required_columns, "first_discovery_at")
    )
    deleted_paths = changes.filter("fate = 'deleted'").selectExpr(
        "next_import_id AS import_id",
        "path AS old_path",
        "first_discovery_at AS created_by",
    )
    moves = materialize(
        detect_file_moves(changes)
        .join(deleted_paths, ["import_id", "old_path"])
        .withColumn("node", struct("import_id", "old_path"))
    )
    move_targets = moves.selectExpr(
        "node AS a", "import_id AS created_by", "new_path AS path"
    )
    move_sources = moves.filter("created_by < import_id").selectExpr(
        "node AS b", "created_by", "old_path AS path"
    )
    # The minimum node of each connected component is the chain's earliest move.
    chains = connected_components(
        move_targets.join(move_sources, ["created_by", "path"])
    )
    return (
        moves.join(chains, "node", "left")
        .groupBy("tree_id", coalesce("component", "node").alias("first"))
        .agg(
            F.max(struct("import_id", "new_path")).alias("last"),
            count("*").cast("int").alias("moves"),
        )
        .selectExpr(
            "first.import_id AS first_import_id",
            "first.old_path AS first_path",
            "tree_id",
            "last.import_id AS last_import_id",
            "last.new_path AS last_path",
            "moves",
        )
    )
