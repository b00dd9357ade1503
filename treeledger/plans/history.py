"""Historical reports based on the import ledger and tombstones."""

from pyspark.sql import DataFrame, SparkSession

from treeledger.operators import ledger, removals
from treeledger.sources.tables import read_table, read_tables


def returning_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Find paths that reappeared after deletion, which can indicate flaky mounts, scan errors or restores."""
    return removals.find_reappearing_paths(
        *read_tables(spark, tables, "tombstones", "catalog_entries", "imports")
    )


def deleted_subtrees(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up tombstones to the root of each deleted subtree, per import."""
    return removals.find_deleted_subtrees(read_table(spark, tables, "tombstones"))


def directory_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Count edits and deletions per tree and directory, rolled up through all ancestor directories."""
    return removals.compute_directory_churn(
        *read_tables(spark, tables, "catalog_entries", "tombstones")
    )


def tree_size_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tree's weekly entry count and change volume, including weeks with no imports."""
    return ledger.build_weekly_history(read_table(spark, tables, "imports"))


def import_health(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize import health per tree: failures, backlog, duration and the longest gap between finished imports."""
    return ledger.summarize_import_health(read_table(spark, tables, "imports"))
