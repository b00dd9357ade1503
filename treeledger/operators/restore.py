"""Restore a catalog from corrupted, overlapping backups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from treeledger.functions.entries import ENTRY_TYPES
from treeledger.sources.tables import FILE_KEY

# Sort columns that determine the latest version of a path. Only the last one is nullable.
_PRECEDENCE = ("last_change_at", "mtime", "bytes", "first_discovery_at", "type", "ext1")


def first_validation_error() -> Column:
    """Return a catalog row's first validation error, such as 'null_path' or 'unknown_type', or null if it is valid."""
    null_checks = (
        when(isnull(name), f"null_{name}") for name in (*FILE_KEY, *_PRECEDENCE[:-1])
    )
    return coalesce(*null_checks, when(~col("type").isin(*ENTRY_TYPES), "unknown_type"))


def get_latest_valid_rows(backups: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return the latest valid row for each path.

    `superseded` counts the path's other valid rows, and `removed` is true if it has a later tombstone.
    Deduplicating with an aggregate combines repeatedly loaded rows map-side, before the shuffle.
    """
    latest_version = F.max(struct(*_PRECEDENCE)).alias("newest")
    latest_rows = (
        backups.filter(first_validation_error().isNull())
        .groupBy(FILE_KEY)
        .agg(latest_version, (count("*") - 1).alias("superseded"))
    )
    removals = tombstones.groupBy(FILE_KEY).agg(F.max("removed_at").alias("removed_at"))
    removed_expr = "coalesce(removed_at > newest.last_change_at, false) AS removed"
    return latest_rows.join(removals, FILE_KEY, "left").selectExpr(
        *FILE_KEY, "newest.*", "superseded", removed_expr
    )
