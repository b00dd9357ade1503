"""Validate raw listings. A row with an `error` reports an unreadable path and does not count as an entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    timestamp_millis,
    when,
)

from treeledger.frames import prefilter_by_keys
from treeledger.functions.entries import ENTRY_TYPES
from treeledger.functions.paths import (
    extension,
    is_under_folder,
    parent,
    strip_trailing_slashes,
)
from treeledger.operators.hierarchy import explode_path_prefixes, join_ancestors
from treeledger.operators.ordering import (
    lead_value,
    get_max_group_size,
    position,
    with_window_columns,
)
from treeledger.operators.skew import join_aggregate
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import IMPORT_KEY


def filter_listed_entries(listings: DataFrame) -> DataFrame:
    """Return the listing rows that describe entries, excluding scan errors."""
    return listings.filter("error IS NULL").drop("error")


def _row_violation_conditions() -> dict[str, Column]:
    """Map each row-level validation rule to its violation condition."""
    return {
        "null_path": isnull("path"),
        "null_type": isnull("type"),
        "null_bytes": isnull("bytes"),
        "null_mtime": isnull("mtime_ms"),
        "unknown_type": ~col("type").isin(*ENTRY_TYPES),
    }


def is_malformed() -> Column:
    """Check whether a listed entry has a null required field or an unknown type."""
    return greatest(*_row_violation_conditions().values())


def find_listing_violations(listings: DataFrame) -> DataFrame:
    """Count violating rows per listing, path and rule."""
    rules = _row_violation_conditions()
    violation_counts = (
        filter_listed_entries(listings)
        .groupBy(*IMPORT_KEY, "path")
        .agg(
            *(count_if(condition).alias(rule) for rule, condition in rules.items()),
            expr("if(count(path) > 1, count(path), 0) AS repeated_path"),
        )
    )
    return violation_counts.unpivot(
        [*IMPORT_KEY, "path"], None, "rule", "row_count"
    ).filter("row_count > 0")


def validate_imports(
    imports: DataFrame, listings: DataFrame, reject_scan_errors: bool = False
) -> DataFrame:
    """Return pending imports with their `entry_count` and a `rejection` reason, null if the listing is accepted.

    Each tree's accepted imports are numbered by `step` from 1 and linked by `next_import_id`. Unreadable paths appear
    as deletions; set `reject_scan_errors` to reject such listings instead. The result is materialized because it is
    small and is joined to the large tables several times.
    """
    pending_imports = imports.filter("waiting").select(
        *IMPORT_KEY, "root_path", "started_at"
    )
    rows_to_validate = (
        listings if reject_scan_errors else listings.filter("error IS NULL")
    )
    is_entry = isnull("error")
    validation_results = (
        prefilter_by_keys(rows_to_validate, pending_imports, IMPORT_KEY)
        .groupBy(*IMPORT_KEY, "path")
        .agg(
            count_if(is_entry).alias("entries"),
            bool_or(is_entry & is_malformed()).alias("malformed"),
            bool_or(~is_entry).alias("unreadable"),
        )
        .groupBy(*IMPORT_KEY)
        .agg(
            F.sum("entries").alias("entry_count"),
            when(bool_or("malformed"), "malformed_row")
            .when(F.max("entries") > 1, "repeated_path")
            .when(bool_or("unreadable"), "scan_error")
            .alias("rejection"),
        )
    )
    validated_imports = pending_imports.join(
        validation_results, IMPORT_KEY, "left"
    ).fillna({"entry_count": 0})
    return materialize(
        with_window_columns(
            validated_imports.withColumn("accepted", isnull("rejection")),
            ["tree_id", "accepted"],
            ["import_id"],
            largest=get_max_group_size(pending_imports, "tree_id"),
            step=position(),
            next_import_id=lead_value("import_id"),
        )
    )


def stage_entries(listings: DataFrame) -> DataFrame:
    """Convert well-formed listing rows to the catalog schema, marking each as first seen in its own import."""
    return (
        filter_listed_entries(listings)
        .filter(~is_malformed())
        .select(
            "tree_id",
            "path",
            extension("path").alias("ext1"),
            "type",
            "bytes",
            timestamp_millis("mtime_ms").alias("mtime"),
            col("import_id").alias("first_discovery_at"),
            col("import_id").alias("last_change_at"),
        )
    )


def scan_errors(listings: DataFrame) -> DataFrame:
    """Count scan error reports per import, path and error."""
    errors = listings.filter("error IS NOT NULL")
    return errors.groupBy(*IMPORT_KEY, "path", "error").agg(count("*").alias("reports"))


def compute_scan_error_impact(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the catalog entries and file bytes at or below each scan error's path that are missing from the listing.

    Subtract the listed totals from the catalog totals for each path. Joining entries directly to errors would
    duplicate a large tree for every import in which its root was unreadable.
    """
    errors = materialize(scan_errors(listings))
    error_paths = errors.selectExpr("tree_id", "path AS place").distinct()
    entry_sizes = join_aggregate(
        entries, errors.select("tree_id").distinct(), "tree_id", "left_semi"
    ).selectExpr("tree_id", "path", "if(type = 'file', bytes, 0) AS bytes")
    exact_matches = entry_sizes.withColumn("place", col("path")).join(
        error_paths, error_paths.columns, "left_semi"
    )
    affected_entries = materialize(
        exact_matches.unionByName(join_ancestors(entry_sizes, error_paths, "place"))
    )
    listed_entries = join_aggregate(
        filter_listed_entries(listings),
        errors.select(IMPORT_KEY).distinct(),
        IMPORT_KEY,
        "left_semi",
    )
    seen_entries = (
        listed_entries.select(*IMPORT_KEY, "path")
        .join(affected_entries, ["tree_id", "path"])
        .distinct()
    )

    def aggregate_totals(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        agg_exprs = count("*").alias(f"{prefix}_entries"), F.sum("bytes").alias(
            f"{prefix}_bytes"
        )
        return df.groupBy(*keys, col("place").alias("path")).agg(*agg_exprs)

    return (
        join_aggregate(
            errors,
            aggregate_totals(affected_entries, ["tree_id"], "known"),
            ["tree_id", "path"],
            "left",
        )
        .join(
            aggregate_totals(seen_entries, IMPORT_KEY, "seen"),
            [*IMPORT_KEY, "path"],
            "left",
        )
        .selectExpr(
            *errors.columns,
            "coalesce(known_entries, 0) - coalesce(seen_entries, 0) AS hidden_entries",
            "coalesce(known_bytes, 0) - coalesce(seen_bytes, 0) AS hidden_bytes",
        )
    )


def find_unreachable_entries(imports: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listed paths that are outside the scan root or have an ancestor directory missing from the listing."""
    roots = imports.filter("waiting").select(
        *IMPORT_KEY, strip_trailing_slashes("root_path").alias("root")
    )
    listed_entries = (
        filter_listed_entries(listings)
        .filter("path IS NOT NULL")
        .join(roots, IMPORT_KEY)
    )
    with_parent = listed_entries.select(
        "import_id", "path", "root", parent("path").alias("folder")
    )
    directories = (
        listed_entries.filter("type = 'directory'")
        .selectExpr("import_id", "path AS gap")
        .distinct()
    )

    ancestors = explode_path_prefixes(
        with_parent.drop("path").distinct(), "folder", "gap"
    ).filter(is_under_folder("gap", "root"))
    # The shortest prefix of a path sorts first, so `min` selects the topmost missing ancestor.
    missing_ancestors = materialize(
        join_aggregate(ancestors, directories, ["import_id", "gap"], "left_anti")
        .groupBy("import_id", "folder")
        .agg(F.min("gap").alias("gap"))
    )
    reason = when(~is_under_folder("path", "root"), "outside").when(
        isnotnull("gap"), "gap"
    )
    joined = with_parent.join(missing_ancestors, ["import_id", "folder"], "left")
    return (
        joined.select("import_id", "path", reason.alias("reason"), "gap")
        .filter("reason IS NOT NULL")
        .distinct()
    )
