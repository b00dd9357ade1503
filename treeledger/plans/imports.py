"""Queries that import pending listings or preview their effect on the catalog."""

from pyspark.sql import DataFrame, SparkSession

from treeledger.jobs.importer import Safeguards, export_listings, import_waiting
from treeledger.operators import listings, moves, snapshots
from treeledger.plans.defaults import open_catalog_store, next_output_folder
from treeledger.sources.store import Replace, Version
from treeledger.sources.tables import read_table, read_tables, read_table_stream
from treeledger.sources.tsv import read_entries_tsv
from treeledger.streaming.importer import import_continuously


def _run_imports(
    spark: SparkSession, tables: str, out: str | None
) -> tuple[Version, Version]:
    """Apply all pending imports and return the catalog versions before and after."""
    catalog = open_catalog_store(spark, tables, out)
    return catalog.latest(), import_waiting(
        catalog, read_table(spark, tables, "listings")
    )


def _load_and_validate_imports(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the catalog entries, the listings and the validation results for pending imports."""
    imports, listing_rows, entries = read_tables(
        spark, tables, "imports", "listings", "catalog_entries"
    )
    return entries, listing_rows, listings.validate_imports(imports, listing_rows)


def _load_path_history(spark: SparkSession, tables: str) -> DataFrame:
    return snapshots.build_path_history(*_load_and_validate_imports(spark, tables))


def import_snapshots(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Apply all pending imports and return the resulting catalog entries."""
    _, after = _run_imports(spark, tables, out)
    return after.read("catalog_entries")


def import_ledger(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Apply all pending imports and return the outcome and counts of each."""
    before, after = _run_imports(spark, tables, out)
    return after.appended_since(before, "import_outcomes").drop("rejection")


def import_removal_log(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Apply all pending imports and return the newly appended tombstones."""
    before, after = _run_imports(spark, tables, out)
    return after.appended_since(before, "tombstones")


def import_events(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Apply all pending imports and return the outbox event for each import that made changes."""
    before, after = _run_imports(spark, tables, out)
    return after.appended_since(before, "outbox").drop("queued_at")


def guarded_import(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    max_change_share: float = 0.5,
) -> DataFrame:
    """Apply pending imports and return their outcomes. A tree's first mass change and its later imports stay pending."""
    catalog = open_catalog_store(spark, tables, out)
    safeguards = Safeguards(max_change_share=max_change_share)
    before = catalog.latest()
    after = import_waiting(catalog, read_table(spark, tables, "listings"), safeguards)
    held_imports = after.read("held_imports").selectExpr(
        "import_id", "tree_id", "'held' AS outcome"
    )
    outcomes = after.appended_since(before, "import_outcomes").unionByName(
        held_imports, allowMissingColumns=True
    )
    return outcomes.withColumn("held_back", outcomes.outcome == "held").drop(
        "rejection"
    )


def snapshot_import_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Import listings as their ledger rows arrive and return a summary of each tree with imports."""
    catalog = open_catalog_store(spark, tables, out)
    import_stream = read_table_stream(spark, tables, "imports")
    import_continuously(
        import_stream, lambda: read_table(spark, tables, "listings"), catalog
    ).awaitTermination()
    return snapshots.summarize_trees(
        *map(catalog.latest().read, ("import_outcomes", "catalog_entries"))
    )


def listing_tsv_load(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Export the listings to TSV files as catalog rows and read them back."""
    output_dir = next_output_folder(spark, out, "tsv")
    export_listings(read_table(spark, tables, "listings"), output_dir)
    return read_entries_tsv(spark, output_dir)


def listing_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Find listing rows that would fail an import because of nulls, unknown types or duplicate paths."""
    return listings.find_listing_violations(read_table(spark, tables, "listings"))


def scan_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report scan errors and how much of the catalog each would incorrectly delete."""
    return listings.compute_scan_error_impact(
        *read_tables(spark, tables, "listings", "catalog_entries")
    )


def unreachable_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Find listed paths that are unreachable by directory traversal from the scan root."""
    return listings.find_unreachable_entries(
        *read_tables(spark, tables, "imports", "listings")
    )


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Diff each tree's latest listing against the catalog by path, as a dry run."""
    return snapshots.diff_with_latest_listing(
        *_load_and_validate_imports(spark, tables)
    )


def entry_history(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Store and return every version of each path, with its validity range in import IDs."""
    replace_history = Replace(
        "entry_history",
        snapshots.build_entry_versions(*_load_and_validate_imports(spark, tables)),
    )
    return (
        open_catalog_store(spark, tables, out)
        .latest()
        .commit(replace_history)
        .read("entry_history")
    )


def silent_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find catalog rows that remain stale after import because their size or type changed but their mtime did not."""
    return snapshots.detect_silent_changes(_load_path_history(spark, tables))


def mass_change_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Find pending imports that would delete or modify most of a tree, e.g. after a mount failure or ransomware."""
    entries, listing_rows, validation_results = _load_and_validate_imports(
        spark, tables
    )
    return snapshots.detect_mass_changes(
        validation_results,
        snapshots.build_path_history(entries, listing_rows, validation_results),
    )


def move_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Detect moved or renamed files in the pending imports."""
    return moves.detect_file_moves(_load_path_history(spark, tables))


def directory_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Detect moves or renames of entire directories in the pending imports."""
    return moves.detect_directory_moves(
        move_detection(spark, tables), read_table(spark, tables, "listings")
    )


def file_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each moved file's lineage from its original path to its final path."""
    return moves.build_file_lineage(_load_path_history(spark, tables))
