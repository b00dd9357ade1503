"""Data quality audits of the stored tables, and the related repair and cleanup jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from treeledger.functions.previews import hex_text
from treeledger.jobs import maintenance
from treeledger.jobs.workspace import CATALOG_TABLES, GALLERY_TABLES
from treeledger.operators import images, integrity, ledger
from treeledger.plans.defaults import (
    HIDDEN_NAMES,
    MONTH_BEFORE,
    open_catalog_store,
    open_gallery_store,
    get_run_folder,
    load_stored_contents,
)
from treeledger.sources.store import Store
from treeledger.sources.tables import FILE_KEY, read_table, read_tables


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find foreign key values with no matching row in the referenced table."""
    return integrity.find_dangling_keys(partial(read_table, spark, tables_dir))


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows that violate each unique, not-null and allowed-values constraint on the stored tables."""
    return integrity.audit_constraints(partial(read_table, spark, tables_dir))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ledger counts that are inconsistent with each other, the tombstones or the catalog."""
    return ledger.find_count_mismatches(
        *read_tables(spark, tables_dir, "imports", "catalog_entries", "tombstones")
    )


def image_index_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the image index with the catalog to find unindexed, outdated and orphaned images."""
    return images.index_drift(
        *read_tables(spark, tables_dir, "catalog_entries", "images")
    )


def image_fixity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find indexed images whose files were altered or lost with no change recorded in the catalog."""
    indexed_images, entries = read_tables(
        spark, tables_dir, "images", "catalog_entries"
    )
    return images.fixity_failures(
        indexed_images, entries, load_stored_contents(spark, tables_dir)
    )


def gallery_resequence(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resequence galleries whose image order is stale, and return their updated items."""
    return maintenance.resequence_galleries(
        open_gallery_store(spark, tables_dir, output_dir)
    )


def gallery_hide_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_names: Sequence[str] = HIDDEN_NAMES,
) -> DataFrame:
    """Hide images by file name, and return the updated items of the affected galleries."""
    return maintenance.hide_files(
        open_gallery_store(spark, tables_dir, output_dir), file_names
    )


def orphan_gallery_cleanup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return galleries whose config file no longer exists."""
    entries = read_table(spark, tables_dir, "catalog_entries")
    return maintenance.drop_orphaned_galleries(
        open_gallery_store(spark, tables_dir, output_dir), entries
    )


def orphan_thumbnail_cleanup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return thumbnails whose source image no longer exists in any tree."""
    entries = read_table(spark, tables_dir, "catalog_entries")
    deleted_df = maintenance.drop_orphaned_thumbnails(
        open_gallery_store(spark, tables_dir, output_dir), entries
    )
    return deleted_df.select(
        hex_text("orig_sha256").alias("sha256"), "variant", "thumb_path", "reason"
    )


def tombstone_retention(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = MONTH_BEFORE,
) -> DataFrame:
    """Delete and return superseded tombstones older than `cutoff`."""
    return maintenance.expire_tombstones(
        open_catalog_store(spark, tables_dir, output_dir), cutoff
    )


def lost_event_requeue(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild undelivered events from the ledger, requeue them in the outbox, and return them."""
    messages = read_table(spark, tables_dir, "stream_messages")
    return maintenance.requeue_lost_events(
        open_catalog_store(spark, tables_dir, output_dir), messages
    ).drop("queued_at")


def catalog_restore(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the catalog from damaged backups, and return it with the number of versions each row superseded."""
    catalog = open_catalog_store(spark, tables_dir, output_dir)
    restored_df = maintenance.restore_catalog(
        catalog, read_table(spark, tables_dir, "restored_entries")
    ).entries
    superseded_counts_df = restored_df.filter("superseded > 0").select(
        *FILE_KEY, "superseded"
    )
    return (
        catalog.read("catalog_entries")
        .join(superseded_counts_df, FILE_KEY, "left")
        .fillna({"superseded": 0})
    )


def retired_tree_purge(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = MONTH_BEFORE,
) -> DataFrame:
    """Purge trees that are no longer scanned from all tables at once, and return delete counts by tree and table."""
    store = Store(spark, f"{get_run_folder(spark, output_dir)}/purged").adopt(
        tables_dir, *CATALOG_TABLES, *GALLERY_TABLES
    )
    return maintenance.purge_retired_trees(store, store, cutoff)
