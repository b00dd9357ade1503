"""Queries that build and update the gallery tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr

from treeledger.functions.entries import is_config
from treeledger.functions.previews import hex_text
from treeledger.jobs import gallery
from treeledger.jobs.system import listings_to_galleries
from treeledger.jobs.workspace import Workspace
from treeledger.operators import galleries, images, items, thumbnails
from treeledger.operators.messages import get_announced_imports, decode_messages
from treeledger.plans.defaults import (
    open_catalog_store,
    open_gallery_store,
    get_run_folder,
    load_stored_contents,
)
from treeledger.sources.contents import ContentSource
from treeledger.sources.store import Version
from treeledger.sources.tables import read_table, read_tables
from treeledger.streaming.gallery import consume_gallery_events


def _read_announced_imports(spark: SparkSession, tables: str) -> DataFrame:
    return get_announced_imports(
        decode_messages(read_table(spark, tables, "stream_messages"))
    )


def _load_sync_inputs(
    spark: SparkSession, tables: str, out: str | None
) -> tuple[Version, DataFrame, ContentSource]:
    """Return the latest catalog version, the announced imports and the file content source."""
    return (
        open_catalog_store(spark, tables, out).latest(),
        _read_announced_imports(spark, tables),
        load_stored_contents(spark, tables),
    )


def _read_stored_items(version: Version) -> DataFrame:
    return items.described_items(
        *map(version.read, ("galleries", "gallery_items", "images"))
    )


def gallery_refresh(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Process the event backlog in one batch, including thumbnails, and return all gallery items with their positions."""
    out = get_run_folder(spark, out)
    version = gallery.refresh_galleries(
        open_gallery_store(spark, tables, out),
        open_catalog_store(spark, tables, out).latest(),
        read_table(spark, tables, "stream_messages"),
        load_stored_contents(spark, tables),
        f"{out}/thumbnails",
    )
    return _read_stored_items(version).select(
        "root_path", "seq", "tree_id", "path", "taken_at"
    )


def gallery_consumer_stream(
    spark: SparkSession, tables: str, out: str | None = None, name: str = "gallery"
) -> DataFrame:
    """Process the event backlog with a named, restartable consumer and return a summary of each gallery."""
    out = get_run_folder(spark, out)
    workspace = Workspace(spark, out).adopt(tables)
    consume_gallery_events(
        workspace, load_stored_contents(spark, tables), f"{out}/thumbnails", name
    ).awaitTermination()
    version = workspace.gallery.latest()
    return items.gallery_summaries(
        *map(version.read, ("galleries", "gallery_access", "gallery_items", "images"))
    )


def import_to_gallery(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Run the import, outbox relay and gallery update, and return all gallery items with their positions."""
    out = get_run_folder(spark, out)
    workspace = Workspace(spark, out).adopt(tables)
    listings = read_table(spark, tables, "listings")
    version = listings_to_galleries(
        listings, load_stored_contents(spark, tables), workspace, f"{out}/thumbnails"
    )
    return _read_stored_items(version).select(
        "root_path", "seq", "tree_id", "path", "ver", hex_text("sha256").alias("sha256")
    )


def gallery_full_rebuild(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Rebuild the gallery tables from only the catalog and file contents, and return all items with their positions."""
    store = Workspace(spark, get_run_folder(spark, out)).gallery
    entries = read_table(spark, tables, "catalog_entries")
    version = gallery.rebuild_galleries(
        store, entries, load_stored_contents(spark, tables)
    )
    return _read_stored_items(version).select(
        "root_path", "seq", "name", "tree_id", "path", "taken_at"
    )


def image_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the hash, dimensions and capture time of each image not yet indexed at its current version."""
    unindexed_images = images.unindexed_pictures(
        *read_tables(spark, tables, "catalog_entries", "images")
    )
    metadata = images.inspect_pictures(
        unindexed_images.select("tree_id", "path", "mtime"),
        load_stored_contents(spark, tables),
    )
    return metadata.drop("mtime").withColumn("sha256", hex_text("sha256"))


def image_sync(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Sync the image index with the announced imports and return it with the action applied to each row."""
    store = open_gallery_store(spark, tables, out)
    upserted = gallery.sync_images(store, *_load_sync_inputs(spark, tables, out))
    return gallery.with_action(store.read("images"), upserted, "image_id").select(
        "tree_id",
        "path",
        "ver",
        hex_text("sha256").alias("sha256"),
        "w",
        "h",
        "taken_at",
        "action",
    )


def gallery_config_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status and settings of every gallery config in the catalog."""
    config_entries = read_table(spark, tables, "catalog_entries").filter(is_config())
    configs = galleries.read_configs(
        config_entries, load_stored_contents(spark, tables)
    )
    account_count = array_size("accounts").cast("long").alias("account_count")
    return configs.select(
        "tree_id", "path", "root_path", "status", "name", "description", account_count
    )


def gallery_config_sync(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Apply configs from the announced imports and return all galleries with the action applied to each."""
    store = open_gallery_store(spark, tables, out)
    upserted = gallery.sync_configs(store, *_load_sync_inputs(spark, tables, out))
    return gallery.with_action(store.read("galleries"), upserted, "gallery_id").select(
        "root_path", "tree_id", "name", "description", "action", "created_at"
    )


def gallery_access_sync(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Apply configs from the announced imports and return the added, revoked and unchanged access grants."""
    store = open_gallery_store(spark, tables, out)
    previous_access = store.read("gallery_access")
    gallery.sync_configs(store, *_load_sync_inputs(spark, tables, out))
    version = store.latest()
    return galleries.grant_changes(
        version.read("galleries"), previous_access, version.read("gallery_access")
    )


def dirty_galleries(spark: SparkSession, tables: str) -> DataFrame:
    """Report which galleries the event backlog affects and why, without reading file contents."""
    input_dfs = read_tables(spark, tables, "galleries", "catalog_entries", "tombstones")
    return galleries.backlog_by_gallery(
        *input_dfs, _read_announced_imports(spark, tables)
    )


def missing_thumbnails(spark: SparkSession, tables: str) -> DataFrame:
    """Return the missing thumbnails for gallery images, each with a source file and expected dimensions."""
    return thumbnails.missing_thumbnails(
        *read_tables(spark, tables, "gallery_items", "images", "thumbnails")
    )


def thumbnail_generation(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Render and record the missing thumbnails, and return the status of each."""
    out = get_run_folder(spark, out)
    store = open_gallery_store(spark, tables, out)
    return gallery.generate_thumbnails(
        store, load_stored_contents(spark, tables), f"{out}/thumbnails"
    ).thumbnails.select(
        hex_text("orig_sha256").alias("sha256"),
        "variant",
        expr("if(file_name IS NULL, 'failed', 'rendered') AS status"),
        "file_name",
        "thumb_w",
        "thumb_h",
    )


def exif_backfill(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Backfill the image table's Exif column from the source files and return each image's camera metadata."""
    exif_results = gallery.backfill_exif(
        open_gallery_store(spark, tables, out), load_stored_contents(spark, tables)
    )
    return exif_results.select("image_id", "status", "camera.*")
