"""The stores that make up one installation."""

from pyspark.sql import DataFrame, SparkSession

from treeledger.sources.store import Store
from treeledger.sources.tables import get_table_path

CATALOG_TABLES = ("imports", "catalog_entries", "tombstones", "outbox")
EVENT_TABLES = ("stream_messages",)
GALLERY_TABLES = (
    "images",
    "galleries",
    "gallery_access",
    "gallery_items",
    "thumbnails",
)

# Report tables that the jobs write alongside the tables above.
CATALOG_REPORT_TABLES = (
    "import_outcomes",
    "scan_errors",
    "held_imports",
    "quarantined_entries",
)
GALLERY_REPORT_TABLES = ("skipped_files", "invalid_messages", "files_to_delete")

STORED_TABLES = (
    *CATALOG_TABLES,
    *CATALOG_REPORT_TABLES,
    *EVENT_TABLES,
    *GALLERY_TABLES,
    *GALLERY_REPORT_TABLES,
)


class Workspace:
    """A state folder with one store per writer: the importer, the relay and the gallery consumer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.catalog = Store(spark, f"{folder}/catalog")
        self.events = Store(spark, f"{folder}/events")
        self.gallery = Store(spark, f"{folder}/gallery")

    def adopt(self, tables_folder: str) -> "Workspace":
        """Bootstrap each uninitialized store from the Parquet tables in `tables_folder`."""
        self.catalog.adopt(tables_folder, *CATALOG_TABLES)
        self.events.adopt(tables_folder, *EVENT_TABLES)
        self.gallery.adopt(tables_folder, *GALLERY_TABLES)
        return self

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table in `STORED_TABLES`."""
        return self._store_of(table).read(table)

    def export(self, tables_folder: str) -> None:
        """Export the current tables to a new folder as `<name>.parquet`, the layout the predefined queries read."""
        # Pin downstream versions first, so that no stage is ahead of its upstream stage.
        versions = {
            store: store.latest() for store in (self.gallery, self.events, self.catalog)
        }
        for table in STORED_TABLES:
            versions[self._store_of(table)].read(table).write.parquet(
                get_table_path(tables_folder, table)
            )

    def _store_of(self, table: str) -> Store:
        if table in (*CATALOG_TABLES, *CATALOG_REPORT_TABLES):
            return self.catalog
        return self.events if table in EVENT_TABLES else self.gallery
