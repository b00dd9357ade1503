"""Default arguments and store initialization for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from treeledger.jobs.workspace import CATALOG_TABLES, GALLERY_TABLES
from treeledger.sources.contents import TableContentSource
from treeledger.sources.folders import qualify_path, unused
from treeledger.sources.scratch import new_output_path
from treeledger.sources.store import Store
from treeledger.sources.tables import read_table

# The as-of time for reports, and the start of the preceding one-month and one-year lookback windows.
REPORT_TIME = datetime(2024, 7, 1, tzinfo=UTC)
MONTH_BEFORE = datetime(2024, 6, 1, tzinfo=UTC)
YEAR_BEFORE = datetime(2023, 7, 1, tzinfo=UTC)

SEARCH_PATTERNS = (
    "**/*.tar.gz",
    "**/Pictures/**/IMG_????.jpg",
    "/home/*/src/**",
    "**/.*",
    "**/*%*",
    "**/*note.txt",
)
HIDDEN_NAMES = ("cover.jpg", ".*")


def get_run_folder(spark: SparkSession, out: str | None) -> str:
    """Return the query's output directory: the qualified `out` path if given, otherwise a new scratch path."""
    return qualify_path(spark, out) if out else new_output_path(spark, "treeledger-run")


def next_output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """Return the next unused directory path under `out`: `name`, then `name-2` and so on."""
    return unused(spark, f"{get_run_folder(spark, out)}/{name}")


def open_catalog_store(spark: SparkSession, tables: str, out: str | None) -> Store:
    """Open the catalog store under `out`, initialized from the input tables."""
    return Store(spark, f"{get_run_folder(spark, out)}/catalog").adopt(
        tables, *CATALOG_TABLES
    )


def open_gallery_store(spark: SparkSession, tables: str, out: str | None) -> Store:
    """Open the gallery store under `out`, initialized from the input tables."""
    return Store(spark, f"{get_run_folder(spark, out)}/gallery").adopt(
        tables, *GALLERY_TABLES
    )


def load_stored_contents(spark: SparkSession, tables: str) -> TableContentSource:
    """Return a content source backed by the `file_contents` table."""
    return TableContentSource(read_table(spark, tables, "file_contents"))
