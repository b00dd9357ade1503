"""Datasets for the gallery viewer, and gallery access reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from treeledger.operators import images, viewer
from treeledger.plans.defaults import next_output_folder
from treeledger.sources.tables import read_tables


def account_gallery_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each account's home page: its accessible galleries, newest first, with size, date range and cover."""
    table_names = (
        "gallery_access",
        "galleries",
        "gallery_items",
        "images",
        "thumbnails",
    )
    return viewer.build_account_index(*read_tables(spark, tables_dir, *table_names))


def gallery_manifest_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON record per gallery page, then read the records back and return one row per gallery item."""
    manifest_df = viewer.build_manifest_rows(
        *read_tables(
            spark, tables_dir, "galleries", "gallery_items", "images", "thumbnails"
        )
    )
    pages_df = viewer.build_manifest_pages(manifest_df)
    manifest_dir = next_output_folder(spark, output_dir, "manifests")
    pages_df.write.json(manifest_dir)
    return (
        spark.read.json(manifest_dir, pages_df.schema)
        .select("*", inline("pictures"))
        .select(manifest_df.columns)
    )


def account_photo_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct images each account can access across all its galleries, by month."""
    table_names = ("gallery_access", "galleries", "gallery_items", "images")
    return viewer.build_account_timeline(*read_tables(spark, tables_dir, *table_names))


def nested_gallery_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accounts that have no grant on a nested gallery but can see its images through an ancestor gallery."""
    return viewer.find_nested_exposure(
        *read_tables(spark, tables_dir, "galleries", "gallery_access", "images")
    )


def photo_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each tree's images by capture time, and count those in each session that are not yet in a gallery."""
    return images.photo_sessions(*read_tables(spark, tables_dir, "images", "galleries"))


def gallery_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster galleries that share images. They also share thumbnails, so they should be migrated together."""
    return viewer.cluster_galleries(
        *read_tables(spark, tables_dir, "galleries", "gallery_items", "images")
    )
