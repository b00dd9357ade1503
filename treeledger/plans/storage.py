"""Reports on storage usage, duplicates and cleanup candidates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from treeledger.operators import duplicates, fingerprints, similarity, sketches, usage
from treeledger.plans.defaults import REPORT_TIME, SEARCH_PATTERNS, YEAR_BEFORE
from treeledger.sources.tables import read_table, read_tables


def _read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_entries")


def directory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk usage of every directory, counting everything below it."""
    return usage.directory_usage(_read_catalog(spark, tables_dir))


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten largest files in each tree, with their share of its total size."""
    return usage.find_largest_files(_read_catalog(spark, tables_dir))


def extension_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate file counts and sizes by tree and extension, with subtotals and a grand total."""
    return usage.summarize_extension_usage(_read_catalog(spark, tables_dir))


def file_age_size_profile(
    spark: SparkSession, tables_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Bucket each tree's files by age and size, to plan storage tiers and detect small-file problems."""
    return usage.build_age_size_profile(_read_catalog(spark, tables_dir), now)


def cold_directories(
    spark: SparkSession, tables_dir: str, cutoff: datetime = YEAR_BEFORE
) -> DataFrame:
    """Find the topmost directories with no file modified since `cutoff`, as candidates for archiving."""
    return usage.find_cold_directories(_read_catalog(spark, tables_dir), cutoff)


def empty_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find directories that are empty or contain only empty directories, as candidates for pruning."""
    return usage.find_empty_directories(_read_catalog(spark, tables_dir))


def path_search(
    spark: SparkSession, tables_dir: str, patterns: Sequence[str] = SEARCH_PATTERNS
) -> DataFrame:
    """Return the catalog entries that match each glob pattern."""
    return usage.search_paths(_read_catalog(spark, tables_dir), patterns)


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find names in the same directory that would collide on a file system that ignores case and Unicode form."""
    return usage.find_name_collisions(_read_catalog(spark, tables_dir))


def duplicate_file_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find likely duplicate files across all trees using only catalog metadata, and report the wasted space."""
    return duplicates.find_duplicate_candidates(_read_catalog(spark, tables_dir))


def duplicate_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find byte-identical files and flag which copy to keep."""
    return duplicates.find_duplicate_contents(
        read_table(spark, tables_dir, "file_contents")
    )


def duplicate_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate directories within and across trees."""
    return duplicates.find_duplicate_directories(_read_catalog(spark, tables_dir))


def similar_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of near-duplicate directories, such as partial copies and diverged backups."""
    return similarity.find_similar_directories(_read_catalog(spark, tables_dir))


def overlapping_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find trees that share paths, and therefore conflict over the same galleries, and count their differences."""
    return duplicates.find_overlapping_trees(_read_catalog(spark, tables_dir))


def directory_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a digest of each directory's subtree, so that replicas can be compared top-down."""
    return fingerprints.compute_directory_fingerprints(_read_catalog(spark, tables_dir))


def file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of file size, per tree and overall."""
    return sketches.estimate_size_quantiles(_read_catalog(spark, tables_dir))


def distinct_path_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct paths ever seen, per tree and overall."""
    return sketches.distinct_paths(
        *read_tables(spark, tables_dir, "catalog_entries", "tombstones", "listings")
    )


def frequent_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent file names across all trees, as candidates for ignore rules."""
    return sketches.find_frequent_names(_read_catalog(spark, tables_dir))
