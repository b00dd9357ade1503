"""Storage reports and searches over the catalog."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    row_number,
    struct,
    when,
)

from treeledger.functions.entries import is_file
from treeledger.functions.paths import (
    basename,
    normalize_nfc,
    folder_prefix,
    matches_wildcards,
    parent,
)
from treeledger.operators.hierarchy import explode_path_prefixes, with_topmost_ancestor
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import FILE_KEY

# Exclusive upper bound of each band, in days for age and bytes for size. Larger values are 'older' or 'huge'.
AGE_BANDS = {"future": 0, "month": 30, "year": 365, "five_years": 1825}
SIZE_BANDS = {"empty": 1, "tiny": 4096, "small": 1024**2, "large": 1024**3}


def _file_totals() -> list[Column]:
    return [count("*").alias("file_count"), F.sum("bytes").alias("total_bytes")]


def directory_usage(entries: DataFrame) -> DataFrame:
    """Return each directory's recursive entry count, file count, total file bytes and latest file mtime.

    Rows are pre-aggregated by parent, so directories rather than individual files are exploded for every level.
    """
    parent_row = struct(
        nullif(parent("path"), lit("")).alias("folder"), lit(1).alias("entries")
    )
    # Each directory also emits a zero-count row for itself so that empty directories appear in the result.
    self_row = struct(
        expr("if(type = 'directory', path, NULL) AS folder"), lit(0).alias("entries")
    )
    folder_totals = (
        entries.select("*", inline(array(parent_row, self_row)))
        .filter("folder IS NOT NULL")
        .groupBy("tree_id", "folder")
        .agg(
            expr("sum(entries) AS entry_count"),
            expr("count_if(type = 'file') AS file_count"),
            expr("sum(if(type = 'file', bytes, 0)) AS total_bytes"),
            expr("max(if(type = 'file', mtime, NULL)) AS newest_mtime"),
        )
    )
    sums = (
        F.sum(name).alias(name) for name in ("entry_count", "file_count", "total_bytes")
    )
    return (
        explode_path_prefixes(folder_totals, "folder", "directory")
        .filter("directory != '' OR folder = ''")
        .groupBy("tree_id", "directory")
        .agg(*sums, F.max("newest_mtime").alias("newest_mtime"))
    )


def find_cold_directories(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the topmost directories whose files were all last modified before `cutoff`."""
    usage = directory_usage(entries.filter(is_file())).drop("entry_count")
    cold_dirs = materialize(usage.filter(col("newest_mtime") < cutoff))
    # Any directory between two cold directories is also cold, so checking the direct parent is sufficient.
    parents = cold_dirs.selectExpr("tree_id", "directory AS parent")
    return (
        cold_dirs.withColumn("parent", parent("directory"))
        .join(parents, parents.columns, "left_anti")
        .drop("parent")
    )


def find_empty_directories(entries: DataFrame) -> DataFrame:
    """Return the topmost directories whose subtrees contain only directories, with each subtree's directory count."""
    content_parents = (
        entries.filter("type != 'directory'")
        .select("tree_id", parent("path").alias("path"))
        .distinct()
    )
    non_empty_dirs = explode_path_prefixes(content_parents, "path", "path").distinct()
    empty_dirs = (
        entries.filter("type = 'directory'")
        .select(FILE_KEY)
        .join(non_empty_dirs, FILE_KEY, "left_anti")
    )
    subtrees = with_topmost_ancestor(materialize(empty_dirs), ["tree_id"]).groupBy(
        "tree_id", col("top").alias("path")
    )
    return subtrees.agg(count("*").alias("directory_count"))


def find_largest_files(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest files of each tree, with their share of its total file bytes.

    Spark also applies the `row_number` limit before the shuffle, so each task emits only its own largest files.
    """
    files = entries.filter(is_file())
    rank = row_number().over(
        Window.partitionBy("tree_id").orderBy(desc("bytes"), "path")
    )
    largest_files = files.withColumn("position", rank).filter(col("position") <= top_n)
    totals = files.groupBy("tree_id").agg(F.sum("bytes").alias("total"))
    return largest_files.join(totals, "tree_id").selectExpr(
        "tree_id", "position", "path", "bytes", "try_divide(bytes, total) AS share"
    )


def summarize_extension_usage(entries: DataFrame) -> DataFrame:
    """Aggregate file counts and bytes by tree and extension, with subtotals and a grand total identified by `level`."""
    extension_label = "CASE WHEN ext1 IS NULL THEN '(unknown)' WHEN startswith(ext1, '.') THEN ext1 ELSE '(none)' END"
    # Pre-aggregate the files because the cube expands each input row into four.
    extension_totals = (
        entries.filter(is_file())
        .groupBy("tree_id", expr(extension_label).alias("extension"))
        .agg(*_file_totals(), F.max("bytes").alias("max_bytes"))
    )
    return (
        extension_totals.cube("tree_id", "extension")
        .agg(
            expr(
                "array('tree_extension', 'tree', 'extension', 'all')[grouping_id()] AS level"
            ),
            F.sum("file_count").alias("file_count"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("max_bytes").alias("max_bytes"),
        )
        .select("level", *extension_totals.columns)
    )


def build_age_size_profile(entries: DataFrame, now: datetime) -> DataFrame:
    """Aggregate file counts and bytes by tree, age band and size band, with each group's share of the tree's files."""
    age_cases = (
        when(col("mtime") > now - timedelta(days=days), band)
        for band, days in AGE_BANDS.items()
    )
    size_cases = (
        when(col("bytes") < upper_bound, band)
        for band, upper_bound in SIZE_BANDS.items()
    )
    bands = coalesce(*age_cases, lit("older")).alias("age_band"), coalesce(
        *size_cases, lit("huge")
    ).alias("size_band")
    band_totals = (
        entries.filter(is_file()).groupBy("tree_id", *bands).agg(*_file_totals())
    )
    # Window partitions stay small: each tree has one row per pair of bands, regardless of its size.
    return band_totals.selectExpr(
        "*", "file_count / sum(file_count) OVER (PARTITION BY tree_id) AS file_share"
    )


def search_paths(entries: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per wildcard pattern and matching entry, in a single pass over the catalog."""
    matches = (
        when(matches_wildcards(col("path"), pattern), pattern)
        for pattern in dict.fromkeys(patterns)
    )
    exploded = entries.select(
        explode(array(*matches).cast("array<string>")).alias("pattern"),
        *FILE_KEY,
        "type",
        "bytes"
    )
    return exploded.filter("pattern IS NOT NULL")


def find_name_collisions(entries: DataFrame) -> DataFrame:
    """Return entries in the same folder whose names are equal after Unicode normalization and lowercasing."""
    name = basename("path")
    keys = ["tree_id", "folder", "folded_name"]
    is_ascii = octet_length(name) == length(name)
    ascii_names = entries.filter(is_ascii).select(*FILE_KEY, name.alias("name"))
    non_ascii_names = materialize(
        entries.filter(~is_ascii).select(*FILE_KEY, normalize_nfc(name).alias("name"))
    )
    names = ascii_names.union(non_ascii_names).withColumns(
        {"folder": folder_prefix("path"), "folded_name": lower("name")}
    )
    collisions = materialize(
        names.groupBy(keys).agg(count("*").alias("group_size")).filter("group_size > 1")
    )
    return names.join(collisions, keys).select(*FILE_KEY, "folded_name", "group_size")
