"""Find trees that are no longer scanned and the related rows to purge."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, explode, lit, when

from treeledger.operators.skew import join_aggregate
from treeledger.sources.scratch import materialize

_TREE_SCOPED_TABLES = ("imports", "catalog_entries", "tombstones", "images")


def find_retired_trees(imports: DataFrame, since: datetime) -> DataFrame:
    """Return the trees that have imports, but none that is pending or started at or after `since`."""
    is_active = bool_or(col("waiting") | (col("started_at") >= since)).alias("active")
    return (
        imports.groupBy("tree_id").agg(is_active).filter("NOT active").select("tree_id")
    )


def build_purge_scopes(
    trees: DataFrame, read_table: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Map each table name to the distinct keys to purge for the given trees, with the owning tree as `owner`.

    A gallery item is attributed to the owner of its purged gallery, falling back to the owner of its purged image.
    A thumbnail is purged only if no remaining image references it.
    """
    trees = trees.selectExpr("tree_id", "tree_id AS owner")
    galleries = materialize(
        join_aggregate(read_table("galleries"), trees, "tree_id")
        .select("gallery_id", "owner")
        .distinct()
    )
    images = join_aggregate(read_table("images"), trees, "tree_id", "left")
    purged_images = (
        images.filter("owner IS NOT NULL")
        .groupBy("image_id")
        .agg(F.min("owner").alias("image_owner"))
    )
    items = join_aggregate(
        read_table("gallery_items"), galleries, "gallery_id", "left"
    ).join(purged_images, "image_id", "left")
    items = items.select(
        "gallery_id", "image_id", coalesce("owner", "image_owner").alias("owner")
    )
    thumbnail_owners = images.groupBy(col("sha256").alias("orig_sha256")).agg(
        when(count("owner") == count("*"), F.min("owner")).alias("owner")
    )
    return {
        **dict.fromkeys(_TREE_SCOPED_TABLES, trees),
        **dict.fromkeys(("galleries", "gallery_access"), galleries),
        "gallery_items": materialize(items.filter("owner IS NOT NULL").distinct()),
        "thumbnails": materialize(thumbnail_owners.filter("owner IS NOT NULL")),
    }


def filter_to_scope(table: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows of a table that match a scope from `build_purge_scopes`, each with its `owner`."""
    return join_aggregate(table, scope, scope.drop("owner").columns)


def count_purged_rows(
    trees: DataFrame,
    scopes: Mapping[str, DataFrame],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Return `(tree_id, table_name, rows_deleted)` for every tree and table, including zero counts."""
    zero_counts = trees.select(
        "tree_id", explode(lit(list(scopes))).alias("table_name"), lit(0).alias("row")
    )
    purged_rows = (
        filter_to_scope(read_table(name), scope).select("owner", lit(name), lit(1))
        for name, scope in scopes.items()
    )
    return (
        reduce(DataFrame.union, purged_rows, zero_counts)
        .groupBy("tree_id", "table_name")
        .agg(F.sum("row").alias("rows_deleted"))
    )
