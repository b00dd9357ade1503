"""Gallery viewer datasets and access analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    max_by,
    sort_array,
    struct,
    trunc,
)

from treeledger.functions.paths import parent
from treeledger.functions.times import utc_date
from treeledger.operators.components import connected_components
from treeledger.operators.hierarchy import explode_path_prefixes
from treeledger.operators.items import gallery_members
from treeledger.operators.ordering import (
    lead_value,
    get_max_group_size,
    position,
    lag_value,
    with_window_columns,
)
from treeledger.operators.skew import (
    deduplicate_sets,
    join_aggregate,
    many_to_many_join,
)
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import ROOT_KEY

SMALL_VARIANT, LARGE_VARIANT = 0, 1


def _with_previews(images: DataFrame, thumbnails: DataFrame) -> DataFrame:
    thumbnail_paths = thumbnails.groupBy(col("orig_sha256").alias("sha256")).agg(
        expr(f"max(thumb_path) FILTER (WHERE variant = {SMALL_VARIANT}) AS small_path"),
        expr(f"max(thumb_path) FILTER (WHERE variant = {LARGE_VARIANT}) AS large_path"),
    )
    return join_aggregate(images, thumbnail_paths, "sha256", "left")


def _filter_to_existing_galleries(df: DataFrame, galleries: DataFrame) -> DataFrame:
    return df.join(galleries, "gallery_id", "left_semi")


def build_account_index(
    access: DataFrame,
    galleries: DataFrame,
    items: DataFrame,
    images: DataFrame,
    thumbnails: DataFrame,
) -> DataFrame:
    """List each account's galleries, newest first, with item count, date range and first available small thumbnail."""
    gallery_stats = (
        items.join(_with_previews(images, thumbnails), "image_id")
        .groupBy("gallery_id")
        .agg(
            count("*").alias("item_count"),
            F.min("taken_at").alias("first_taken_at"),
            F.max("taken_at").alias("last_taken_at"),
            expr(
                "min_by(small_path, seq) FILTER (WHERE small_path IS NOT NULL) AS cover_path"
            ),
        )
    )
    summaries = (
        galleries.select("gallery_id", "name")
        .join(gallery_stats, "gallery_id", "left")
        .fillna({"item_count": 0})
    )
    newest_first = [desc_nulls_last("last_taken_at"), "gallery_id"]
    max_group_size = get_max_group_size(access, "account")
    ranked = with_window_columns(
        join_aggregate(access, summaries, "gallery_id"),
        ["account"],
        newest_first,
        max_group_size,
        place=position(),
    )
    return ranked.selectExpr(
        "account",
        "gallery_id",
        "CAST(place AS int) AS position",
        *summaries.columns[1:],
    )


def build_manifest_rows(
    galleries: DataFrame,
    items: DataFrame,
    images: DataFrame,
    thumbnails: DataFrame,
    page_size: int = 50,
) -> DataFrame:
    """Return each gallery's images with consecutive positions, page numbers, previous/next IDs and thumbnail paths."""
    image_paths = _with_previews(images, thumbnails).select(
        "image_id", "path", "small_path", "large_path"
    )
    return with_window_columns(
        _filter_to_existing_galleries(items, galleries).join(image_paths, "image_id"),
        ["gallery_id"],
        ["seq"],
        get_max_group_size(items, "gallery_id"),
        place=position(),
        previous_image_id=lag_value("image_id"),
        next_image_id=lead_value("image_id"),
    ).selectExpr(
        "gallery_id",
        "CAST(place AS int) AS position",
        f"CAST((place - 1) DIV {page_size} + 1 AS int) AS page",
        *(
            "image_id",
            "path",
            "previous_image_id",
            "next_image_id",
            "small_path",
            "large_path",
        ),
    )


def build_manifest_pages(manifest_rows: DataFrame) -> DataFrame:
    """Collect manifest rows into a sorted array per gallery and page."""
    image_struct = struct(*manifest_rows.drop("gallery_id", "page").columns)
    return manifest_rows.groupBy("gallery_id", "page").agg(
        sort_array(collect_list(image_struct)).alias("pictures")
    )


def build_account_timeline(
    access: DataFrame, galleries: DataFrame, items: DataFrame, images: DataFrame
) -> DataFrame:
    """Count distinct accessible images and content hashes per account and capture month, with a running image total.

    Images from the same month and the same set of galleries are visible to the same accounts. Each such group is
    reduced to one weighted representative to avoid joining access grants to every image.
    """
    gallery_images = _filter_to_existing_galleries(items, galleries).join(
        images, "image_id"
    )
    image_and_content_keys = gallery_images.select(
        "gallery_id",
        trunc(utc_date("taken_at"), "month").alias("month_start"),
        expr(
            "stack(2, true, CAST(CAST(image_id AS string) AS binary), false, sha256) AS (is_image, thing)"
        ),
    ).distinct()
    representatives = deduplicate_sets(
        image_and_content_keys,
        "thing",
        "gallery_id",
        within=["month_start", "is_image"],
    )
    monthly_counts = (
        many_to_many_join(representatives, access, "gallery_id", spread_by="thing")
        .select("account", "month_start", "is_image", "thing", "weight")
        .distinct()
        .groupBy("account", "month_start")
        .agg(
            expr("sum(weight) FILTER (WHERE is_image) AS image_count"),
            expr("sum(weight) FILTER (WHERE NOT is_image) AS content_count"),
        )
    )
    # Window partitions stay small: each account has one row per month, regardless of its image count.
    return monthly_counts.selectExpr(
        "*",
        "sum(image_count) OVER (PARTITION BY account ORDER BY month_start) AS images_so_far",
    )


def find_nested_exposure(
    galleries: DataFrame, access: DataFrame, images: DataFrame
) -> DataFrame:
    """Find accounts with only indirect access to a nested gallery's images, and the nearest ancestor granting it."""
    members = gallery_members(galleries, images)
    image_counts = members.groupBy("gallery_id", *ROOT_KEY).agg(
        count("*").alias("exposed_images")
    )
    ancestors = galleries.selectExpr(
        *ROOT_KEY, "gallery_id AS via_gallery_id", "length(root_path) AS nearness"
    )
    nested_galleries = (
        explode_path_prefixes(image_counts, parent("root_path"), "root_path")
        .join(ancestors, ROOT_KEY)
        .drop(*ROOT_KEY)
    )
    ancestor_grants = access.withColumnRenamed("gallery_id", "via_gallery_id")
    return (
        many_to_many_join(
            nested_galleries, ancestor_grants, "via_gallery_id", spread_by="gallery_id"
        )
        .groupBy("gallery_id", "account")
        .agg(
            max_by("via_gallery_id", "nearness").alias("via_gallery_id"),
            F.max("exposed_images").alias("exposed_images"),
        )
        .join(access, ["gallery_id", "account"], "left_anti")
    )


def cluster_galleries(
    galleries: DataFrame, items: DataFrame, images: DataFrame
) -> DataFrame:
    """Cluster galleries that share content, directly or transitively, using connected components.

    Galleries that share a content hash are linked to the one with the lowest ID (the hub) rather than pairwise,
    so a widely shared image adds only one edge per gallery.
    """
    gallery_images = _filter_to_existing_galleries(items, galleries).join(
        images, "image_id"
    )
    gallery_hashes = materialize(
        gallery_images.select("gallery_id", "sha256").distinct()
    )
    hubs = gallery_hashes.groupBy("sha256").agg(F.min("gallery_id").alias("hub"))
    components = connected_components(
        join_aggregate(gallery_hashes, hubs, "sha256").selectExpr(
            "gallery_id AS a", "hub AS b"
        )
    )
    # Each content hash has exactly one hub and one cluster, so counting by hub avoids double counting.
    hub_content_counts = hubs.groupBy(col("hub").alias("gallery_id")).agg(
        count("*").alias("contents")
    )
    members = (
        galleries.join(components.toDF("gallery_id", "component"), "gallery_id", "left")
        .join(hub_content_counts, "gallery_id", "left")
        .selectExpr(
            "gallery_id",
            "coalesce(component, gallery_id) AS cluster_id",
            "coalesce(contents, 0) AS contents",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("contents").alias("content_count")
    )
    return join_aggregate(members, clusters, "cluster_id").select(
        "gallery_id", *clusters.columns
    )
