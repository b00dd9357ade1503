"""Hash bucketing of stored tables into bounded-size folders, so that an update rewrites little of a large table.

The folder `bucket=3of8` holds rows whose key hashes to 3 modulo 8. When a write exceeds the bucket size limit, it
switches to a multiple of the modulus, which all later writes also use. Other buckets are split on their next write.
A skewed key gets a dedicated bucket, so that updates to other keys do not rewrite its rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from treeledger.session import scanned_bytes
from treeledger.sources import folders

BUCKET_ROWS_SETTING = "spark.treeledger.bucketRows"
DEFAULT_BUCKET_ROWS = 500_000

# Sort columns of each incrementally updated table. The first column is the bucketing key.
CLUSTERING = {
    "catalog_entries": ("tree_id", "path"),
    "tombstones": ("tree_id", "removed_at", "path"),
    "imports": ("tree_id", "import_id"),
    "held_imports": ("tree_id", "import_id"),
    "held_listings": ("tree_id", "import_id"),
    "images": ("tree_id", "path"),
    "galleries": ("gallery_id",),
    "gallery_access": ("gallery_id",),
    "gallery_items": ("gallery_id", "seq"),
    "skipped_files": ("tree_id", "path"),
    "files_to_delete": ("thumb_path",),
    "invalid_messages": ("message_id",),
    "unique_events": ("tree_id", "import_id"),
    "tree_status": ("tree_id",),
    "delivery_lags": ("import_id",),
}

_OWN_MODULUS = 2**62
# Approximate minimum size of a Parquet row. Only used to decide whether to count rows before a write.
_ROW_BYTES = 16


@dataclass(frozen=True)
class _Layout:
    """Bucket layout: the modulus of the shared buckets and the hashes of skewed keys with dedicated buckets."""

    modulus: int
    giants: frozenset[int]

    @classmethod
    def of(cls, parts: Sequence[str]) -> "_Layout":
        buckets = set(filter(None, map(_parse_bucket, parts)))
        modulus = max(
            (modulus for _, modulus in buckets if modulus < _OWN_MODULUS), default=1
        )
        return cls(
            modulus,
            frozenset(
                remainder for remainder, modulus in buckets if modulus == _OWN_MODULUS
            ),
        )

    def is_giant(self, table: str) -> Column:
        return expr(
            f"{_key_hash(table)} IN ({', '.join(map(str, [-1, *self.giants]))})"
        )


def prune_parts(table: str, parts: Sequence[str], rows: DataFrame) -> list[str]:
    """Return the table folders that may contain the keys in `rows`. Unbucketed folders are never pruned."""
    buckets = set(filter(None, map(_parse_bucket, parts))) - {(0, 1)}
    if not buckets or CLUSTERING[table][0] not in rows.columns:
        return list(parts)
    names = array(
        *(
            _bucket_name(table, modulus)
            for modulus in {modulus for _, modulus in buckets}
        )
    )
    is_stored = expr(
        f"name IN ({', '.join(repr(f'{remainder}of{modulus}') for remainder, modulus in buckets)})"
    )
    matched_names = (
        rows.select(explode(names).alias("name"))
        .filter(is_stored)
        .agg(collect_set("name"))
        .first()[0]
    )
    pruned_buckets = buckets - {
        _parse_bucket(f"bucket={name}") for name in matched_names
    }
    return [part for part in parts if _parse_bucket(part) not in pruned_buckets]


def write_parts(
    table: str, rows: DataFrame, existing_parts: Sequence[str], base_path: str
) -> tuple[str, list[str]]:
    """Write rows to a new folder and return its path and parts: bucket names, [''] if unbucketed, or [] if empty."""
    spark = rows.sparkSession
    folder = f"{base_path}/rows"
    observation = Observation()
    if table not in CLUSTERING:
        rows.hint("rebalance").observe(
            observation, count("*").alias("rows")
        ).write.parquet(folder)
        return folder, [""] if observation.get["rows"] else []
    layout = _Layout.of(existing_parts)
    row_limit = bucket_rows(spark)
    # Size the layout up front, to avoid sorting and writing a large unbucketed table only to split it afterwards.
    if layout.modulus == 1 and scanned_bytes(rows) > row_limit * _ROW_BYTES:
        layout = _resize_layout(table, rows, layout, 1)
    bucket_names, shared_row_count = _write_buckets(table, rows, layout, folder)
    shared_bucket_count = sum(
        _parse_bucket(name)[1] < _OWN_MODULUS for name in bucket_names
    )
    if shared_row_count <= row_limit * shared_bucket_count:
        return folder, bucket_names

    rows = spark.read.schema(rows.schema).parquet(folder).drop("bucket")
    resized_layout = _resize_layout(table, rows, layout, shared_bucket_count)
    return (
        f"{base_path}/split",
        _write_buckets(table, rows, resized_layout, f"{base_path}/split")[0],
    )


def bucket_rows(spark: SparkSession) -> int:
    """Return the average row count above which the shared buckets of a write are split."""
    return int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))


def _resize_layout(
    table: str, rows: DataFrame, layout: _Layout, shared_bucket_count: int
) -> _Layout:
    """Return the layout, with more buckets if `rows` overflow the shared buckets. Reads only the key column."""
    row_limit = bucket_rows(rows.sparkSession)
    counts = (
        rows.filter(~layout.is_giant(table))
        .groupBy(expr(_key_hash(table)).alias("key"))
        .count()
    )
    # Safe to collect: each skewed key becomes a folder, and the store already lists every folder.
    skewed = collect_list(when(col("count") > row_limit // 2, struct("key", "count")))
    row_count, skewed_counts = counts.agg(
        coalesce(F.sum("count"), lit(0)), map_from_entries(skewed)
    ).first()
    if row_count <= row_limit * shared_bucket_count:
        return layout
    factor = (
        1
        << (
            2
            * (row_count - sum(skewed_counts.values()))
            // (row_limit * shared_bucket_count)
        ).bit_length()
    )
    return _Layout(layout.modulus * factor, layout.giants.union(skewed_counts))


def _write_buckets(
    table: str, rows: DataFrame, layout: _Layout, folder: str
) -> tuple[list[str], int]:
    """Write rows partitioned by bucket, and return the folder names and the row count of the shared buckets.

    Rebalancing splits a large bucket across multiple tasks.
    """
    is_skewed = layout.is_giant(table)
    observation = Observation()
    bucket = when(is_skewed, _bucket_name(table, _OWN_MODULUS)).otherwise(
        _bucket_name(table, layout.modulus)
    )
    bucketed = rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
    bucketed = bucketed.observe(observation, count_if(~is_skewed).alias("rows"))
    bucketed.sortWithinPartitions("bucket", *CLUSTERING[table]).write.partitionBy(
        "bucket"
    ).parquet(folder)
    return (
        folders.children(rows.sparkSession, folder, "bucket=*"),
        observation.get["rows"],
    )


def _key_hash(table: str) -> str:
    return f"pmod(xxhash64(string({CLUSTERING[table][0]})), {_OWN_MODULUS})"


def _bucket_name(table: str, modulus: int) -> Column:
    return expr(f"concat(string({_key_hash(table)} % {modulus}), 'of{modulus}')")


def _parse_bucket(part: str) -> tuple[int, int] | None:
    """Parse a folder path into `(remainder, modulus)`, or return None if it is not a bucket."""
    name = part.rpartition("/")[2]
    return (
        tuple(map(int, name.removeprefix("bucket=").split("of")))
        if name.startswith("bucket=")
        else None
    )
