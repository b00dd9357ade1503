"""Table schemas, and readers for folders that contain one `<name>.parquet` per table.

`first_discovery_at`, `last_change_at`, `removed_at` and `ver` hold import ids, which act as a logical clock.
"""

from pyspark.sql import DataFrame, SparkSession

from treeledger.session import configure_session

FILE_KEY = ["tree_id", "path"]
IMPORT_KEY = ["tree_id", "import_id"]
ROOT_KEY = ["tree_id", "root_path"]

_COUNT_COLUMNS_DDL = (
    "entry_count long, new_count long, changed_count long, deleted_count long"
)
_LISTING_SCHEMA = "tree_id long, import_id long, path string, type string, bytes long, mtime_ms long, error string"
_ENTRY_SCHEMA = (
    "tree_id long, path string, ext1 string, type string, bytes long, mtime timestamp, "
    "first_discovery_at long, last_change_at long"
)

SCHEMAS = {
    # Input tables.
    "listings": _LISTING_SCHEMA,
    "file_contents": "tree_id long, path string, content binary",
    "restored_entries": _ENTRY_SCHEMA,
    # Catalog tables.
    "imports": "import_id long, tree_id long, root_path string, waiting boolean, started_at timestamp, "
    f"finished_at timestamp, {_COUNT_COLUMNS_DDL}",
    "import_outcomes": f"import_id long, tree_id long, outcome string, {_COUNT_COLUMNS_DDL}, rejection string",
    "held_imports": "import_id long, tree_id long, root_path string, started_at timestamp",
    "held_listings": _LISTING_SCHEMA,
    "catalog_entries": _ENTRY_SCHEMA,
    "quarantined_entries": f"{_ENTRY_SCHEMA}, reason string",
    "tombstones": "tree_id long, path string, ext1 string, removed_at long",
    "outbox": "id string, name string, payload string, queued_at timestamp",
    "entry_history": "tree_id long, path string, version_no int, bytes long, mtime timestamp, valid_from long, "
    "valid_to long, ended_by string",
    "scan_errors": "tree_id long, import_id long, path string, error string, reports long",
    # Event stream.
    "stream_messages": "message_id long, payload string, sent_at timestamp",
    # Gallery tables. `config_ver` and `config_path` identify the config that defines a gallery, if known.
    "images": "image_id long, tree_id long, path string, ver long, sha256 binary, w int, h int, "
    "taken_at timestamp, exif string",
    "galleries": "gallery_id long, tree_id long, root_path string, name string, description string, "
    "created_at timestamp, config_ver long, config_path string",
    "gallery_access": "gallery_id long, account string",
    "gallery_items": "gallery_id long, seq int, image_id long",
    "thumbnails": "orig_sha256 binary, variant short, thumb_path string, thumb_w int, thumb_h int",
    "skipped_files": "kind string, tree_id long, path string, reason string",
    "files_to_delete": "thumb_path string",
    "invalid_messages": "message_id long, payload string, sent_at timestamp, status string",
    # Tables maintained by the other event stream consumers.
    "unique_events": f"tree_id long, import_id long, message_id long, sent_at timestamp, {_COUNT_COLUMNS_DDL}",
    "handled_messages": "message_id long, state string, tree_id long, import_id long",
    "file_changes": "tree_id long, import_id long, path string, change string, ext1 string, bytes long",
    "hourly_volume": "hour_start timestamp, message_count long, invalid_count long, event_count long, "
    "new_count long, changed_count long, deleted_count long",
    "tree_status": "tree_id long, latest_import_id long, entry_count long, event_count long, repeat_count long, "
    "late_count long",
    "deliveries": "tree_id long, import_id long, sent_at timestamp",
    "delivery_lags": "import_id long, tree_id long, finished_at timestamp, on_time boolean, lag_ms long",
}


def columns(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def read_parquet_paths(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Read Parquet files or folders with the table's schema. Returns an empty DataFrame if `paths` is empty."""
    if paths:
        return configure_session(spark).read.schema(SCHEMAS[table]).parquet(*paths)
    fields = (field.split() for field in SCHEMAS[table].split(","))
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in fields)
        )
        .limit(0)
    )


def get_table_path(folder: str, table: str) -> str:
    """Return a table's path within `folder`. It may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from a folder."""
    return read_parquet_paths(spark, table, [get_table_path(folder, table)])


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from a folder, in the given order."""
    return [read_table(spark, folder, table) for table in tables]


def read_parquet_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet path as a stream that picks up new files. Folder names in the path may be glob patterns."""
    reader = (
        configure_session(spark)
        .readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
    )
    # By default, Spark silently ignores files over a week older than the newest one seen, such as restored files.
    reader = reader.option("maxFileAge", "1000000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a folder. A glob can also match a single file, or nothing yet.
    folder, _, name = path.rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table from a folder as a stream."""
    return read_parquet_stream(
        spark, table, get_table_path(folder, table), files_per_batch
    )
