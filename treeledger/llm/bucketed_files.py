"""Parquet folders that are bucketed and sorted by a key, so that Spark can sort-merge join them without a shuffle.

Spark tracks bucketing only in its catalog. A folder is registered as an external table only while it is being written
or opened, so nothing remains in the catalog and the folder can be renamed or opened by another application.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from treeledger.sources.folders import qualify_path, read_bytes, write_bytes

_BUCKET_COUNT_FILE = "_buckets"


def write_bucketed(df: DataFrame, folder: str, key: str) -> None:
    """Write a new folder with one bucket per shuffle partition. Input grouped by `key` yields one file per bucket."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _temporary_table_name(spark) as table:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table, "parquet", path=qualify_path(spark, folder)
        )
    write_bytes(spark, f"{folder}/{_BUCKET_COUNT_FILE}", str(num_buckets).encode())


def read_bucketed(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """Read a folder written by `write_bucketed`, with one partition per bucket."""
    num_buckets = int(read_bytes(spark, f"{folder}/{_BUCKET_COUNT_FILE}"))
    layout = f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) {layout} LOCATION :folder",
            {"folder": qualify_path(spark, folder)},
        )
        return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table = f"treeledger_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
