"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from treeledger.sources.folders import TemporaryFolder, qualify_path

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_session_folders: dict[tuple[str, str | None], str] = {}
_session_folder_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_session_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder under the checkpoint directory. The folder is deleted on exit.

    The checkpoint directory is optional only in local mode, which falls back to the system temp directory.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _session_folder_lock:
        if key not in _session_folders:
            _session_folders[key] = TemporaryFolder(
                spark, checkpoint_dir or f"file:{tempfile.gettempdir()}"
            ).path
        return _session_folders[key]


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path, for jobs whose caller does not specify one."""
    return qualify_path(
        spark,
        f"{_get_checkpoint_dir(spark) or get_session_folder(spark)}/{prefix}-{uuid4().hex}",
    )


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `df` once by writing it to Parquet, and read it back with `spark` or the DataFrame's own session.

    The copy truncates the lineage and survives executor loss. It also has a known size, so Spark broadcasts it in a
    join exactly when it is below `spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
    Filters on the `partition_by` columns benefit from partition pruning.
    """
    spark = spark or df.sparkSession
    path = f"{_scope.get() or get_session_folder(spark)}/{uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and observe aggregate metrics during the write, which avoids an extra job."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    materialized, metrics = materialize_with_metrics(df, count=count("*"))
    return materialized, metrics["count"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that a long-running job does not fill the disk."""
    folder = TemporaryFolder(spark, get_session_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
