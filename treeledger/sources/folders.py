"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from itertools import chain, count
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def unused(spark: SparkSession, path: str) -> str:
    """Return the first of `<path>`, `<path>-2`, `<path>-3` and so on that does not exist."""
    candidates = chain([path], (f"{path}-{suffix}" for suffix in count(2)))
    return next(candidate for candidate in candidates if not exists(spark, candidate))


def children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the folder's entries that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [child.getPath().getName() for child in fs.globStatus(glob_path) or []]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was written by another job in the meantime")


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder, raising FileExistsError if a concurrent job creates the target first."""
    move(spark, source, target)
    # If the target was created between the existence check and the rename, Hadoop moves the source inside it.
    if exists(spark, f"{target}/{source.rpartition('/')[2]}"):
        raise FileExistsError(f"{target} was written by another job in the meantime")


class TemporaryFolder:
    """A new, uniquely named folder under `parent`, deleted when `remove` is called or the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/treeledger-{uuid4().hex}"
        self._system, self._located = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)
