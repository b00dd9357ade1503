"""Read and write the contents of selected files on the executors."""

import hashlib
import os
import stat
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, endswith, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treeledger.frames import prefilter_by_keys
from treeledger.functions.jpeg_header import END_OF_IMAGE, HeaderReader, jpeg_headers
from treeledger.functions.previews import content_hash
from treeledger.session import choose_task_count
from treeledger.sources.folders import TemporaryFolder, qualify_path
from treeledger.sources.scratch import materialize
from treeledger.sources.tables import FILE_KEY
from treeledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_FILES_PER_TASK = 500
_BATCH_BYTES = 16 * 2**20
_LARGEST_SPARK_VALUE = 2**31 - 2**25


class ContentSource(ABC):
    """A source of file contents. `files` must be unique on `(tree_id, path)` and may have additional columns."""

    def inspect(
        self, files: DataFrame, summarize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `summarize` to `(tree_id, path, content)` and join the result to `files`. Unreadable files get nulls.

        Intended for small files, such as configs. Each is summarized where it is read, so no content is shuffled.
        """
        files = materialize(files)
        return files.join(
            summarize(self.fetch(files.select(FILE_KEY))), FILE_KEY, "left"
        )

    @abstractmethod
    def fetch(self, files: DataFrame) -> DataFrame:
        """Return at least the readable `files` with their full `content`, in whichever partitioning is cheapest."""

    @abstractmethod
    def describe(
        self, files: DataFrame, header: HeaderReader | None = None
    ) -> DataFrame:
        """Add the `actual` hash and the `header` columns to `files` of any size. Unreadable files get nulls."""

    @abstractmethod
    def intact_pictures(self, files: DataFrame) -> DataFrame:
        """Return the `files` that still match their `sha256` and end with the JPEG end-of-image marker.

        Rows are evenly partitioned for expensive per-file processing. Each has either its `content` or, if that is
        too large to inline, the `uri` to read it from.
        """


@dataclass(frozen=True)
class TableContentSource(ContentSource):
    """A content source backed by a table of `(tree_id, path, content)`."""

    table: DataFrame

    def fetch(self, files: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            self.table.where("content IS NOT NULL"), files, FILE_KEY
        )

    def describe(
        self, files: DataFrame, header: HeaderReader | None = None
    ) -> DataFrame:
        def summarize(contents: DataFrame) -> DataFrame:
            hashed = contents.withColumn("actual", content_hash("content"))
            return jpeg_headers(hashed, header) if header else hashed.drop("content")

        return self.inspect(files, summarize)

    def intact_pictures(self, files: DataFrame) -> DataFrame:
        """Return the intact JPEGs. Contents are shuffled only once, because the join reuses their partitioning."""
        joined = (
            self.fetch(files)
            .repartition(choose_task_count(files, _FILES_PER_TASK), *FILE_KEY)
            .join(files, FILE_KEY)
        )
        is_intact = (content_hash("content") == col("sha256")) & endswith(
            "content", lit(END_OF_IMAGE)
        )
        return joined.where(coalesce(is_intact, lit(False))).withColumn(
            "uri", lit(None).cast("string")
        )


@dataclass(frozen=True)
class DiskContentSource(ContentSource):
    """A content source that reads each file from its path, which must be mounted on every executor.

    Each file is opened in a single step and hashed in chunks. An image larger than `largest_carried` bytes is never
    fully loaded into memory.
    """

    largest_carried: int = 128 * 2**20

    def fetch(self, files: DataFrame) -> DataFrame:
        """Read the files from disk. `content` is null for files near or above Spark's 2 GiB value size limit."""
        return _map_files(files, _read_content, "content binary", keep_unread=False)

    def describe(
        self, files: DataFrame, header: HeaderReader | None = None
    ) -> DataFrame:
        added = f"actual binary, {header.columns}" if header else "actual binary"
        return _map_files(
            materialize(files),
            partial(_read_metadata, header=header),
            added,
            keep_unread=True,
        )

    def intact_pictures(self, files: DataFrame) -> DataFrame:
        read_fn = partial(_read_picture, largest_carried=self.largest_carried)
        images = _map_files(
            files,
            read_fn,
            "actual binary, content binary, uri string",
            keep_unread=False,
        )
        return images.where("actual = sha256").drop("actual")


def _read_content(file: BinaryIO, size: int) -> tuple:
    return (file.read() if size <= _LARGEST_SPARK_VALUE else None,)


def _read_metadata(file: BinaryIO, size: int, header: HeaderReader | None) -> tuple:
    header_values = header.read(file) if header else ()
    file.seek(0)
    return hashlib.file_digest(file, "sha256").digest(), *header_values


def _read_picture(file: BinaryIO, size: int, largest_carried: int) -> tuple:
    """Return the file's hash and either its content or its URI. All are None if the JPEG end marker is missing."""
    content = file.read() if size <= largest_carried else None
    source = file if content is None else BytesIO(content)
    digest = hashlib.file_digest(source, "sha256").digest()
    source.seek(max(size - len(END_OF_IMAGE), 0))
    uri = f"file://{quote(os.path.abspath(file.name))}" if content is None else None
    return (
        (digest, content, uri) if source.read() == END_OF_IMAGE else (None, None, None)
    )


def _map_files(
    files: DataFrame,
    read_fn: Callable[[BinaryIO, int], tuple],
    added: str,
    keep_unread: bool,
) -> DataFrame:
    """Repartition the paths across tasks, and append the columns returned by `read_fn(file, size)` for each file."""
    added_schema = StructType.fromDDL(added)
    arrow_type = pa.struct(to_arrow_schema(added_schema))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = {}, 0
            for index, path in enumerate(batch["path"].to_pylist()):
                if (values := _read_file(path, read_fn)) or keep_unread:
                    buffer[index] = values
                    buffered_bytes += sum(
                        len(value) for value in values or () if isinstance(value, bytes)
                    )
                if buffer and (
                    buffered_bytes >= _BATCH_BYTES or index == len(batch) - 1
                ):
                    columns = [
                        *batch.take(list(buffer)).columns,
                        *pa.array(buffer.values(), arrow_type).flatten(),
                    ]
                    yield pa.record_batch(
                        columns, [*batch.schema.names, *added_schema.names]
                    )
                    buffer, buffered_bytes = {}, 0

    repartitioned = files.repartition(
        choose_task_count(files, _FILES_PER_TASK), *FILE_KEY
    )
    return repartitioned.mapInArrow(
        read_partition, StructType([*files.schema, *added_schema])
    )


def _read_file(path: str, read_fn: Callable[[BinaryIO, int], tuple]) -> tuple | None:
    """Apply `read_fn` to a file, or return None if it is unreadable.

    Symlinks are followed, but only regular files are opened, because reading a pipe would block indefinitely.
    """
    try:
        file_stat = os.stat(path.encode())
        if not stat.S_ISREG(file_stat.st_mode):
            return None
        with open(path.encode(), "rb") as file:
            return read_fn(file, file_stat.st_size)
    except (OSError, ValueError):
        return None


def resolve_mounted_path(folder: str) -> str | None:
    """Return the absolute path of a folder on a mounted file system, or None for a remote URI."""
    if folder.startswith("file:"):
        return "/" + folder.removeprefix("file:").lstrip("/")
    return None if "://" in folder else os.path.abspath(folder)


def resolved_folder(spark: SparkSession, folder: str) -> str:
    """Return the path or URI that executors use to open a folder.

    As with state folders, a path without a scheme is resolved against Spark's default file system.
    """
    folder = qualify_path(spark, folder)
    return resolve_mounted_path(folder) or folder


def write_files(df: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each non-null `content` to `<folder>/<file_name>`, and return all rows without that column.

    The folder must be a shared mount or a URI that Arrow can open. Tasks fail unless they can see a marker created by
    the driver, which prevents writes to executor-local disks. Each file is renamed into place only once complete, so
    failed or duplicate task attempts are safe.
    """
    spark = df.sparkSession
    marker = TemporaryFolder(spark, folder)
    try:
        write_fn = partial(
            _write_files,
            folder=resolved_folder(spark, folder),
            marker=os.path.basename(marker.path),
        )
        return materialize(df.mapInArrow(write_fn, df.drop("content").schema))
    finally:
        marker.remove()


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, marker: str
) -> Iterator[pa.RecordBatch]:
    if "://" in folder:
        fs, folder = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    else:
        fs = LocalFileSystem()
    if fs.get_file_info(f"{folder}/{marker}").type == FileType.NotFound:
        raise RuntimeError(f"{folder} is not shared with this executor")
    temp_path = f"{folder}/.{uuid4().hex}.part"
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            if content.is_valid:
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{folder}/{name.as_py()}")
        yield batch.drop_columns("content")
