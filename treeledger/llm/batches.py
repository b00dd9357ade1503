"""Utilities for processing Arrow batches inside tasks with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 4_000_000


class WorkerCachedCallable:
    """A callable that is built once per Python worker from broadcast arguments of bounded size, then cached."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Callable], *arguments
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def __call__(self, values: pa.Array):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"](values)


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about `SLICE_SIZE` bytes or elements, never splitting a value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_slices(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply an array-to-array function slice by slice to bound its working memory, which scales with its input."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch):
                yield func(batch[row_slice])

    return apply_to_slices(column)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values are the bytes of `data` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
