"""Helpers for running vectorized kernels over text columns in size-bounded slices of Arrow batches.

Texts are stored as one flat array plus ``offsets``: text ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Kernel = Callable[[pa.Array], pa.Array]

# Intermediate arrays use tens of bytes per input byte, so this keeps a task's working set small and in cache.
_SLICE_SIZE = 256 << 10


def make_batch_udf(
    return_type: str, make_kernel: Callable[[], Kernel], slice_size: int = _SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``make_kernel`` once per task and applies the kernel to each slice."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield from map(kernel, iter_slices(batch, slice_size))

    return apply_kernel


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily calls ``factory(*args)`` once per worker.

    The arguments must be bounded in size. The instance and its caches are reused across tasks until
    Spark releases the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def iter_slices(values: pa.Array, slice_size: int = _SLICE_SIZE) -> Iterator[pa.Array]:
    """Chunk non-null strings or lists into slices of about ``slice_size`` bytes or elements, keeping values intact."""
    sizes = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values).to_numpy()
    slice_ids = sizes_to_bounds(sizes)[:-1] // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, along with its offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with its offsets."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_bounds(pc.utf8_length(texts).to_numpy())


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix_scalar, texts, suffix_scalar, separator)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of a flat array. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums
