"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Value = TypeVar("Value")

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `slice_bytes` bytes, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` slice by slice, treating nulls as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[rows].fill_null("")) for rows in text_slices(texts, slice_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_to_slices, return_type)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, dict]],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Expand each `text` into zero or more rows, copying the other columns from the source row.

    `func` receives a slice of texts with nulls replaced by empty strings. It returns each output
    row's source index within the slice, and the columns declared in the DDL string `added_schema`.
    """
    base_schema = docs.drop("text").schema
    base_names = base_schema.names

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                source_indices, added_columns = func(batch["text"][rows].fill_null(""))
                base_columns = {
                    name: batch[name][rows].take(source_indices) for name in base_names
                }
                yield pa.record_batch(base_columns | added_columns)
        release_memory()

    return docs.mapInArrow(
        expand_batches,
        StructType(base_schema.fields + StructType.fromDDL(added_schema).fields),
    )


def release_memory() -> None:
    """Release unused memory to the OS so reused workers do not retain their peak working set.

    Arrow has its own allocator, while NumPy and the tokenizers use the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class WorkerLocal(Generic[Value]):
    """A value lazily initialised once per Python worker and reused across tasks.

    Useful for caches and objects that are slow to load. A replacement worker rebuilds the value.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]):
        self._build = factory
        self._shelf = spark.sparkContext.broadcast([])

    def get(self) -> Value:
        cache = self._shelf.value
        if not cache:
            cache.append(self._build())
        return cache[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive runs that make up `values`. Empty runs sum to 0."""
    dtype = np.result_type(values.dtype, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def runs_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of `values` as one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return runs_to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(rows: pa.Array, dtype: type = np.uint8) -> np.ndarray:
    """Decode the output of `matrix_to_binary` back into a matrix."""
    return to_flat_bytes(rows)[0].view(dtype).reshape(len(rows), -1)
