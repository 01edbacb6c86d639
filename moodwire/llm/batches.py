"""Utilities for processing Arrow batches in size-bounded chunks within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Vectorized operations on a chunk of this size stay in the CPU cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

# A batch sent to Python is copied several times into off-heap buffers that stay allocated.
# Spark's default limit suits narrow rows; this one applies unless the session sets its own.
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def sanitize_text(text: Column | str) -> Column:
    """Replace NULL with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_values(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an array-to-array function to a column. Only that column is sent to Python."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk_slice in pieces(array, chunk_bytes):
                yield func(array[chunk_slice])
        release_memory()

    _set_default_batch_limit(SparkSession.active())
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to each partition, in Arrow batches of a few megabytes."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(apply, schema)


def release_memory() -> None:
    """Return unused memory to the OS so a reused worker does not stay at its peak footprint."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for chunk_slice in pieces(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def pieces(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `chunk_bytes`. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(_byte_sizes(values))
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of consecutive rows with the same integer key, even across batches."""
    parts, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = run_starts(keys)
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if parts and keys[start] != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
            current_key = keys[start]
    if parts:
        yield pa.concat_batches(parts)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. NULL is treated as empty."""
    _, offsets, data = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: zero followed by the cumulative sum."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(_byte_sizes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        return lengths * values.type.value_type.byte_width
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.byte_width)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
