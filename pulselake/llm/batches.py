"""Apply vectorized functions to text columns in Arrow batches of a few megabytes."""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

SLICE_BYTES = 2 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def map_texts(
    make_processor: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text: Column | str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a column by applying an Arrow UDF to size-limited slices of whole texts.

    ``make_processor`` runs once per task and returns the function to apply. That function receives
    about ``slice_bytes`` of texts, or one longer text, and the matching rows of ``extra_columns``.
    The texts are never null and always valid UTF-8.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(buffers(columns[0])[1], slice_bytes):
                yield process(*(column[row_slice] for column in columns))

    @arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        # Spark reuses the worker, and Arrow's pool would otherwise retain this task's peak memory.
        gc.collect()
        pa.default_memory_pool().release_unused()

    inputs = [make_valid_utf8(text_or_empty(text)), *extra_columns]
    aliased_inputs = [
        column.alias(f"input_{index}") for index, column in enumerate(inputs)
    ]
    # The UDF is deterministic. Marking it nondeterministic stops Spark from evaluating it again
    # in a filter that references its result.
    return map_texts_udf.asNondeterministic()(struct(*aliased_inputs))


def iter_slices(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose offsets span at most ``max_size``. A larger row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes and zero-based offsets, including the end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    stop = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, stop)[
        values.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of ``buffers``."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, arrow_buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split flat values at the given offsets into one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
