"""Utilities for embedding vectors in Spark columns and NumPy matrices."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, size

_COMPONENTS_PER_BATCH = 1 << 19


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN components."""
    doubles = vector.cast("array<double>")
    # NaN sorts above infinity. With null elements and no match, array_contains returns null.
    is_below_infinity = (size(doubles) == 0) | (array_max(doubles) < math.inf)
    return (is_below_infinity & ~array_contains(doubles, -math.inf)).eqNullSafe(True)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return components.reshape(len(vectors), len(components) // len(vectors))


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squares in range, preserving cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row of a matrix. All rows must be non-zero."""
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def group_indices_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def iter_matrix_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (other columns, ``vector`` matrix) chunks of a few megabytes, grouped by length."""
    for batch in batches:
        for indices in group_indices_by_length(batch["vector"]):
            chunk_size = 1 + _COMPONENTS_PER_BATCH // (
                1 + len(batch["vector"][indices[0]])
            )
            for start in range(0, len(indices), chunk_size):
                chunk = batch.take(indices[start : start + chunk_size])
                yield chunk.drop_columns("vector"), as_matrix(chunk["vector"])
