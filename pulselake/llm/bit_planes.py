"""Compute exact integer inner products with lookup tables (the Method of Four Russians).

A vector is stored as its two's-complement bit planes, eight dimensions per byte. For each group
of eight dimensions, an anchor has a lookup table of all 256 subset sums of those components. Each
byte of a plane indexes into that table, and a score is the sum of each plane's lookups, shifted by
the plane's bit position. No components are multiplied.
"""

import numpy as np
import pyarrow as pa

from pulselake.llm.batches import buffers, from_buffers, lengths_to_offsets

# Small enough for the accumulators to fit in the CPU cache.
_CANDIDATE_BATCH_SIZE = 1024


def pack(vectors: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each integer vector's minimum bit width and packed planes, least significant first."""
    bit_widths = np.frexp(np.maximum(vectors, ~vectors).max(axis=1, initial=0))[1] + 1
    bit_positions = np.arange(bit_widths.max())
    planes = [
        np.packbits(vectors >> bit & 1, axis=1, bitorder="little")
        for bit in bit_positions
    ]
    used_planes = np.stack(planes, axis=1)[bit_positions < bit_widths[:, None]]
    return bit_widths, from_buffers(
        used_planes.ravel(),
        lengths_to_offsets(bit_widths * used_planes.shape[1]),
        pa.binary(),
    )


class PackedVectors:
    """Vectors encoded by ``pack``. Lengths may differ; missing components are treated as zero."""

    def __init__(self, bit_widths: np.ndarray, planes: pa.Array):
        self._size = len(bit_widths)
        group_counts = np.diff(buffers(planes)[1]) // bit_widths
        self._groups = group_counts.max(initial=0)
        self._by_shape = []
        for group_count, bit_width in zip(
            *np.divmod(np.unique(group_counts << 8 | bit_widths), 1 << 8)
        ):
            rows = np.flatnonzero(
                (bit_widths == bit_width) & (group_counts == group_count)
            )
            data = buffers(planes.take(rows))[0]
            self._by_shape.append(
                (rows, data.reshape(len(rows), bit_width, group_count))
            )

    def unpack(self) -> np.ndarray:
        """Decode the vectors into matrix rows, zero-padded to a multiple of eight dimensions."""
        vectors = np.zeros((self._size, 8 * self._groups), np.int64)
        for rows, planes in self._by_shape:
            bits = np.unpackbits(planes, axis=2, bitorder="little")
            bit_weights = 1 << np.arange(planes.shape[1])
            bit_weights[-1] *= -1
            vectors[rows, : bits.shape[2]] = bit_weights @ bits
        return vectors

    def scores(self, tables: np.ndarray) -> np.ndarray:
        """Return the anchor-by-vector inner product matrix, given tables from ``subset_sums``."""
        scores = np.empty((tables.shape[2], self._size), np.int64)
        for rows, planes in self._by_shape:
            for start in range(0, len(rows), _CANDIDATE_BATCH_SIZE):
                batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
                scores[:, rows[batch]] = _shift_add(tables, planes[batch]).T
        return scores


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build ``tables[group, mask, anchor]``, the sum of the group's components in each bitmask."""
    min_dtype = np.min_scalar_type(-1 - int(np.abs(anchors).sum(axis=1).max()))
    components = anchors.T.reshape(anchors.shape[1] // 8, 8, len(anchors)).astype(
        min_dtype
    )
    tables = np.zeros((len(components), 256, len(anchors)), min_dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def _shift_add(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    def sum_plane_lookups(bit: int) -> np.ndarray:
        total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
        for table, indices in zip(tables, planes[:, bit].T):
            total += table.take(indices, axis=0)
        return total

    sign_bit = planes.shape[1] - 1
    scores = -sum_plane_lookups(sign_bit).astype(np.int64)
    for bit in reversed(range(sign_bit)):
        scores <<= 1
        scores += sum_plane_lookups(bit)
    return scores
