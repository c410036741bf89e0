"""Binary quantization of randomly rotated unit vectors for inner product estimation.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound"
(2024). A vector's code is the sign bits of its rotated components, and its *correction* factor is
its inner product with the normalized sign vector. Dividing a query vector's inner product with the
sign vector by the correction gives an unbiased estimate of the true inner product. The query side
needs only three more bits per component and uses stochastic rounding to stay unbiased. Pairs can
therefore be compared using an eighth of their float32 size.
"""

import math

import numpy as np
import pyarrow as pa

from pulselake.llm.batches import buffers, from_buffers

CODE_COLUMNS = "signs binary, levels binary, correction float, step float"

# Vectors are padded to a multiple of this before rotation. More bits give tighter error bounds.
_WORD_BITS = 64
_LEVEL_BITS = 3
_TOP_LEVEL = 2**_LEVEL_BITS - 1


class Encoder:
    """Quantizes vectors of dimension ``length`` using a fixed random rotation."""

    def __init__(self, length: int, rng: np.random.Generator):
        padded_dim = math.ceil(length / _WORD_BITS) * _WORD_BITS
        q, r = np.linalg.qr(rng.standard_normal((padded_dim, length)))
        self._rotation = (q * np.sign(r.diagonal())).T
        self._dither = rng.random(padded_dim)

    def __call__(self, unit_vectors: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Encode unit vectors into the columns defined by ``CODE_COLUMNS``."""
        rotated = unit_vectors @ self._rotation
        magnitudes = np.abs(rotated)
        step = magnitudes.max(axis=1) / _TOP_LEVEL
        levels = np.minimum(
            magnitudes / step[:, None] + self._dither, _TOP_LEVEL
        ).astype(np.uint8)
        return {
            "signs": _pack_bits(rotated >= 0),
            "levels": _pack_bits(
                np.hstack([levels >> bit & 1 for bit in range(_LEVEL_BITS)])
            ),
            "correction": (magnitudes.sum(axis=1) / math.sqrt(rotated.shape[1])).astype(
                np.float32
            ),
            "step": step.astype(np.float32),
        }


class Codes:
    """One or more vector codes from the same encoder, unpacked for comparison."""

    def __init__(self, rows: pa.Table):
        signs = 2 * _unpack_bits(rows["signs"]).astype(np.float32) - 1
        bit_planes = _unpack_bits(rows["levels"]).reshape(len(rows), _LEVEL_BITS, -1)
        levels = sum(bit_planes[:, bit] << bit for bit in range(_LEVEL_BITS))
        self._width = signs.shape[1]
        self._correction = rows["correction"].to_numpy()
        self._step = rows["step"].to_numpy()
        self._corrected = signs / (math.sqrt(self._width) * self._correction[:, None])
        self._rounded = signs * levels * self._step[:, None]

    def estimates(self, left: slice, right: slice) -> np.ndarray:
        """Return unbiased inner product estimates between the ``left`` and ``right`` vectors."""
        return self._corrected[left] @ self._rounded[right].T

    def may_reach(
        self, left: slice, right: slice, threshold: float, false_negative_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs whose upper confidence bound is at least ``threshold``.

        ``threshold`` must be positive. A pair whose true inner product meets it is missed with
        probability at most ``false_negative_rate``.
        """

        def compute_cutoff(correction: np.ndarray, step: np.ndarray) -> np.ndarray:
            # Both errors are sub-Gaussian with these variance proxies.
            sign_var = (1 - correction**2) * (1 - threshold**2) / (self._width - 1)
            rounding_var = step**2 / 4
            margin = np.sqrt(
                -2 * math.log(false_negative_rate) * (sign_var + rounding_var)
            )
            return threshold - margin / correction

        estimates = self.estimates(left, right)
        min_cutoffs = compute_cutoff(self._correction[left], self._step[right].max())
        candidates = np.flatnonzero(estimates >= min_cutoffs[:, None])
        i, j = np.divmod(candidates, estimates.shape[1])
        i, j = i + left.start, j + right.start
        mask = estimates.flat[candidates] >= compute_cutoff(
            self._correction[i], self._step[j]
        )
        return i[mask], j[mask]


def _pack_bits(bits: np.ndarray) -> pa.Array:
    data = np.packbits(bits, axis=1)
    return from_buffers(
        data.ravel(), np.arange(len(data) + 1) * data.shape[1], pa.binary()
    )


def _unpack_bits(packed: pa.ChunkedArray) -> np.ndarray:
    return np.unpackbits(buffers(packed.combine_chunks())[0]).reshape(len(packed), -1)
