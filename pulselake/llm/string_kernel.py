"""An SVM with a gap-weighted subsequence kernel, using the Nyström approximation.

The kernel follows Lodhi et al., "Text classification using string kernels" (2002): it measures
string similarity by shared three-byte subsequences, with weights that decay with gap length.
Subsequences spanning more than ``max_span`` bytes have negligible weight and are skipped, which
makes the cost linear in string length. The kernel is normalised to 1 for identical strings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulselake.llm.batches import buffers, iter_slices

GAP_DECAY = 0.6
MAX_SPAN = 6

_CODE_BITS = 24
_BATCH_BYTES = 8192


def subsequences(
    strings: pa.Array, max_span: int = MAX_SPAN
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode strings as sparse unit vectors whose inner products equal the kernel.

    Returns CSR-style arrays: row offsets, 24-bit subsequence codes and values. Each string is
    padded with a space on both sides to mark its boundaries. Strings must be non-empty.
    """
    data, offsets = buffers(pc.binary_join_element_wise(" ", strings, " ", ""))
    data = data.astype(np.int64)
    row_ids = np.repeat(np.arange(len(strings)), np.diff(offsets))
    remaining_bytes = offsets[1:][row_ids] - np.arange(len(data))
    keys, gap_bits = [], (max_span - 3).bit_length()
    for last in range(2, max_span):
        starts = np.flatnonzero(remaining_bytes > last)
        base_keys = (
            row_ids[starts] << _CODE_BITS | data[starts] << 16 | data[starts + last]
        )
        base_keys = base_keys << gap_bits | (last - 2)
        keys += [
            base_keys | data[starts + middle] << (8 + gap_bits)
            for middle in range(1, last)
        ]
    keys = np.sort(np.concatenate(keys))
    entries = keys >> gap_bits
    is_first_occurrence = np.diff(entries, prepend=-1) != 0
    decays = GAP_DECAY ** np.arange(1 << gap_bits)
    values = np.bincount(
        np.cumsum(is_first_occurrence) - 1, decays[keys & ((1 << gap_bits) - 1)]
    )
    entries = entries[is_first_occurrence]
    row_ids = entries >> _CODE_BITS
    values /= np.sqrt(np.bincount(row_ids, values * values))[row_ids]
    offsets = np.searchsorted(row_ids, np.arange(len(strings) + 1))
    return offsets, entries & ((1 << _CODE_BITS) - 1), values


@dataclass(frozen=True)
class KernelMachine:
    """A fitted string kernel SVM.

    The decision function is a weighted sum of kernel values against the landmarks. It is stored
    in expanded form, as one weight per subsequence, so scoring cost is independent of the number
    of landmarks.
    """

    landmarks: Sequence[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: float
    max_span: int = MAX_SPAN

    @classmethod
    def fit(
        cls,
        strings: Sequence[str],
        is_positive: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Sequence[str],
        max_span: int = MAX_SPAN,
    ) -> "KernelMachine":
        """Minimise the weighted squared hinge loss in the subspace spanned by the landmarks."""
        offsets, codes, values = subsequences(
            pa.array(landmarks, pa.string()), max_span
        )
        codes, rows = np.unique(codes, return_inverse=True)
        basis = np.zeros((len(codes), len(landmarks)), np.float32)
        basis[rows, np.repeat(np.arange(len(landmarks)), np.diff(offsets))] = values
        kernels = (
            _kernel_matrix(inputs, codes, basis, max_span)
            for inputs in (landmarks, strings)
        )
        landmark_weights, bias = fit_landmark_weights(
            *kernels, is_positive, sample_weights
        )
        return cls(tuple(landmarks), codes, basis @ landmark_weights, bias, max_span)

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that computes signed margins for non-empty strings."""
        weight_table = np.zeros(1 << _CODE_BITS, np.float32)
        weight_table[self.codes] = self.weights

        def compute_margins(strings: pa.Array) -> np.ndarray:
            margins = np.full(len(strings), self.bias)
            for batch_slice in iter_slices(buffers(strings)[1], _BATCH_BYTES):
                offsets, codes, values = subsequences(
                    strings[batch_slice], self.max_span
                )
                margins[batch_slice] += np.add.reduceat(
                    weight_table[codes] * values, offsets[:-1]
                )
            return margins

        return compute_margins


def fit_landmark_weights(
    landmark_kernel: np.ndarray,
    sample_kernel: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit landmark weights and a bias from the landmark-landmark and sample-landmark kernels."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_cutoff = eigenvalues > 1e-4 * landmark_kernel.diagonal().max()
    whitening = (
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    ).astype(np.float32)
    features = sample_kernel @ np.pad(whitening, ((0, 0), (0, 1)))
    features[:, -1] = 1
    solution = _solve_primal(features, np.where(is_positive, 1.0, -1.0), sample_weights)
    return (whitening @ solution[:-1]).astype(np.float32), float(solution[-1])


def _kernel_matrix(
    strings: Sequence[str], basis_codes: np.ndarray, basis: np.ndarray, max_span: int
) -> np.ndarray:
    """Compute the string-landmark kernel matrix. ``basis_codes`` labels the rows of ``basis``."""
    strings = pa.array(strings, pa.string())
    kernels = np.empty((len(strings), basis.shape[1]), np.float32)
    for batch_slice in iter_slices(buffers(strings)[1], _BATCH_BYTES):
        offsets, codes, values = subsequences(strings[batch_slice], max_span)
        rows = np.minimum(np.searchsorted(basis_codes, codes), len(basis_codes) - 1)
        values = (values * (basis_codes[rows] == codes)).astype(np.float32)
        kernels[batch_slice] = [
            values[start:end] @ basis[rows[start:end]]
            for start, end in pairwise(offsets)
        ]
    return kernels


def _solve_primal(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal problem using Newton's method with a backtracking line search."""

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - labels * (features @ weights.astype(np.float32)), 0)
        return weights @ weights + sample_weights @ slack**2, slack > 0

    weights = np.zeros(features.shape[1])
    current_loss, is_active = compute_loss(weights)
    while True:
        scale = np.sqrt(sample_weights[is_active], dtype=np.float32)
        active_features = features[is_active]
        active_features *= scale[:, None]
        rhs = active_features.T @ (scale * labels[is_active]).astype(np.float32)
        step = (
            np.linalg.solve(
                active_features.T @ active_features + np.eye(len(weights)), rhs
            )
            - weights
        )
        for step_size in 0.5 ** np.arange(12):
            candidate_loss, is_active = compute_loss(weights + step_size * step)
            if candidate_loss < current_loss * (1 - 1e-4):
                weights, current_loss = weights + step_size * step, candidate_loss
                break
        else:
            return weights
