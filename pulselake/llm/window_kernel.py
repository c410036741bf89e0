"""Subsequence kernel over all sliding windows of a text, independent of tokenization.

A window's features are the gap-weighted three-character subsequences that start within it. They may
skip letters but not spaces, so adjacent words are not treated as one. Windows have a fixed width,
so the kernel needs no normalisation, and a classifier's margin is a sum over the window's
positions. Each position is scored once and reused by every window that contains it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulselake.llm.batches import buffers, lengths_to_offsets
from pulselake.llm.string_kernel import fit_landmark_weights

# Characters are mapped to 128 symbols. Zero is padding and is excluded from subsequences.
_SYMBOL_BITS = 7
_ALPHABET = " abcdefghijklmnopqrstuvwxyz0123456789"
_FIRST_SHARED_SYMBOL = len(_ALPHABET) + 1
_SPACE = 1
_ASCII = np.array(
    [max(_ALPHABET.find(chr(code_point)), 0) + 1 for code_point in range(128)], np.uint8
)
_POSITIONS_PER_BATCH = 1 << 15

N_CODES = 1 << 3 * _SYMBOL_BITS


@dataclass(frozen=True)
class WindowKernel:
    """Subsequence kernel defined by window width in characters, gap decay and maximum span."""

    width: int = 16
    gap_decay: float = 0.9
    max_span: int = 6

    @property
    def length(self) -> int:
        """The number of symbols that a window's subsequences can span."""
        return self.width + self.max_span - 1

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as symbols and return them with each text's start offset.

        Words are lowercased and delimited by single spaces. Padding around each text prevents a
        window from spanning two texts. Short repeating patterns are truncated to two repetitions,
        as their few subsequences would otherwise dominate a window.
        """
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\0-\x7F\pL\pM\pN]", " "
        )
        spaced = pc.binary_join_element_wise(" ", lowered.cast(pa.string()), " ", "")
        code_points = np.frombuffer(
            str(buffers(spaced)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        symbols = _ASCII.take(code_points, mode="clip")
        is_non_ascii = code_points >= len(_ASCII)
        symbols[is_non_ascii] = _FIRST_SHARED_SYMBOL + code_points[is_non_ascii] % (
            2**_SYMBOL_BITS - _FIRST_SHARED_SYMBOL
        )
        starts = lengths_to_offsets(pc.utf8_length(spaced).to_numpy())
        symbols = np.insert(symbols, np.repeat(starts, self.length), 0)
        starts += self.length * np.arange(len(starts))

        is_redundant = np.concatenate(
            [[False], (symbols[1:] == _SPACE) & (symbols[:-1] == _SPACE)]
        )
        for period in range(1, self.width // 3 + 1):
            is_repeat = symbols[period:] == symbols[:-period]
            for _ in range(period):
                is_repeat = is_repeat[1:] & is_repeat[:-1]
            is_redundant[2 * period :] |= is_repeat
        is_redundant &= symbols > 0
        return symbols[~is_redundant], starts - np.searchsorted(
            np.flatnonzero(is_redundant), starts
        )

    def subsequences(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """For each gap pattern, yield the subsequence codes by start position and their weight.

        The code is 0 where the pattern would skip a space.
        """
        n_positions = symbols.shape[-1] - self.max_span + 1
        is_space = symbols == _SPACE
        symbols = symbols.astype(np.int32)
        first_bits = symbols[..., :n_positions] << 2 * _SYMBOL_BITS
        middle_bits = symbols << _SYMBOL_BITS
        inner_spaces = np.zeros(first_bits.shape, np.uint8)
        for last in range(2, self.max_span):
            outer_bits = first_bits | symbols[..., last : last + n_positions]
            inner_spaces += is_space[..., last - 1 : last - 1 + n_positions]
            for middle in (
                slice(offset, offset + n_positions) for offset in range(1, last)
            ):
                skips_no_space = inner_spaces == is_space[..., middle]
                yield (
                    outer_bits | middle_bits[..., middle]
                ) * skips_no_space, self.gap_decay ** (last - 2)

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return feature codes and weights, with one row per window of ``length`` symbols."""
        codes, decays = zip(*self.subsequences(windows))
        codes = np.hstack(codes)
        return codes, is_unpadded(codes) * np.repeat(np.float32(decays), self.width)


def is_unpadded(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes whose three symbols contain no padding."""
    fields = [
        codes >> position * _SYMBOL_BITS & (2**_SYMBOL_BITS - 1)
        for position in range(3)
    ]
    return np.logical_and.reduce(fields)


@dataclass(frozen=True)
class WindowMachine:
    """Kernel SVM over landmark windows, expanded into one weight per subsequence code."""

    kernel: WindowKernel
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: WindowKernel,
        windows: np.ndarray,
        is_positive: np.ndarray,
        costs: np.ndarray,
        landmarks: np.ndarray,
    ) -> "WindowMachine":
        """Minimise the squared hinge loss, with a cost per window, in the landmarks' span."""
        codes, values = kernel.features(landmarks)
        unique_codes, rows = np.unique(codes, return_inverse=True)
        basis = np.zeros((len(unique_codes) + 1, len(landmarks)), np.float32)
        np.add.at(basis, (rows, np.arange(len(landmarks))[:, None]), values)
        code_to_row = np.full(N_CODES, len(unique_codes), np.int32)
        code_to_row[unique_codes] = np.arange(len(unique_codes))

        def compute_kernel_matrix(inputs: np.ndarray) -> np.ndarray:
            features = zip(*kernel.features(inputs))
            return np.array(
                [
                    decays @ basis[code_to_row[window_codes]]
                    for window_codes, decays in features
                ]
            )

        landmark_weights, bias = fit_landmark_weights(
            compute_kernel_matrix(landmarks),
            compute_kernel_matrix(windows),
            is_positive,
            costs,
        )
        return cls(kernel, unique_codes, basis[:-1] @ landmark_weights, bias)

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(N_CODES, np.float32)
        table[self.codes] = self.weights
        return table

    def worst(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum margin and the first window that reaches it.

        ``symbols`` and ``starts`` are the output of ``kernel.symbols``.
        """
        width = self.kernel.width
        length = self.kernel.length
        window_scores = np.empty(starts[-1], np.float32)
        for start in range(0, len(window_scores), _POSITIONS_PER_BATCH):
            stop = min(start + _POSITIONS_PER_BATCH, len(window_scores))
            subsequences = self.kernel.subsequences(symbols[start : stop + length - 1])
            position_scores = sum(
                self._table.take(codes) * decay for codes, decay in subsequences
            )
            window_scores[start:stop] = sum(
                position_scores[offset : offset + stop - start]
                for offset in range(width)
            )
        max_scores = np.maximum.reduceat(window_scores, starts[:-1])
        max_positions = np.flatnonzero(
            window_scores == np.repeat(max_scores, np.diff(starts))
        )
        top_starts = max_positions[np.searchsorted(max_positions, starts[:-1])]
        return (
            np.float64(self.bias) + max_scores,
            symbols[top_starts[:, None] + np.arange(length)],
        )

    def disguised(self, windows: np.ndarray) -> np.ndarray:
        """Obfuscate each window with a gap after every character; return its top-scoring window."""
        obfuscated = np.stack([windows, np.zeros_like(windows)], axis=2).reshape(
            len(windows), -1
        )
        padded = np.pad(obfuscated, ((0, 1), (self.kernel.length, 0)))
        return self.worst(padded.ravel(), np.arange(len(padded)) * padded.shape[1])[1]
