"""An FM-index over one shard's integer symbols, with batched pattern search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The
wavelet tree is stored level by level, as in Claude and Navarro, "The wavelet matrix" (2012).
"""

import numpy as np

from pulselake.llm.batches import lengths_to_offsets

ABSENT = -1


class RankedBits:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_idx = positions >> 6
        bits = self._words[word_idx]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (bits & mask) != 0, self._before[word_idx] + np.bitwise_count(
            bits & (mask - np.uint64(1))
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per bit of the alphabet.

    Levels partition by the least significant bit first, so the symbols are stably sorted after the
    last level. Traversing the levels from a position therefore gives the symbol's rank plus the
    number of smaller symbols, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query, count all smaller symbols plus the equal symbols before the position.

        If ``symbols`` is omitted, the symbol stored at each position is used.
        """
        for bit, level in enumerate(self._levels):
            stored_bits, ranks = level.read(positions)
            is_set = stored_bits if symbols is None else (symbols & (1 << bit)) != 0
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over a sequence of non-negative symbols ending in a unique terminator."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols.astype(np.int32)[suffixes - 1])
        is_sampled = suffixes % sample_every == 0
        self._sampled_rows = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first matching row and match count, using backward search.

        Pattern ``p`` is ``patterns[p, : lengths[p]]``, with ``ABSENT`` for symbols that do not
        occur in the sequence.
        """
        bounds = np.tile([[0], [self._size]], len(patterns))
        for column in reversed(range(patterns.shape[1])):
            in_pattern = lengths > column
            bounds[:, in_pattern & (patterns[:, column] == ABSENT)] = 0
            active = np.flatnonzero(in_pattern & (bounds[0] < bounds[1]))
            bounds[:, active] = self._preceding.sorted_rank(
                bounds[:, active], patterns[active, column]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled, sample_idx = self._sampled_rows.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round.

    The last symbol must be unique so that lookups for tied suffixes stay in bounds.
    """
    size = len(symbols)
    bit_width = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bit_width
        keys[: size - offset] |= symbols[offset:]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        suffixes = suffixes[sort_idx]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order
