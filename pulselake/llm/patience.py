"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, strictly increasing in both sequences.

    Words that occur once on each side are anchors. The longest increasing subsequence of anchors
    is kept, and the gaps between them are aligned the same way, as more words are unique in a gap.
    """
    pairs = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        lower_bound, upper_bound = gaps.pop()
        left_index = _index_word_positions(left, lower_bound[0] + 1, upper_bound[0])
        right_index = _index_word_positions(right, lower_bound[1] + 1, upper_bound[1])
        if anchors := longest_increasing_subsequence(
            _find_anchors(left_index, right_index)
        ):
            pairs += anchors
            gaps += pairwise([lower_bound, *anchors, upper_bound])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, stop):
        positions[words[position]].append(position)
    return positions


def _find_anchors(left_index: dict, right_index: dict) -> list[Pair]:
    """Return the index pairs of words that occur once on each side, sorted by left position.

    Repeated passages may have no unique words. In that case, fall back to the least frequent
    shared words and pair their occurrences in order.
    """
    counts = {
        word: max(len(left_index[word]), len(right_index[word]))
        for word in left_index
        if word in right_index
    }
    min_count = min(counts.values(), default=1)
    rarest = (word for word in counts if counts[word] == min_count)
    return sorted(
        pair for word in rarest for pair in zip(left_index[word], right_index[word])
    )
