"""Detect license texts and notices in documents using patience alignment against templates.

For each template, a word-count prefilter selects a few candidate windows with no false negatives.
Each window is then aligned with the template. Coverage is the fraction of aligned words in the
template or the matched span, whichever is longer. Matching ignores case, punctuation and comment
markers, and tolerates word substitutions, deletions and insertions. No shuffle is required.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pulselake.llm.batches import to_list_array, map_texts, to_struct_array
from pulselake.llm.license_templates import (
    COMMON_LICENSES,
    QUALIFIERS,
    Template,
    load_full_text_templates,
)
from pulselake.llm.patience import Pair, align
from pulselake.llm.words import Words, vocabulary_indices

MIN_COVERAGE = 0.8
START_STEP = 0.125

# Templates of up to this many words are notices, which do not match if a qualifier is inserted.
_NOTICE_WORDS = 40
_FINDINGS_SCHEMA = "array<struct<license:string,start:long,end:long,coverage:double>>"


def find_licenses(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
    start_step: float = START_STEP,
) -> Column:
    """Return matches in text order, as structs of ``license``, ``start``, ``end``, ``coverage``.

    Templates default to the common notices plus ``load_full_text_templates()``. Windows start
    ``start_step`` template lengths apart and are extended by the same amount, so every match fits
    in one window. With 0, a window starts at every word, which is slow for long templates.

    Overlapping matches are resolved by highest score (aligned minus unaligned words), then fewest
    unaligned words, then template order. Every occurrence of a notice is reported, regardless of
    text length. Null or empty texts and templates without words produce no matches. Duplicate rows
    get identical results, and no other column is read.
    """
    selected = (
        (*COMMON_LICENSES, *load_full_text_templates())
        if templates is None
        else tuple(templates)
    )
    return map_texts(
        partial(_Scanner, selected, min_coverage, start_step), _FINDINGS_SCHEMA, text
    )


class _Match(NamedTuple):
    """A template alignment. Better matches sort first."""

    demerit: int
    unaligned: int
    template: int
    first: int
    last: int
    coverage: float


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], min_coverage: float, start_step: float
    ):
        self._min_coverage = min_coverage - 1e-9
        self._start_step = start_step
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        parts = [
            part
            for template in templates
            for part in (template.text, template.required_words)
        ]
        words = Words(pa.array([*parts, QUALIFIERS], pa.string()))
        self._vocabulary = words.vocabulary
        encoded = [
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        ]
        self._qualifiers = set(encoded.pop())
        self._templates = list(zip(encoded[::2], map(set, encoded[1::2])))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = Words(texts)
        codes = vocabulary_indices(words.vocabulary, self._vocabulary)[words.codes]
        in_vocab_idx = np.flatnonzero(codes >= 0)
        is_present = (
            np.bincount(codes[in_vocab_idx], minlength=len(self._vocabulary)) > 0
        )
        matches = _remove_overlaps(
            match
            for template_idx, (template, required) in enumerate(self._templates)
            if template and is_present[list(required)].all()
            if is_present[template].mean() >= self._min_coverage
            for match in self._matches(template_idx, codes, in_vocab_idx, words.offsets)
        )
        template, first, last = (
            np.array([getattr(match, name) for match in matches], np.int64)
            for name in ("template", "first", "last")
        )
        text = np.searchsorted(words.offsets, first, "right") - 1
        findings = to_struct_array(
            license=self._licenses.take(template),
            start=words.code_points(text, words.starts[first]),
            end=words.code_points(text, words.ends[last]),
            coverage=np.array([match.coverage for match in matches], np.float64),
        )
        return to_list_array(findings, np.searchsorted(first, words.offsets))

    def _matches(
        self,
        template_idx: int,
        codes: np.ndarray,
        in_vocab_idx: np.ndarray,
        text_offsets: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield matches for one template by aligning the windows that pass the prefilter."""
        template, required = self._templates[template_idx]
        min_words = max(1, math.ceil(self._min_coverage * len(template)))
        max_span = int(len(template) / self._min_coverage)
        step = int(self._start_step * len(template))
        positions = in_vocab_idx[np.isin(codes[in_vocab_idx], template, kind="table")]
        starts = _starts(
            positions, codes[positions], np.bincount(template), min_words, max_span
        )
        text_ends = text_offsets[np.searchsorted(text_offsets, starts, "right")]
        next_start = 0
        for start, text_end in zip(starts.tolist(), text_ends.tolist()):
            if start < next_start:
                continue
            next_start = min(start + step + 1, text_end)
            window = codes[start : min(start + step + max_span, text_end)].tolist()
            if len(window) < min_words or not required.issubset(window):
                continue
            pairs = find_densest_run(align(window, template))
            if len(pairs) < min_words:
                continue
            span = window[pairs[0][0] : pairs[-1][0] + 1]
            coverage = len(pairs) / max(len(template), len(span))
            aligned = {template[idx] for _, idx in pairs}
            has_extra_qualifier = (
                len(template) <= _NOTICE_WORDS and self._qualifiers & {*span} - aligned
            )
            if (
                coverage >= self._min_coverage
                and required <= aligned
                and not has_extra_qualifier
            ):
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                unaligned = len(template) + len(span) - 2 * len(pairs)
                yield _Match(
                    unaligned - len(pairs),
                    unaligned,
                    template_idx,
                    first,
                    last,
                    coverage,
                )
                if not unaligned and step:
                    next_start = last + 1


def _starts(
    positions: np.ndarray,
    words: np.ndarray,
    max_counts: np.ndarray,
    min_words: int,
    max_span: int,
) -> np.ndarray:
    """Return starts with ``min_words`` words in ``max_span``, capping each at ``max_counts``."""
    ends = positions[min_words - 1 :]
    if not (ends - positions[: len(ends)] < max_span).any():
        return positions[:0]
    # An occurrence counts toward each window that contains it and is still below that word's cap.
    by_word = np.argsort(words, kind="stable")
    lag_rank = np.arange(len(words)) - max_counts[words[by_word]]
    lag_idx = by_word[np.maximum(lag_rank, 0)]
    first_uncapped = np.where(
        (lag_rank >= 0) & (words[lag_idx] == words[by_word]), lag_idx + 1, 0
    )
    first_starts = np.maximum(
        np.searchsorted(positions, positions[by_word] - max_span + 1), first_uncapped
    )
    counts = np.cumsum(np.bincount(first_starts, minlength=len(positions))) - np.arange(
        len(positions)
    )
    return positions[counts >= min_words]


def find_densest_run(pairs: list[Pair]) -> list[Pair]:
    """Return the highest-scoring run of aligned pairs, trimming outliers at either end."""
    if not pairs:
        return pairs
    scores = 3 * np.arange(len(pairs)) - np.array([position for position, _ in pairs])
    last = int(np.argmax(scores - np.minimum.accumulate(scores)))
    return pairs[int(np.argmin(scores[: last + 1])) : last + 1]


def _remove_overlaps(matches: Iterator[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected, ends = [], []
    for match in sorted(matches):
        idx = bisect_left(ends, match.first)
        if idx == len(selected) or match.last < selected[idx].first:
            selected.insert(idx, match)
            ends.insert(idx, match.last)
    return selected
