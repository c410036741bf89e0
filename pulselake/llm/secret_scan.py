"""Secret detection and redaction with a character-level convolutional network.

Strict base patterns match assignments to common credential names, cloud access key ids and long
hexadecimal strings. Candidates also include all assigned values (including quoted passphrases),
long tokens with digits or mixed case, passwords in URLs and the bodies of ASCII-armoured blocks.
The network scores each full candidate with its surrounding context. No shuffle is required.
"""

import re

import numpy as np
from pyspark.sql import DataFrame

from pulselake.llm.char_network import SEGMENT, SYMBOLS, CharNetwork
from pulselake.llm.spans import Detector, Proposer, Span, fit_detector

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "url_password", "key_block")

MIN_RECALL = 0.98
MAX_TRAINING_ROWS = 20_000

_BEFORE = 2 * SEGMENT
_PIECE = 3 * SEGMENT
_AFTER = SEGMENT

# Group 1 captures the secret in every pattern. Base patterns also specify a minimum secret length.
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
_QUOTED_WORDS = r"""(?<=["'])[\w-]++(?: [\w-]++){2,}+(?=["'])"""
_CANDIDATE_PATTERNS = {
    "key_block": re.compile(
        r"-----BEGIN [A-Z ]+-----\s++([A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]++)*+)"
    ),
    "url_password": re.compile(r"://[^\s:/@]++:([^\s/@]{4,}+)@"),
    "assign": re.compile(
        rf"""(?::=|=>|=|:(?!//))[ \t]*+["']?({_QUOTED_WORDS}|[^\s"'`,;]{{6,}})"""
    ),
    "token": re.compile(
        r"(?<![\w+/.-])(?=[\w+/.-]*?(?:[0-9]|[a-z][A-Z]))([\w+/.-]{19,}[\w+/]={0,2})",
        re.ASCII,
    ),
}
_PREFILTER_PATTERN = r"[:=0-9]|[a-z][A-Z]|AKIA|[a-f]{32}|-----BEGIN"


def fit_secret_detector(
    examples: DataFrame,
    min_recall: float = MIN_RECALL,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Detector:
    """Fit a secret detector on labelled texts. See ``spans.fit_detector`` for the input schema.

    Each finding has the kind that ``candidates`` assigns to its span.
    """
    proposer = Proposer(
        _PREFILTER_PATTERN, base_spans, candidates, _build_context_windows, match_starts
    )
    return fit_detector(
        examples, proposer, CharNetwork.fit, min_recall, max_training_rows
    )


def base_spans(text: str) -> list[Span]:
    """Return the spans of secrets that match a base pattern and meet its minimum length.

    Each pattern contributes its leftmost non-overlapping matches. For an assignment, the span
    covers only the value, excluding the name and quotes.
    """
    return list(match_starts(text))


def match_starts(text: str) -> dict[Span, int]:
    """Map each base span to the start of its full match, which includes an assignment's name."""
    return {
        Span(kind, *match.span(1)): match.start()
        for kind, (pattern, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    }


def candidates(text: str) -> list[Span]:
    """Return the base spans plus other potential secrets, each with its first matching kind."""
    spans = base_spans(text)
    seen = {span[1:] for span in spans}
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        match_bounds = [match.span(1) for match in pattern.finditer(text)]
        spans += [Span(kind, *bounds) for bounds in match_bounds if bounds not in seen]
        seen.update(match_bounds)
    return spans


def _build_context_windows(text: str, span: Span) -> np.ndarray:
    """Build one row per chunk of a candidate: left context, chunk and right context.

    The context is the text around the whole candidate. Candidate characters use a separate symbol
    range, and 0 is padding. The last chunk of a long candidate overlaps the previous one so that
    every chunk is full length.
    """
    before = _encode_ascii(text[max(0, span.start - _BEFORE) : span.start])
    candidate = _encode_ascii(text[span.start : span.end]) + SYMBOLS // 2
    after = _encode_ascii(text[span.end : span.end + _AFTER])
    chunk_size = min(_PIECE, len(candidate))
    starts = np.minimum(
        np.arange(0, len(candidate), _PIECE), len(candidate) - chunk_size
    )
    windows = np.zeros((len(starts), _BEFORE + _PIECE + _AFTER), np.uint8)
    windows[:, _BEFORE - len(before) : _BEFORE] = before
    windows[:, _BEFORE : _BEFORE + chunk_size] = candidate[
        starts[:, None] + np.arange(chunk_size)
    ]
    windows[:, _BEFORE + _PIECE : _BEFORE + _PIECE + len(after)] = after
    return windows


def _encode_ascii(text: str) -> np.ndarray:
    """Encode text as ASCII codes, mapping non-ASCII characters to 127."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 127).astype(
        np.uint8
    )
