"""Tokenize batches of texts into words and cache results per distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulselake.llm.batches import buffers, from_buffers, lengths_to_offsets

# Maps A-Z to a-z and non-alphanumeric ASCII characters to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)

# Possible final UTF-8 bytes of a whitespace character. U+180E was one in older Unicode versions.
_ENDS_WHITE_SPACE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace() or code_point == 0x180E
    ],
)

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")


class Words:
    """Dictionary-encoded words of a batch: runs of ASCII letters, digits and non-ASCII characters.

    A-Z are lowercased. Word ``i`` is ``vocabulary[codes[i]]`` and spans the bytes from
    ``starts[i]`` to ``ends[i]`` of ``data``. Text ``t`` contains the words from ``offsets[t]`` up
    to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = buffers(texts)
        case_folded = self.data.tobytes().translate(_CASE_FOLD_TABLE)
        is_word_byte = np.frombuffer(case_folded, np.uint8) != 0
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        word_bytes = np.frombuffer(case_folded.translate(None, b"\0"), np.uint8)
        encoded = from_buffers(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def code_points(
        self, text_indices: np.ndarray, byte_positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        bounds = np.stack([self.text_starts[text_indices], byte_positions])
        text_start, position = bounds - np.searchsorted(continuations, bounds)
        return position - text_start


def insert_word_breaks(texts: pa.Array) -> pa.Array:
    """Lowercase texts and insert spaces so that ``Words`` can tokenize any script.

    Non-ASCII punctuation and whitespace also act as delimiters. Each pictograph, and each character
    of a script written without spaces, becomes a separate word.
    """
    standalone_classes = "".join(
        rf"\p{{{name}}}" for name in ("So", *_UNSPACED_SCRIPTS)
    )
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\0-\x7F\pL\pM\pN\pS]", " "
    )
    return pc.replace_substring_regex(normalised, f"[{standalone_classes}]", r" \0 ")


def split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before spaces that follow non-whitespace; return segments and text offsets.

    The split is lossless. Tokenizers that attach a space to the following word never produce a
    token that crosses these boundaries.
    """
    data, text_starts = buffers(texts)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_ENDS_WHITE_SPACE[data[spaces - 1]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_buffers(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_starts
    )


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


class WordCache:
    """Cache of ``compute`` results for the first words that a task sees, up to ``max_bytes``.

    Frequent words tend to appear early, so a full cache stays effective without eviction.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        positions = vocabulary_indices(distinct_words, self._words)
        is_miss = positions < 0
        new_words = distinct_words.filter(is_miss)
        positions[is_miss] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(positions)
