"""Fill-in-the-middle (FIM) transformation using in-place block rotation.

Based on Bavarian et al., "Efficient training of language models to fill in the middle" (2022). Each
text is split into prefix, middle and suffix, with a sentinel inserted before each segment. A single
rotation (three reversals) then moves the suffix before the middle (PSM) or before the prefix (SPM).
The inverse rotation restores the text exactly. No shuffle is required, and no second buffer is
needed regardless of text length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, sha2, unhex

from pulselake.llm.batches import buffers, map_texts

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_EXAMPLE_SCHEMA = (
    "struct<n_units:long,form:string,prefix_chars:long,middle_chars:long,output:string>"
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)
_SWAP_CHUNK_BYTES = 1 << 16


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends between adjacent bytes. Whitespace belongs to the next word."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return ~is_space[:-1] & is_space[1:]


def character_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 code point boundaries between adjacent bytes."""
    return (data[1:] & 0xC0) != 0x80


@dataclass(frozen=True)
class InfillConfig:
    """Sampling rates, split boundaries and sentinel tokens for the FIM transformation.

    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use SPM order.
    The ``sentinels`` mark the prefix, middle and suffix. They must not contain each other or
    overlap, otherwise a spurious sentinel could form where a segment meets a real one.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    unit_ends: Callable[[np.ndarray], np.ndarray] = word_ends

    def __post_init__(self):
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        is_overlapping = any(
            right.startswith(left[offset:])
            for left, right in product(self.sentinels, repeat=2)
            for offset in range(1, len(left))
        )
        if is_nested or is_overlapping:
            raise ValueError(
                f"the sentinels {self.sentinels} contain or overlap each other"
            )


def fill_in_middle(
    text: Column | str, key: Column, rule: InfillConfig = InfillConfig()
) -> Column:
    """Return a struct of ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both split points and the form are derived from the SHA-256 digest of the seed and ``key``, so
    results are deterministic across runs and duplicate rows. A null key is treated as empty. Equal
    split points give an empty middle. Texts that are not sampled, are null or empty, or contain a
    sentinel stay ``plain``: the output is the input text and both lengths are null. No other
    column is read or named, and empty input returns no rows.
    """
    digest = sha2(concat_ws("", lit(f"{rule.seed}:"), key.cast("string")), 256)
    return map_texts(
        lambda: partial(_build_examples, rule), _EXAMPLE_SCHEMA, text, unhex(digest)
    )


def restore(
    output: Column | str, form: Column, rule: InfillConfig = InfillConfig()
) -> Column:
    """Recover the original text from a ``fill_in_middle`` output, treating null as empty.

    The result is null if the form is unknown or the sentinel positions do not match it.
    """
    sentinels = [sentinel.encode() for sentinel in rule.sentinels]

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = map(bytearray, outputs.cast(pa.binary()).to_pylist())
        return pa.array(
            map(partial(_restore_buffer, sentinels), texts, forms.to_pylist()),
            pa.string(),
        )

    return map_texts(lambda: restore_batch, "string", output, form)


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place using three reversals."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, stop: int) -> None:
    while size := min((stop - start) // 2, _SWAP_CHUNK_BYTES):
        head = slice(start, start + size)
        tail = slice(stop - size, stop)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, stop = head.stop, tail.start


def _build_examples(rule: InfillConfig, texts: pa.Array, digests: pa.Array) -> pa.Array:
    data, offsets = buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = rule.unit_ends(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    unit_offsets = np.searchsorted(boundaries, offsets)
    n_units = np.diff(unit_offsets)

    hashes = buffers(digests)[0].view(">u4").reshape(len(texts), -1).astype(np.int64)
    splits = boundaries[
        unit_offsets[:-1, None] + np.sort(hashes[:, :2] % (n_units[:, None] + 1))
    ]
    bounds = np.column_stack([offsets[:-1], splits, offsets[1:]])
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    char_counts = np.diff(bounds - np.searchsorted(continuations, bounds))[:, :2]
    forms = np.where(
        hashes[:, 3] % 100 < rule.suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST
    )
    forms = np.where((hashes[:, 2] % 100 < rule.percent) & (n_units > 0), forms, PLAIN)

    sentinels = [sentinel.encode() for sentinel in rule.sentinels]
    examples = []
    rows = zip(n_units.tolist(), forms.tolist(), char_counts.tolist(), bounds.tolist())
    for unit_count, form, lengths, (start, middle, suffix, end) in rows:
        buffer = bytearray(data[start:end])
        if form == PLAIN or any(sentinel in buffer for sentinel in sentinels):
            examples.append((unit_count, PLAIN, None, None, buffer))
        else:
            _rearrange(sentinels, buffer, middle - start, suffix - start, form)
            examples.append((unit_count, form, *lengths, buffer))
    return pa.array(examples, _EXAMPLE_ARROW_TYPE)


def _rearrange(
    sentinels: list[bytes], buffer: bytearray, middle: int, suffix: int, form: str
) -> None:
    """Insert sentinels at offsets 0, ``middle`` and ``suffix``, then rotate into ``form`` order."""
    for offset, sentinel in zip((suffix, middle, 0), reversed(sentinels)):
        buffer[offset:offset] = sentinel
    middle += len(sentinels[0])
    suffix += len(sentinels[0]) + len(sentinels[1])
    rotate(buffer, middle if form == PREFIX_FIRST else 0, suffix)


def _restore_buffer(
    sentinels: list[bytes], buffer: bytearray, form: str | None
) -> bytearray | None:
    if form == PLAIN:
        return buffer
    prefix, middle, suffix = map(buffer.find, sentinels)
    if form == PREFIX_FIRST and 0 == prefix < suffix < middle:
        rotate(buffer, suffix, middle)
    elif form == SUFFIX_FIRST and 0 == suffix < prefix < middle:
        rotate(buffer, suffix, prefix)
    else:
        return None
    for offset, sentinel in sorted(
        ((buffer.find(s), s) for s in sentinels), reverse=True
    ):
        del buffer[offset : offset + len(sentinel)]
    return buffer
