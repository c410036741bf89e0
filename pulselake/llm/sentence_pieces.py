"""SentencePiece encoding (using a prefix table) and decoding that match the library's output.

Two pieces are *compatible* if applying BPE merges to their concatenation yields the same two
pieces. A sequence of pieces is the encoding of its text if and only if all adjacent pairs are
compatible. Each prefix therefore has a unique last piece: of the pieces ending at that position,
the one compatible with the last piece of the preceding prefix. An Aho-Corasick automaton finds the
candidates, a single pass fills the table, and backtracking recovers the token ids. Runtime is
linear in the text length.

All operations are column functions, so they need no shuffle and work on streaming DataFrames.
"""

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce

from pulselake.llm.batches import (
    buffers,
    from_buffers,
    to_list_array,
    map_texts,
    iter_slices,
    to_struct_array,
)
from pulselake.llm.piece_model import CONTROL, SPACE_MARK, UNKNOWN, PieceModel
from pulselake.llm.words import WordCache, split_before_spaces

_NO_PIECE = -1
_MAX_CACHED_PAIRS = 400_000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(model: PieceModel, text: Column | str) -> Column:
    """Encode text as token ids, without BOS or EOS tokens.

    Null or empty text yields an empty array. Long texts are not truncated, and duplicates get the
    same ids. No other column is read or referenced, and an empty DataFrame yields no rows.
    """
    return map_texts(lambda: Encoder(model).encode, "array<int>", text)


def decode(model: PieceModel, ids: Column | str) -> Column:
    """Decode token ids into text.

    A null array yields an empty string. Null or out-of-vocabulary ids are decoded as the unknown
    piece.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            for rows in iter_slices(batch.offsets.to_numpy().astype(np.int64)):
                yield decoder.decode(batch[rows])

    return decode_batches(coalesce(ids, array()).cast("array<long>"))


def encode_and_decode(model: PieceModel, text: Column | str) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, computed in a single pass."""

    def init_task():
        encoder, decoder = Encoder(model), Decoder(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return to_struct_array(ids=ids, decoded=decoder.decode(ids))

        return round_trip

    return map_texts(init_task, "struct<ids:array<int>,decoded:string>", text)


class Encoder:
    """Per-task encoder. Pieces never cross words, so each distinct word is encoded once."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lengths = [len(piece) for piece in model.pieces]
        self._byte_pieces = model.byte_pieces()
        self._scores = {}
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in model.merge_pieces().items():
            self._scores[piece] = model.scores[piece_id]
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._histories = {_NO_PIECE: []}
        self._followers = self._no_followers()
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        words, offsets = split_before_spaces(texts)
        ids = self._memo(words.dictionary).take(words.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if sum(map(len, self._followers)) > _MAX_CACHED_PAIRS:
            self._followers = self._no_followers()
        # Sort for CPU cache locality: adjacent words look up the same piece pairs.
        order = pc.sort_indices(words)
        words = words.take(order).to_numpy(zero_copy_only=False)
        ids = [self._read_backwards(word, self._prefix_table(word)) for word in words]
        return pa.array(ids, pa.list_(pa.int32())).take(pc.sort_indices(order))

    def _no_followers(self) -> list[dict[int, bool]]:
        """Create an empty successor compatibility cache per piece, with ``_NO_PIECE`` last."""
        return [{} for _ in range(len(self._lengths) + 1)]

    def _prefix_table(self, word: str) -> list[int]:
        """Return the last piece id for each prefix of ``word``, or ``_NO_PIECE`` if it has none.

        The extra entry at index -1 is a sentinel for the empty prefix.
        """
        lengths, cache = self._lengths, self._followers
        table = [_NO_PIECE] * (len(word) + 1)
        for end, piece_id in self._automaton.iter(word):
            if table[end] == _NO_PIECE:
                prev_id = table[end - lengths[piece_id]]
                compatible = cache[prev_id].get(piece_id)
                if compatible is None:
                    compatible = cache[prev_id][piece_id] = self._are_compatible(
                        prev_id, piece_id
                    )
                if compatible:
                    table[end] = piece_id
        return table

    def _read_backwards(self, word: str, table: list[int]) -> list[int]:
        ids, end = [], len(word) - 1
        while end >= 0:
            piece_id = table[end]
            if piece_id == _NO_PIECE:
                ids += [
                    self._byte_pieces[byte] for byte in reversed(word[end].encode())
                ]
                end -= 1
            else:
                ids.append(piece_id)
                end -= self._lengths[piece_id]
        return ids[::-1]

    def _are_compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        left_states = self._history(left_id)
        right_states = self._history(right_id)
        if right_states[-1][0] != self._model.pieces[right_id]:
            return False
        i = j = 0
        while left_states:
            (_, tail, left_score), (head, _, right_score) = (
                left_states[i],
                right_states[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return True

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return a piece's merge states as (first symbol, last symbol, next merge score)."""
        if piece_id not in self._histories:
            symbols = list(self._model.pieces[piece_id])
            states = []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                states.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece_id] = states
        return self._histories[piece_id]


class Decoder:
    """Decodes token ids by concatenating the bytes of their pieces."""

    def __init__(self, model: PieceModel):
        self._is_control = np.array(model.types) == CONTROL
        self._unknown = model.types.index(UNKNOWN)
        surfaces = [b""] * len(model.pieces)
        surfaces[self._unknown] = model.unknown_surface.encode()
        for byte, piece_id in model.byte_pieces().items():
            surfaces[piece_id] = bytes([byte])
        # Strip the dummy prefix space added during encoding from the first piece of a text.
        initial_surfaces = surfaces.copy()
        for piece, piece_id in model.merge_pieces().items():
            surfaces[piece_id] = piece.encode()
            initial_surfaces[piece_id] = piece.removeprefix(
                " " * model.adds_space
            ).encode()
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, replacing each invalid UTF-8 byte with U+FFFD."""
        vocab_size = len(self._is_control)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        is_control = self._is_control[ids]
        non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += vocab_size
        data, piece_offsets = buffers(self._surfaces.take(ids))
        # A multi-byte character cannot span a control piece.
        splits = np.union1d(offsets, np.flatnonzero(is_control))
        data, run_offsets = buffers(
            _decode_utf8(from_buffers(data, piece_offsets[splits], pa.binary()))
        )
        return from_buffers(data, run_offsets[np.searchsorted(splits, offsets)])


def _decode_utf8(byte_runs: pa.Array) -> pa.Array:
    try:
        return byte_runs.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (run.decode(errors="surrogateescape") for run in byte_runs.to_pylist())
        return pa.array(
            [_ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text) for text in texts]
        )
