"""Tests for the prefix-table encoder and the decoder against the sentencepiece library."""

import random
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from pulselake.llm.sentence_pieces import Decoder, Encoder, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )


def test_report_matches_sentencepiece(spark, sample, sample_texts, library):
    report = collect_by_id(queries.sentence_piece_digests(spark, sample))
    assert len(report) == len(sample_texts)
    for doc_id, text in sample_texts.items():
        ids = library.encode(text)
        assert report[doc_id][1:] == (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )


def test_edge_case_and_long_texts(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "語" * 20_000]
    encoded_df = make_documents_df(spark, texts).withColumn(
        "ids", encode(model, "text")
    )
    for row in encoded_df.withColumn("decoded", decode(model, "ids")).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\r\taeehnst.=-*é"), max_size=5))
def test_encode_matches_sentencepiece_on_arbitrary_texts(encoder, library, texts):
    ids = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert ids == [library.encode(text) for text in texts]


def test_repeated_characters_with_tied_piece_scores(encoder, library):
    texts = [
        f"{prefix}{char * n}{suffix}"
        for prefix, suffix in product(["", "x"], repeat=2)
        for char in " =-"
        for n in range(70)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("seed", range(10))
def test_encode_matches_naive_bpe_with_random_scores(seed):
    rng = random.Random(seed)
    merged_pieces = {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
    scores = {
        piece: float(rng.randint(-4, 0)) for piece in ["a", "b", *sorted(merged_pieces)]
    }
    pieces = [*scores, "<0x63>", "<unk>"]
    types = [NORMAL] * len(scores) + [BYTE, UNKNOWN]
    encoder = Encoder(PieceModel(pieces, [*scores.values(), 0, 0], types, False, "?"))
    texts = ["".join(rng.choices("aaabbbc", k=rng.randint(0, 30))) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
        symbols = list(text)
        while merge_candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merge_candidates)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert [pieces[token_id].replace("<0x63>", "c") for token_id in ids] == symbols


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(0)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *range(130, 259, 3),
        *range(300, 32000, 1500),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(5000)]
    decoded = Decoder(model).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_null_ids_out_of_range_ids_and_empty_table(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1, 2**40],)], "ids array<long>"
    )
    assert [text for (text,) in ids_df.select(decode(model, "ids")).collect()] == [
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]
    assert queries.piece_digests(make_documents_df(spark, [])).collect() == []


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"\x0a\x03\x0a\x01a")
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(str(tmp_path / "unigram.model"))
