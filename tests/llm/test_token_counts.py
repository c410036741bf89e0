"""Tests for token counts against the tokenizer libraries, and for the token count cache."""

from hashlib import sha256

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from pulselake.llm import queries
from pulselake.llm.token_counts import Tokenizer, count_tokens
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_reference_token_counter(name):
    path = queries.get_tokenizer_path(name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(queries.get_tokenizer_path(queries.COUNTING_TOKENIZER))


def test_report_matches_reference_tokenizer(spark, sample, sample_texts):
    reference_counter = make_reference_token_counter(queries.COUNTING_TOKENIZER)
    report = collect_by_id(queries.token_counts(spark, sample))
    for doc_id, text in sample_texts.items():
        n_tokens = reference_counter(text)
        assert report[doc_id][1:] == (len(text.encode()), n_tokens, n_tokens > 1024)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_and_long_texts(spark, tmp_path, name):
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    whitespace_texts = [
        f"a{char} {char}  b {char}'s {char} "
        for char in [*whitespace_chars, "\u180e", "\u200b"]
    ]
    texts = [*EDGE_CASE_TEXTS, *whitespace_texts, generate_text(1, 60_000)]
    tokenizer = Tokenizer(queries.get_tokenizer_path(name))
    reference_counter = make_reference_token_counter(name)
    rows_by_id = collect_by_id(
        count_tokens(make_documents_df(spark, texts), tokenizer, str(tmp_path))
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in range(len(texts))] == [
        reference_counter(t or "") for t in texts
    ]


def test_encodes_only_distinct_cache_misses(spark, tmp_path, tokenizer, either_join):
    # Seed the cache with a fake count that no tokenizer would produce, to detect cache hits.
    cache_df = spark.createDataFrame(
        [(sha256(b"old").digest(), 99)], ["content_digest", "n_tokens"]
    )
    cache_df.write.parquet(f"{tmp_path}/tokenizer_digest={tokenizer.digest()}")
    rows = [(1, "old"), (2, "new"), (2, "new"), (None, "NEW"), (3, None), (4, "")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    for _ in range(2):
        counts_df = count_tokens(docs_df, tokenizer, str(tmp_path), normalise=lower)
        assert sorted(row.n_tokens for row in counts_df.collect()) == [
            0,
            0,
            1,
            1,
            1,
            99,
        ]
        assert spark.read.parquet(str(tmp_path)).count() == 3
    other_tokenizer = Tokenizer(queries.get_tokenizer_path(queries.PIECE_MODEL))
    assert (
        collect_by_id(count_tokens(docs_df, other_tokenizer, str(tmp_path)))[1].n_tokens
        == 1
    )


def test_empty_table(spark, tmp_path, tokenizer):
    assert (
        count_tokens(make_documents_df(spark, []), tokenizer, str(tmp_path)).collect()
        == []
    )
