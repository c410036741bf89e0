"""Test the FM-index and benchmark contamination search against brute-force references."""

import re
import string
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from pulselake.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan

BENCHMARK_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def brute_force_contamination(texts, items):
    """Yield each text's word count, matched word count and sorted matching item ids."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in ids_by_ngram}
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=150), st.data())
def test_index_finds_every_occurrence(symbols, data):
    sequence = [*symbols, 0]
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    suffix_starts = sorted(range(len(sequence)), key=lambda start: sequence[start:])
    assert suffix_array(np.array(sequence)).tolist() == suffix_starts
    index = FmIndex(np.array(sequence), sample_every=5)
    (first,), (count,) = index.search(np.array([pattern]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_report_matches_brute_force(spark, sample, sample_texts):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pydict()
    expected = brute_force_contamination(
        sample_texts.values(), zip(items["item_id"], items["text"])
    )
    report = collect_by_id(queries.benchmark_contamination(spark, sample))
    assert any(row.contaminated for row in report.values())
    for doc_id, (n_words, n_hit, item_ids) in zip(sample_texts, expected):
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert report[doc_id][1:6] == (n_words, n_hit, len(item_ids), digest, n_hit > 0)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 300, "shard_bytes": 200}])
def test_edge_cases_match_brute_force_across_block_and_shard_sizes(spark, options):
    passage = generate_text(1, 30)
    short_passage = generate_text(2, 12)
    items = [
        (10, passage),
        (9, passage),
        (9, short_passage),
        (2, "Two Words"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless"), (5, "la " * 40), (6, "漢字かな")]
    halves = " ".join(short_passage.split()[:6]), " ".join(short_passage.split()[6:])
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        f"é {passage.upper()}, two; WORDS {short_passage}",
        "a nameless one",
    ]
    texts += [
        "la " * 30_000,
        f"{generate_text(3, 400_000)} {passage}",
        passage,
        passage,
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, **options
    )
    assert len(re.findall(r"\) ArrowEvalPython", get_query_plan(result_df))) == 1
    assert "checkpoint" not in get_query_plan(result_df)
    rows_by_id = collect_by_id(result_df)
    for doc_id, expected in enumerate(brute_force_contamination(texts, items)):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == expected
        span_texts = [texts[doc_id][span.start : span.end] for span in row.spans]
        assert [len(words_of(text)) for text in span_texts] == [
            span.n_words for span in row.spans
        ]


def test_merges_overlapping_spans_and_removes_spans_or_documents(spark):
    rows = [
        (1, "Für: one two three. X, one two!"),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    benchmark_df = spark.createDataFrame(
        [(1, "one two"), (2, "two three")], BENCHMARK_SCHEMA
    )
    spans = collect_by_id(find_contamination(docs_df, benchmark_df))[1].spans
    assert [(span.start, span.end) for span in spans] == [(5, 18), (23, 30)]
    assert drop_contaminated(docs_df, benchmark_df).collect() == docs_df.collect()[1:]
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in cleaned_df.collect()] == [
        "Für: . X, !",
        "clean",
        None,
        None,
    ]


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert find_contamination(
        make_documents_df(spark, ["a b"]), empty_benchmark_df
    ).collect() == [(0, 2, 0, [], [])]
    benchmark_df = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
