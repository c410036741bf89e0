"""Tests for fill-in-the-middle (FIM) against string slicing, including lossless round trips."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pulselake.llm import queries
from pulselake.llm.fill_in_middle import (
    InfillConfig,
    character_ends,
    fill_in_middle,
    restore,
    rotate,
)
from pulselake.llm.queries_sql import INFILLING_EXAMPLES
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

WORD_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
SENTINEL_EDGE_CASES = [
    "a <P> b",
    "<S>",
    "x<M>",
    "< P> <M <<S S> >",
    "<p> <s> P>< M>",
    "ends in  \n",
]


def compute_expected_fim(key, text, unit_pattern=WORD_PATTERN, config=InfillConfig()):
    units = re.findall(unit_pattern, text, re.DOTALL)
    digest = sha256(f"{config.seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or h3 % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(h % (len(units) + 1) for h in (h1, h2))
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(config.sentinels, parts)
    )
    if h4 % 100 < config.suffix_first_percent:
        return len(units), "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle


def run_round_trip(spark, rows, config=InfillConfig()):
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    examples_df = docs_df.select(
        fill_in_middle("text", col("doc_id"), config).alias("example")
    )
    return examples_df.withColumn(
        "back", restore("example.output", col("example.form"), config)
    ).collect()


@given(st.binary(), st.binary(), st.binary())
def test_rotate_swaps_adjacent_blocks(head, left, right):
    buffer = bytearray(head + left + right)
    rotate(buffer, len(head), len(head + left))
    assert buffer == head + right + left


def test_round_trips_edge_case_duplicate_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *SENTINEL_EDGE_CASES]
    rows = [(key, text) for key in [None, -7, 3, 3, *range(60)] for text in texts]
    rows += [(key, generate_text(1, 400_000)) for key in range(6)]
    results = run_round_trip(spark, rows)
    assert [tuple(row.example) for row in results] == [
        compute_expected_fim(k, text or "") for k, text in rows
    ]
    assert [row.back for row in results] == [text or "" for _, text in rows]
    assert {row.example.form for row in results[-6:]} > {"plain"}
    assert any(row.example.middle_chars == 0 for row in results)


def test_character_level_splits_with_custom_sentinels(spark):
    config = InfillConfig(7, 100, 50, ("⟦pre⟧", "⟦mid⟧", "<|suffix|>"), character_ends)
    rows = [
        (key, text or "")
        for key in range(40)
        for text in [*EDGE_CASE_TEXTS, "⟦pre", "⟦mid⟧ <P>"]
    ]
    results = run_round_trip(spark, rows, config)
    assert [tuple(row.example) for row in results] == [
        compute_expected_fim(*row, ".", config) for row in rows
    ]
    assert [row.back for row in results] == [text for _, text in rows]


@pytest.mark.parametrize(
    "sentinels", [("a", "ab", "c"), ("|p|", "<m>", "<s>"), ("", "m", "s")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(sentinels=sentinels)


def test_restore_returns_null_when_output_does_not_match_form(spark):
    # The malformed examples are synthetic test data.
    rows = [("<P>a<S>c<M>b", form) for form in ("psm", "spm", "other", None)] + [
        ("<P>a", "psm")
    ]
    examples_df = spark.createDataFrame(rows, "output string, form string")
    restored = examples_df.select(restore("output", col("form"))).collect()
    assert [text for (text,) in restored] == ["abc", None, None, None, None]


def test_empty_table(spark):
    assert run_round_trip(spark, []) == []


def test_report_matches_sql(spark, sample):
    report_df = queries.infilling_examples(spark, sample)
    assert_matches_sql(report_df, sample, INFILLING_EXAMPLES)
    form_counts = Counter(row.form for row in report_df.collect())
    assert form_counts["plain"] > form_counts["spm"] > form_counts["psm"] > 0
