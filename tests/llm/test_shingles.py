"""Tests for shingle document frequencies against a pure-Python count."""

from collections import Counter

import pyarrow as pa
import pytest

from pulselake.llm import shingles
from pulselake.llm.batches import to_list_array
from pulselake.llm.shingles import FAN_IN, map_blocks
from tests.llm.corpus import generate_text


def compute_expected_shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("fan_in", [3, FAN_IN])
def test_frequencies_are_exact_at_any_tree_aggregation_depth(spark, fan_in):
    footer = generate_text(0, 12)
    texts = {
        str(n): f"{generate_text(100 + n, 8)} {generate_text(1 + n % 7, 9)} {footer}"
        for n in range(60)
    }
    expected = Counter(
        shingle
        for text in texts.values()
        for shingle in compute_expected_shingles(text)
    )

    def extract_frequencies(block):
        return pa.table(
            {
                "digest": block.digests,
                "found": to_list_array(block.frequencies, block.offsets),
            }
        )

    docs_df = spark.createDataFrame(
        [*texts.items(), *texts.items()], "digest string, text string"
    )
    frequencies_df = map_blocks(
        docs_df,
        12_000,
        5,
        extract_frequencies,
        "digest string, found array<long>",
        1000,
        fan_in,
    )
    assert {row.digest: sorted(row.found) for row in frequencies_df.collect()} == {
        digest: sorted(expected[shingle] for shingle in compute_expected_shingles(text))
        for digest, text in texts.items()
    }


def test_shuffle_rows_per_block_are_bounded_regardless_of_corpus_size(
    spark, monkeypatch
):
    captured_dfs = []
    original_totals = shingles._totals

    def totals_spy(df, *args):
        captured_dfs.append(df)
        return original_totals(df, *args)

    monkeypatch.setattr(shingles, "_totals", totals_spy)
    text = " ".join(map(str, range(100_000)))
    docs_df = spark.createDataFrame([("digest", text)], "digest string, text string")
    map_blocks(
        docs_df, 100 * 10**12, 5, lambda block: pa.table({"id": block.ids}), "id long"
    )
    assert len(captured_dfs) == 2 and captured_dfs[0].count() <= 4096
