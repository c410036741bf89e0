"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex
import xxhash

from pulselake.llm import near_dedup, queries
from pulselake.llm.components import relabel_by_component
from pulselake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_copies,
    find_near_duplicates,
)
from pulselake.llm.weighted_minhash import weighted_samples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

SINGLE_CHAR_TOKEN_PATTERN = r"[\p{So}\p{Han}\p{Hiragana}\p{Katakana}]"
WORD_PATTERN = regex.compile(
    rf"(?V1){SINGLE_CHAR_TOKEN_PATTERN}|[[0-9a-z[[\pL\pM\pN\pS]--\p{{ASCII}}]]--{SINGLE_CHAR_TOKEN_PATTERN}]+"
)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    first_id_by_text = {text or "": doc_id for doc_id, text in reversed(texts.items())}
    inverted_index = defaultdict(Counter)
    for text, doc_id in first_id_by_text.items():
        words = WORD_PATTERN.findall(text.lower())
        for i in range(max(len(words) - 4, bool(words))):
            inverted_index[tuple(words[i : i + 5])][doc_id] += 1
    total_weights, overlaps = Counter(), Counter()
    for counts in inverted_index.values():
        idf = 1 + math.log(1 + math.log(len(first_id_by_text) / len(counts)))
        weights = {
            doc_id: (1 + math.log(count)) * idf for doc_id, count in counts.items()
        }
        total_weights.update(weights)
        for a, b in combinations(counts, 2):
            overlaps[a, b] += min(weights[a], weights[b])
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= 0.8 * (total_weights[a] + total_weights[b] - overlap)
    ]
    return find_connected_components(
        texts,
        edges
        + [(doc_id, first_id_by_text[text or ""]) for doc_id, text in texts.items()],
    )


def assert_clusters_match(actual_df, texts):
    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    assert {doc_id: row[1:3] for doc_id, row in collect_by_id(actual_df).items()} == {
        doc_id: (cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in expected.items()
    }


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**56, 700).astype(np.uint64)
    a, b = rng.uniform(0.2, 9, (2, 700))
    a[600:], b[:50] = 0, 0
    collisions = weighted_samples(elements[:600], a[:600], 4000) == weighted_samples(
        elements[50:], b[50:], 4000
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def test_report_matches_brute_force(spark, sample, sample_texts):
    assert_clusters_match(queries.near_duplicates(spark, sample), sample_texts)


def test_finds_all_duplicates_across_cells(spark, either_join):
    base_text = generate_text(1, 150)
    footer = generate_text(2, 120)
    long_text = generate_text(3, 60_000)
    variants = [
        apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(150)
    ]
    derived_variants = [
        apply_random_edits(text, 1000 + seed, 1)
        for seed, text in enumerate(variants[:60])
    ]
    sliding_windows = [
        " ".join(generate_text(4, 600).split()[i : i + 200]) for i in range(0, 400, 15)
    ]
    boilerplate = [
        f"{generate_text(100 + seed, 10 + seed)} {footer}" for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "X!",
        *variants,
        *derived_variants,
        *sliding_windows,
        *boilerplate,
        long_text,
        apply_random_edits(long_text, 0, 300),
    ]
    random.Random(0).shuffle(texts)
    config = NearDedupConfig(block_bytes=100_000, cell_shingles=5000)
    assert_clusters_match(
        find_near_duplicates(make_documents_df(spark, texts), config),
        dict(enumerate(texts)),
    )


def test_texts_without_spaces_use_character_shingles(spark):
    rng, text_by_hash = random.Random(0), {}

    def generate_chinese_text(length):
        return "".join(map(chr, rng.choices(range(0x4E00, 0x9FA5), k=length))) + "。"

    while (
        hash32 := xxhash.xxh32_intdigest((text := generate_chinese_text(30)).encode())
    ) not in text_by_hash:
        text_by_hash[hash32] = text
    long_text = generate_chinese_text(3000)
    texts = [
        text,
        text_by_hash[hash32],
        long_text,
        f"{long_text[:900]}的{long_text[901:]}",
        "«Ёж» — да",
        "ёж, да",
    ]
    clusters = collect_by_id(find_near_duplicates(make_documents_df(spark, texts)))
    assert [clusters[doc_id].class_id for doc_id in range(6)] == [0, 1, 2, 2, 4, 4]


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    template = generate_text(1, 300).split()
    candidate_counts = []
    original_verify = near_dedup._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    def generate_page():
        words = template.copy()
        words[15::30] = [f"value{rng.randrange(1000)}" for _ in range(10)]
        return " ".join(words)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    texts = [generate_page() for _ in range(2000)]
    texts += [
        apply_random_edits(text, seed, 1) for seed, text in enumerate(texts[:100])
    ]
    clusters = collect_by_id(
        find_near_duplicates(
            make_documents_df(spark, texts), NearDedupConfig(cell_shingles=10_000)
        )
    )
    assert [clusters[doc_id].class_id for doc_id in range(2100)] == [
        *range(2000),
        *range(100),
    ]
    # Each page shares an LSH band with nearly all 60 cells, but a value with only 20 other pages.
    assert sum(candidate_counts) < 20 * len(texts)


def test_keeps_one_unmodified_row_per_cluster(spark, either_join):
    base_text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (5, base_text),
        (5, base_text),
        (5, apply_random_edits(base_text, 1, 1)),
        (None, apply_random_edits(base_text, 2, 1)),
        (9, base_text),
    ]
    rows += [
        (None, other_text),
        (None, other_text),
        (5, generate_text(3, 50)),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert deduped_df.exceptAll(docs_df).isEmpty()
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 2,
        None: 1,
        2: 1,
        4: 1,
    }


@pytest.mark.parametrize("texts", [[], [None, "..."]])
def test_tables_without_words(spark, texts):
    assert_clusters_match(
        find_near_duplicates(make_documents_df(spark, texts)), dict(enumerate(texts))
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (199, node) for node in range(100, 199)
    ]
    nodes_df = spark.range(210).selectExpr("id", "id AS label")
    labeled_df = relabel_by_component(
        nodes_df, spark.createDataFrame(edges, "a long, b long"), "id"
    )
    min_ids_df = labeled_df.selectExpr("id", "min(id) OVER (PARTITION BY label)")
    assert dict(min_ids_df.collect()) == find_connected_components(range(210), edges)
