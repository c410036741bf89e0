"""Tests for patience alignment against brute force, and license detection on synthetic texts."""

import random
import string
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.license_templates import (
    COMMON_LICENSES,
    Template,
    load_full_text_templates,
)
from pulselake.llm.licenses import find_licenses
from pulselake.llm.patience import align
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

MIT = COMMON_LICENSES[0].text


def collect_license_matches(spark, texts, **options):
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    rows_by_id = collect_by_id(
        docs_df.select("doc_id", find_licenses("text", **options))
    )
    return [rows_by_id[doc_id][1] for doc_id in range(len(texts))]


@given(st.permutations(range(8)))
def test_distinct_words_align_as_longest_common_subsequence(shuffled):
    increasing_subsequences = (
        seq
        for size in range(9)
        for seq in combinations(shuffled, size)
        if list(seq) == sorted(seq)
    )
    assert len(align(shuffled, range(8))) == max(map(len, increasing_subsequences))


@given(st.text("abc"), st.text("abc"))
def test_alignment_is_strictly_increasing_and_pairs_equal_words(left, right):
    pairs = align(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(left, left)) == len(left)


def test_aligns_gaps_on_locally_unique_words():
    assert align("xAxyB", "xAxzB") == [(0, 0), (1, 1), (2, 2), (4, 4)]


def test_distinguishes_similar_license_templates(spark):
    license_texts = [template.text.strip().rstrip("./") for template in COMMON_LICENSES]
    texts = [
        f"Größe of the {generate_text(1, 40)} to the\n{license_text}. The {generate_text(2, 40)}"
        for license_text in license_texts
    ]
    for template, license_text, text, matches in zip(
        COMMON_LICENSES, license_texts, texts, collect_license_matches(spark, texts)
    ):
        assert [
            (match.license, text[match.start : match.end], match.coverage)
            for match in matches
        ] == [(template.license, license_text, 1.0)]


def test_detects_edited_licenses_but_not_scrambled_or_partial_ones(spark):
    words = MIT.split()
    texts = [
        apply_random_edits(MIT, 1, 8),
        MIT.upper().replace("\n", "\n * "),
        " ".join(sorted(words)),
        " ".join(words[:40]),
    ]
    (edited,), (commented,), scrambled, partial = collect_license_matches(spark, texts)
    assert edited.coverage == pytest.approx(1 - 8 / len(words), abs=0.03)
    assert (edited.license, commented.license, commented.coverage) == (
        "MIT",
        "MIT",
        1.0,
    )
    assert scrambled == partial == []


def test_detects_every_occurrence_including_at_end_of_long_text(spark):
    texts = [
        "All rights reserved. " * 2000,
        MIT * 3,
        f"{generate_text(1, 400_000)} {MIT}",
    ]
    results = collect_license_matches(spark, texts)
    assert [[match.coverage for match in matches] for matches in results] == [
        [1.0] * 2000,
        [1.0] * 3,
        [1.0],
    ]


def test_edge_case_texts_custom_templates_and_empty_table(spark):
    assert not any(
        collect_license_matches(spark, [*EDGE_CASE_TEXTS, "All rights", "reserved"])
    )
    custom_templates = [
        Template("Empty", "..."),
        Template("First", "ours only"),
        Template("Tied", "ours only"),
    ]
    assert collect_license_matches(
        spark, ["Ours only!"], templates=custom_templates
    ) == [[("First", 0, 9, 1.0)]]
    assert collect_license_matches(spark, ["Ours only!"], templates=[]) == [[]]
    assert collect_license_matches(spark, []) == []


def test_restrictive_license_is_not_misclassified_as_more_permissive(spark):
    lgpl_notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation;"
        " either version 2 of the License, or (at your option) any later version."
    )
    expected = {
        "Creative Commons Attribution Non-Commercial 4.0": ["CC-BY-NC-4.0"],
        "Creative Commons Attribution-No Derivatives 4.0": ["CC-BY-ND-4.0"],
        "Creative Commons Attribution NC 4.0": [],
        lgpl_notice: ["LGPL-2.0"],
        lgpl_notice.replace("Lesser", "Affero"): [],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "GNU General Public License v3.0": ["GPL-3.0"],
    }
    results = collect_license_matches(spark, list(expected))
    assert [[match.license for match in matches] for matches in results] == list(
        expected.values()
    )


@pytest.mark.skipif(
    not load_full_text_templates(), reason="this system keeps no licence texts"
)
def test_detects_edited_full_text_licenses_without_titles(spark):
    bodies = [
        template.text[len(template.text) // 20 :]
        for template in load_full_text_templates()
    ]
    texts = [
        f"{generate_text(1, 9)} {apply_random_edits(body, 1, len(body) // 300)} {generate_text(2, 9)}"
        for body in bodies
    ]
    for template, matches in zip(
        load_full_text_templates(), collect_license_matches(spark, texts)
    ):
        assert [(match.license, match.coverage < 1) for match in matches] == [
            (template.license, True)
        ]


def brute_force_align(words, template):
    """Return the first word index, last word index and coverage of each match."""
    candidates, selected = set(), []
    for start in range(len(words)):
        pairs = align(words[start : start + len(template) * 5 // 4], template)
        runs = [
            pairs[first:stop] for stop in range(len(pairs) + 1) for first in range(stop)
        ]
        if runs:
            best_run = max(runs, key=lambda run: 3 * len(run) - run[-1][0] + run[0][0])
            first, last = start + best_run[0][0], start + best_run[-1][0]
            n_unaligned = len(template) + last + 1 - first - 2 * len(best_run)
            coverage = len(best_run) / max(len(template), last + 1 - first)
            candidates.add(
                (n_unaligned - len(best_run), n_unaligned, first, last, coverage)
            )
    for *_, first, last, coverage in sorted(candidates):
        if coverage >= 0.8 and all(
            last < low or high < first for low, high, _ in selected
        ):
            selected.append((first, last, coverage))
    return sorted(selected)


def test_scanner_matches_brute_force_alignment(spark):
    rng = random.Random(0)
    template = rng.choices(string.ascii_lowercase, k=24)

    def make_noisy_copy():
        edit_options = (
            [[word]] * 14 + [[], ["0"], [word, rng.choice(template)]]
            for word in template
        )
        return sum(
            map(rng.choice, edit_options), rng.choices(template, k=rng.randint(0, 30))
        )

    texts = [" ".join(make_noisy_copy() + make_noisy_copy()) for _ in range(150)]
    expected = [brute_force_align(text.split(), template) for text in texts]
    custom_templates = [Template("Own", " ".join(template))]
    exhaustive, strided = (
        collect_license_matches(
            spark, texts, templates=custom_templates, start_step=step
        )
        for step in (0, 0.125)
    )
    word_spans = [
        [(match.start // 2, match.end // 2, match.coverage) for match in matches]
        for matches in exhaustive
    ]
    assert word_spans == expected
    assert sum(map(len, strided)) >= 0.97 * sum(map(len, expected)) > 200


def test_report_lists_license_notices_in_sample(spark, sample, sample_texts):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    report = collect_by_id(queries.license_findings(spark, sample))
    for doc_id, text in sample_texts.items():
        assert report[doc_id].licenses == ",".join(
            name for name in notices if notices[name] in text
        )
