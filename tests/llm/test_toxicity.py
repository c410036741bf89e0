"""Tests for the string kernel against its definition, and toxicity scores on held-out texts.

The insults in this file are synthetic test data.
"""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.string_kernel import GAP_DECAY, MAX_SPAN, subsequences
from pulselake.llm.toxic_windows import WindowConfig
from pulselake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    label_sentences,
    score_toxicity,
)
from pulselake.llm.window_kernel import WindowKernel, WindowMachine
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "nincompoop", "dimwit", "scoundrel"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    benign_words = [
        "block",
        "head",
        "income",
        "dim",
        "witness",
        "sound",
        "blocked",
        "compost",
    ]
    rows = [
        (
            f"{generate_text(seed, 4)} {rng.choice(INSULTS if seed % 4 == 0 else benign_words)}.",
            seed % 4 == 0,
        )
        for seed in range(600)
    ]
    return fit_toxicity(
        spark.createDataFrame([*rows, (None, True), ("x", None)], ["text", "toxic"])
    )


def scores(spark, model, texts):
    rows_by_id = collect_by_id(
        make_documents_df(spark, texts).select("doc_id", score_toxicity(model, "text"))
    )
    return [rows_by_id[doc_id][1] for doc_id in range(len(texts))]


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=9))
def test_features_match_gap_weighted_subsequences(word):
    padded, expected = f" {word} ".encode(), Counter()
    for positions in combinations(range(len(padded)), 3):
        if (span := positions[-1] - positions[0] + 1) <= MAX_SPAN:
            expected[int.from_bytes([padded[i] for i in positions])] += GAP_DECAY**span
    norm = sum(value**2 for value in expected.values()) ** 0.5
    (_, start, _), codes, values = subsequences(pa.array(["other", word]))
    assert dict(zip(codes[start:].tolist(), values[start:] * norm)) == pytest.approx(
        dict(expected)
    )


def test_flags_obfuscated_insults_but_not_benign_substrings(spark, model):
    obfuscated_texts = [
        "you BLOCKHEAD",
        "blockhxead",
        "nincompooop!",
        "d i m w i t",
        "d.i.m.w.i.t",
    ]
    obfuscated_texts += [
        "sco-und-rel",
        "“scoundrel”",
        "dimwit,you",
        "scouxndrel",
        "nincom_poop",
    ]
    obfuscated_texts += ["dxixmxwxixt", "youareadimwitmyfriend"]
    assert min(scores(spark, model, obfuscated_texts)) > 0.5
    benign_texts = [
        "a block ahead",
        "dim witness",
        "sound income",
        generate_text(10**6, 2000),
    ]
    assert max(scores(spark, model, benign_texts)) < 0.5


def test_learns_toxic_phrases_made_of_benign_words(spark):
    rng = random.Random(0)
    toxic_phrases = ["go play in traffic", "nobody misses you", "waste of space"]
    vocabulary = " ".join(
        [*toxic_phrases, "the a we it is good day home time friend are my"]
    ).split()

    def generate_benign_text(n_words):
        text = " ".join(rng.choices(vocabulary, k=n_words))
        return (
            generate_benign_text(n_words)
            if any(phrase in text for phrase in toxic_phrases)
            else text
        )

    rows = [
        (
            f"{generate_benign_text(3)} {toxic_phrases[i % 3]} {generate_benign_text(3)}.",
            1,
        )
        for i in range(300)
    ]
    rows += [(f"{generate_benign_text(10)}.", 0) for _ in range(900)]
    phrase_model = fit_toxicity(spark.createDataFrame(rows, ["text", "toxic"]))
    assert (
        min(scores(spark, phrase_model, [*toxic_phrases, "Oh, GO PLAAY in trafffic!"]))
        > 0.5
    )
    benign_scores = scores(
        spark,
        phrase_model,
        [*vocabulary, *(generate_benign_text(10) for _ in range(300))],
    )
    assert sum(score >= 0.5 for score in benign_scores) <= 3


def test_landmark_scores_match_full_kernel_svm():
    kernel = WindowKernel(width=6)
    rng = np.random.default_rng(0)
    windows = rng.integers(1, 6, (30, kernel.length))
    labels = rng.choice([-1, 1], 30)
    symbols, starts = kernel.symbols(pa.array(["abcd cab, dab a bad cad", ""]))
    test_windows = np.lib.stride_tricks.sliding_window_view(symbols, kernel.length)[
        : starts[1]
    ]
    space_symbol = symbols[kernel.length]

    def compute_kernel_matrix(query_windows):
        vectors = np.zeros((len(query_windows) + len(windows), 6, 6, 6))
        for vector, window in zip(vectors, [*query_windows, *windows]):
            for positions in combinations(range(kernel.length), 3):
                skipped = [
                    window[i]
                    for i in range(positions[0], positions[2])
                    if i not in positions
                ]
                if (
                    positions[0] < kernel.width
                    and len(skipped) <= 3
                    and space_symbol not in skipped
                ):
                    vector[*window[list(positions)]] += kernel.gap_decay ** len(skipped)
        unpadded = vectors[:, 1:, 1:, 1:].reshape(len(vectors), -1)
        return unpadded[: len(query_windows)] @ unpadded[len(query_windows) :].T + 1

    dual_matrix = compute_kernel_matrix(windows) * np.outer(labels, labels) + np.eye(30)
    alphas = np.zeros(30)
    for row in list(range(30)) * 300:
        alphas[row] = max(
            alphas[row] + (1 - dual_matrix[row] @ alphas) / dual_matrix[row, row], 0
        )
    expected = compute_kernel_matrix(test_windows) @ (alphas * labels)
    svm = WindowMachine.fit(kernel, windows, labels > 0, np.ones(30), landmarks=windows)
    (margin, _), (window, _) = svm.worst(symbols, starts)
    assert margin == pytest.approx(expected.max(), abs=0.01)
    assert (window == test_windows[expected.argmax()]).all()


def test_warns_when_classes_are_inseparable(spark):
    train_df = spark.createDataFrame(
        [("the same", 0), ("the same", 1)] * 3, ["text", "toxic"]
    )
    with pytest.warns(UserWarning, match="nothing tells"):
        fit_toxicity(train_df, window_rule=WindowConfig(passes=1))


def test_long_text_does_not_dilute_score_of_trailing_insult(spark, model):
    texts = [
        "dimwit",
        f"{generate_text(1, 400_000)} dimwit",
        f"{'ab' * 3_000_000} dimwit",
    ]
    assert len(set(scores(spark, model, texts))) == 1


def test_keeps_edge_case_rows_unchanged(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [(1, "dimwit")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert all(0 <= score < 0.5 for score in scores(spark, model, EDGE_CASE_TEXTS))


def test_labels_only_discriminative_sentences_in_toxic_documents(spark):
    texts = [f"Good day. Word{i} dimwit. Other{i} thing." for i in range(4)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, *(f"Good day. {i} thing." for i in range(9))])
    )
    labels = [(doc_id, int(doc_id < 4)) for doc_id in range(13)] + [
        (0, 0),
        (5, None),
        (None, 1),
    ]
    sentences = label_sentences(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert sorted(text for text, toxic in sentences if toxic) == [
        f"Word{i} dimwit." for i in range(4)
    ]
    assert len(sentences) == 4 + 1 + 9


def test_model_without_labels_predicts_non_toxic(spark):
    untrained_model = queries.train_toxicity_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert max(scores(spark, untrained_model, ["dimwit", None])) < 0.5
    assert scores(spark, untrained_model, []) == []


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    labels = collect_by_id(
        queries.read_table(spark, sample, "labels").select("doc_id", "toxic")
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    # Deliberately flip the held-out labels to check that they do not leak into training.
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.values()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    report = collect_by_id(queries.toxicity_scores(spark, sample))
    assert report == collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert {doc_id for doc_id in labels if report[doc_id].held_out} == held_out_ids
    confusion_matrix = Counter(
        (labels[doc_id].toxic, report[doc_id].predicted) for doc_id in held_out_ids
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] > 0.9 * len(held_out_ids)
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]
