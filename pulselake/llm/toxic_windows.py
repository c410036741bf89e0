"""Train the window-based toxicity classifier on labelled sentences.

Every window of a clean sentence is a negative, and the highest-scoring window of each toxic
sentence is a positive. Each pass mines the highest-scoring window of every sentence on the
cluster, then fits the model on a bounded subset of those windows.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, make_valid_utf8, xxhash64

from pulselake.llm.batches import (
    buffers,
    from_buffers,
    map_texts,
    iter_slices,
    to_struct_array,
    text_or_empty,
)
from pulselake.llm.window_kernel import (
    N_CODES,
    WindowKernel,
    WindowMachine,
    is_unpadded,
)
from pulselake.plans.reuse import checkpointed

NO_EVIDENCE_SCORE = -4.0

_COST, _DISGUISE_COST = 0.3, 0.1

# Minimum gap between clean sentence scores and the decision threshold. Positives score about 1.
_BOUNDARY_MARGIN = 0.25


@dataclass(frozen=True)
class WindowConfig:
    """Kernel, training set limits and false positive cost for the window classifier.

    The decision threshold is calibrated above the clean sentence scores, with a quarter of those
    sentences held out from the solver. Each false positive it allows must be offset by detecting
    ``false_alarm_cost`` toxic sentences that other classifiers miss.
    """

    kernel: WindowKernel = WindowKernel()
    max_positives: int = 1_000
    negatives_per_pass: int = 2_500
    landmarks: int = 384
    passes: int = 3
    false_alarm_cost: float = 10.0


def fit_window_classifier(
    sentences_df: DataFrame, missed_toxic_df: DataFrame, config: WindowConfig
) -> WindowMachine:
    """Fit a classifier on ``text`` and ``toxic``. If either class is absent, it flags nothing.

    ``missed_toxic_df`` holds the toxic sentences that no other classifier detects. Warns if these
    are the majority of toxic sentences and this classifier detects none of them either.
    """
    kernel = config.kernel
    label_counts = dict(sentences_df.groupBy(col("toxic") == 1).count().collect())
    if len(label_counts) < 2:
        return WindowMachine(
            kernel, np.empty(0, np.int64), np.empty(0), NO_EVIDENCE_SCORE
        )
    model = _fit_odds_baseline(sentences_df, kernel)
    negatives = np.zeros((1, kernel.length), np.uint8)
    train_df = sentences_df.filter("toxic = 1 OR xxhash64(text) % 4 != 0")
    for _ in range(config.passes):
        positives, hard_negatives = _mine_training_windows(train_df, model, config)[:2]
        obfuscated = model.disguised(positives)
        negatives = np.vstack([hard_negatives, negatives])
        group_sizes = [len(positives), len(obfuscated), len(negatives)]
        landmark_candidates = [
            positives[: config.landmarks // 2],
            obfuscated[: config.landmarks // 8],
            hard_negatives,
        ]
        model = WindowMachine.fit(
            kernel,
            np.vstack([positives, obfuscated, negatives]),
            np.repeat([True, True, False], group_sizes),
            np.repeat([_COST, _DISGUISE_COST, _COST], group_sizes),
            np.vstack(landmark_candidates)[: config.landmarks],
        )
    calibration_df = sentences_df.filter("toxic != 1").unionByName(missed_toxic_df)
    toxic_margins, clean_margins = _mine_training_windows(
        calibration_df, model, config
    )[2:]
    thresholds = np.maximum(clean_margins + _BOUNDARY_MARGIN, 0)
    n_missed = missed_toxic_df.count()
    recall = (toxic_margins >= thresholds[:, None]).sum(axis=1) / max(
        len(toxic_margins), 1
    )
    best_index = np.argmax(
        recall * n_missed - config.false_alarm_cost * np.arange(len(thresholds))
    )
    if recall[best_index]:
        return replace(model, bias=model.bias - thresholds[best_index])
    if 2 * n_missed > label_counts[True]:
        warnings.warn(
            "nothing tells most toxic sentences from the clean ones", stacklevel=3
        )
    # This model adds no known detections, so raise the threshold further to avoid false positives.
    return replace(model, bias=model.bias - thresholds[best_index] - _BOUNDARY_MARGIN)


def _fit_odds_baseline(sentences_df: DataFrame, kernel: WindowKernel) -> WindowMachine:
    """Fit an initial model that weights character trigrams by their toxic-to-clean log ratio."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_CODES), np.int64)
        for batch in batches:
            for batch_slice in iter_slices(buffers(batch["text"])[1]):
                symbols, offsets = kernel.symbols(batch["text"][batch_slice])
                labels = np.repeat(
                    batch["toxic"][batch_slice].to_numpy(), np.diff(offsets)
                )
                codes = next(kernel.subsequences(symbols))[0][: len(labels)]
                is_text = is_unpadded(codes)
                np.add.at(counts.ravel(), labels[is_text] * N_CODES + codes[is_text], 1)
        codes = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([codes, *counts[:, codes]], ["code", "clean", "toxic"])

    text = make_valid_utf8(text_or_empty("text"))
    label = (col("toxic") == 1).cast("int")
    labelled_df = sentences_df.select(text.alias("text"), label.alias("toxic"))
    partition_counts_df = labelled_df.mapInArrow(
        count_trigrams, "code long, clean long, toxic long"
    )
    totals = partition_counts_df.groupBy("code").sum("clean", "toxic").toArrow()
    codes, clean_counts, toxic_counts = (column.to_numpy() for column in totals.columns)
    expected_counts = clean_counts * (toxic_counts.sum() / max(clean_counts.sum(), 1))
    return WindowMachine(
        kernel,
        codes,
        np.log(np.maximum((toxic_counts + 2) / (expected_counts + 2), 1)),
        0.0,
    )


def _mine_training_windows(
    sentences_df: DataFrame, model: WindowMachine, config: WindowConfig
) -> list[np.ndarray]:
    """Collect the top window of sampled toxic sentences and of the highest-scoring clean ones.

    Returns the toxic windows, clean windows, toxic margins and clean margins, in that order.
    """

    def find_top_windows(texts: pa.Array) -> pa.Array:
        margins, windows = model.worst(*model.kernel.symbols(texts))
        offsets = np.arange(len(texts) + 1) * model.kernel.length
        return to_struct_array(
            margin=margins, window=from_buffers(windows.ravel(), offsets, pa.binary())
        )

    top_window = map_texts(
        lambda: find_top_windows, "struct<margin:double,window:binary>", "text"
    )
    scored_df = checkpointed(
        sentences_df.withColumn("found", top_window).select("toxic", "found.*")
    )
    toxic_df = (
        scored_df.filter("toxic = 1")
        .orderBy(xxhash64("window"))
        .limit(config.max_positives)
    )
    clean_df = scored_df.filter("toxic != 1").orderBy(desc("margin"), "window")
    tables = [toxic_df.toArrow(), clean_df.limit(config.negatives_per_pass).toArrow()]
    symbol_buffers = [buffers(table["window"].combine_chunks())[0] for table in tables]
    windows = [symbols.reshape(-1, model.kernel.length) for symbols in symbol_buffers]
    return [*windows, *(table["margin"].to_numpy() for table in tables)]
