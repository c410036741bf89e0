"""Typed text spans and shared logic for the PII and secret detectors.

Both detectors generate high-recall candidate spans, score them with a model, and accept those whose
calibrated probability meets the threshold for their kind. Both also have *base* patterns, whose
matches are reported regardless of the model score.
"""

import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pulselake.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
)
from pulselake.llm.calibration import Calibration, calibrate
from pulselake.plans.reuse import checkpointed

_CANDIDATE_BATCH_SIZE = 512
_CALIBRATION_FOLDS = 3

_SPAN = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_FINDING = pa.struct(
    {
        **_SPAN,
        "is_base": pa.bool_(),
        "probability": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SCAN = pa.struct({"spans": pa.list_(_FINDING), "redacted": pa.string()})
_EXAMPLE = pa.struct({"text": pa.string(), "findings": pa.list_(pa.struct(_SPAN))})


class Span(NamedTuple):
    """A typed range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Model(Protocol):
    """Interface for models that return one logit per feature row."""

    def logits(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class Proposer:
    """Candidate generation and feature extraction for a detector.

    ``trigger`` is an RE2 prefilter that must match every text containing a base span or candidate.
    ``features`` returns one or more rows per candidate, and the highest row score is used.
    ``match_starts`` maps base spans to full-match offsets, for patterns that match preceding text.
    """

    trigger: str
    base_spans: Callable[[str], list[Span]]
    candidates: Callable[[str], Iterable[Span]]
    features: Callable[[str, Span], np.ndarray]
    match_starts: Callable[[str], Mapping[Span, int]] = lambda text: {}


@dataclass(frozen=True)
class Detector:
    """A span detector that combines a proposer with a fitted model and calibration."""

    proposer: Proposer
    model: Model
    calibration: Calibration

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the detected ``spans``, sorted by position, and the ``redacted`` text.

        Each span has ``kind``, ``start``, ``end``, ``is_base`` and the model's ``probability``,
        which is null for base spans that are not candidates. Base spans may overlap each other.
        Accepted candidates are added in descending order of probability, then length, with ties
        broken by kind and then start offset. A candidate is skipped if it is fully covered by base
        spans or overlaps a previously added candidate. Redaction replaces each group of
        overlapping spans with ``[KIND]``.

        For a base span, ``match_start`` is the start of the full pattern match, which may include
        unredacted text such as the name before an assigned value. Otherwise it equals ``start``.

        Null text is treated as empty and has no spans. Long texts are not truncated, duplicates
        get the same spans, and no other column is read or referenced.
        """
        return map_texts(
            lambda: self._scan, from_arrow_type(_SCAN).simpleString(), text
        )

    def _scan(self, texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, self.proposer.trigger)
        matched_texts = texts.filter(prefilter_mask).to_pylist()
        # Discard rejected candidates: numeric tables yield far more candidates than characters.
        base = [dict.fromkeys(self.proposer.base_spans(text)) for text in matched_texts]
        accepted = [{} for _ in matched_texts]
        for row, span, logit in _score_candidates(
            self.proposer, self.model, matched_texts
        ):
            probability = self.calibration.probability(logit)
            if span in base[row]:
                base[row][span] = probability
            elif probability >= self.calibration.threshold(span.kind):
                accepted[row][span] = probability
        match_starts = [
            self.proposer.match_starts(text) if base_spans else {}
            for text, base_spans in zip(matched_texts, base)
        ]
        findings = list(map(_select_spans, matched_texts, base, accepted, match_starts))
        counts = np.zeros(len(texts), np.int64)
        counts[prefilter_mask.to_numpy(zero_copy_only=False)] = list(map(len, findings))
        spans = pa.array([finding for group in findings for finding in group], _FINDING)
        redacted = pa.array(map(_redact, matched_texts, findings), texts.type)
        return to_struct_array(
            spans=to_list_array(spans, lengths_to_offsets(counts)),
            redacted=pc.replace_with_mask(texts, prefilter_mask, redacted),
        )


def fit_detector(
    examples: DataFrame,
    proposer: Proposer,
    fit_model: Callable[[np.ndarray, np.ndarray], Model],
    min_recall: float,
    max_training_rows: int,
) -> Detector:
    """Fit and calibrate a detector on any number of texts with ground-truth ``findings``.

    ``findings`` is an array of (``kind``, ``start``, ``end``) structs, with null treated as empty.
    A candidate is positive if it exactly matches a finding. Texts are split by hash: two thirds
    supply up to ``max_training_rows`` feature rows for training, and all candidates from the
    held-out third are used for calibration. Raises ``ValueError`` unless the training set has both
    positive and negative candidates.
    """
    findings = transform(
        coalesce("findings", array()),
        lambda finding: struct(*(finding[name].alias(name) for name in _SPAN)),
    )
    examples = checkpointed(examples.select("text", findings.alias("findings")))
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0

    def extract_features(texts: Sequence[str]) -> Iterator[tuple]:
        for row, text in enumerate(texts):
            for span in proposer.candidates(text):
                yield from (
                    (row, span, values.tolist())
                    for values in proposer.features(text, span)
                )

    training_set = (
        _label_candidates(
            examples.where(~is_held_out), extract_features, pa.list_(pa.float32())
        )
        .orderBy(xxhash64("value", "is_true"))
        .limit(max_training_rows)
        .toArrow()
    )
    labels = training_set["is_true"].to_numpy()
    if labels.all() or not labels.any():
        raise ValueError("the examples need both true and false candidates")
    features = (
        training_set["value"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    model = fit_model(features, labels)
    scored = _label_candidates(
        examples.where(is_held_out),
        lambda texts: _score_candidates(proposer, model, texts),
        pa.float64(),
    )
    return Detector(
        proposer,
        model,
        calibrate(scored.withColumnRenamed("value", "logit"), min_recall),
    )


def generate_examples(
    spark: SparkSession,
    factory: Callable[[random.Random], tuple[str, list[Span]]],
    seeds: range,
) -> DataFrame:
    """Generate one labelled text per seed, using the input schema of ``fit_detector``."""

    @arrow_udf(from_arrow_type(_EXAMPLE))
    def generate_batch(seed_batch: pa.Array) -> pa.Array:
        return pa.array(
            [factory(random.Random(seed)) for seed in seed_batch.to_pylist()], _EXAMPLE
        )

    seeds_df = spark.range(seeds.start, seeds.stop, seeds.step)
    return seeds_df.select(generate_batch("id").alias("example")).select("example.*")


def _score_candidates(
    proposer: Proposer, model: Model, texts: Sequence[str]
) -> Iterator[tuple]:
    """Yield (text index, span, logit) for every candidate."""
    candidates = (
        (row, span)
        for row, text in enumerate(texts)
        for span in proposer.candidates(text)
    )
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        features = [proposer.features(texts[row], span) for row, span in batch]
        starts = lengths_to_offsets(list(map(len, features)))[:-1]
        logits = np.maximum.reduceat(model.logits(np.concatenate(features)), starts)
        yield from (
            (*candidate, logit) for candidate, logit in zip(batch, logits.tolist())
        )


def _select_spans(
    text: str,
    base: dict[Span, float | None],
    accepted: dict[Span, float],
    match_starts: Mapping[Span, int],
) -> list[tuple]:
    """Return base spans plus accepted spans that add coverage, chosen greedily by probability."""
    findings = [
        (*span, True, base[span], match_starts.get(span, span.start)) for span in base
    ]
    base_mask, selected_mask = np.zeros((2, len(text)), bool)
    for span in base:
        base_mask[span.start : span.end] = True
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span.start - span.end, span)
    ):
        span_slice = slice(span.start, span.end)
        if not base_mask[span_slice].all() and not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            findings.append((*span, False, accepted[span], span.start))
    return sorted(findings, key=lambda finding: finding[1:3])


def _label_candidates(
    examples: DataFrame,
    extract: Callable[[Sequence[str]], Iterator[tuple]],
    dtype: pa.DataType,
) -> DataFrame:
    """Label the candidates from ``extract``, returning ``kind``, ``is_true`` and ``value``."""
    result_type = pa.list_(
        pa.struct({"kind": pa.string(), "is_true": pa.bool_(), "value": dtype})
    )

    def label_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        ground_truth = [
            {Span(**finding) for finding in group} for group in findings.to_pylist()
        ]
        rows = [[] for _ in ground_truth]
        for row, span, value in extract(texts.to_pylist()):
            rows[row].append((span.kind, span in ground_truth[row], value))
        return pa.array(rows, result_type)

    rows = map_texts(
        lambda: label_batch,
        from_arrow_type(result_type).simpleString(),
        "text",
        col("findings"),
    )
    return examples.select(rows.alias("rows")).select(inline("rows"))


def _redact(text: str, findings: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
