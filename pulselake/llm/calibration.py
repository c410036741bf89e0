"""Calibrate model scores to probabilities and select thresholds that meet a target recall."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, greatest, least, lit

_BINS_PER_LOGIT = 20
_MAX_LOGIT = 50


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters and a probability threshold for each kind."""

    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, logit: float) -> float:
        """Return the calibrated probability that a candidate with this logit is positive."""
        return (1 + math.tanh((self.slope * logit + self.intercept) / 2)) / 2

    def threshold(self, kind: str) -> float:
        """Return the threshold for ``kind``: 0.5, or lower if needed to meet the target recall."""
        return self.thresholds.get(kind, 0.5)


def calibrate(scored_df: DataFrame, min_recall: float) -> Calibration:
    """Fit Platt scaling and thresholds on all rows, using ``kind``, ``logit`` and ``is_true``.

    The rows must be held out from model training. Only a fixed-size histogram per kind is
    collected to the driver. Each kind gets the highest threshold, capped at 0.5, that achieves a
    recall of at least ``min_recall``.
    """
    clipped_logit = greatest(lit(-_MAX_LOGIT), least("logit", lit(_MAX_LOGIT)))
    lower_edge = floor(clipped_logit * _BINS_PER_LOGIT) / _BINS_PER_LOGIT
    histogram = (
        scored_df.groupBy("kind", lower_edge.alias("logit"), "is_true")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(name, "descending") for name in ("logit", "kind", "is_true")]
    )
    kinds, logits, is_positive, counts = (
        column.to_numpy() for column in histogram.columns
    )
    calibration = Calibration(
        *_fit_platt_scaling(logits + 0.5 / _BINS_PER_LOGIT, is_positive, counts), {}
    )
    thresholds = {}
    for kind in sorted(set(kinds[is_positive])):
        mask = is_positive & (kinds == kind)
        recall = np.cumsum(counts[mask]) / counts[mask].sum()
        logit_threshold = logits[mask][np.searchsorted(recall, min_recall)]
        thresholds[kind] = min(0.5, calibration.probability(logit_threshold))
    return replace(calibration, thresholds=thresholds)


def _fit_platt_scaling(
    logits: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept to Platt's smoothed targets using Newton's method."""
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.stack([logits, np.ones(len(logits))])
    params = np.zeros(2)
    for _ in range(30):
        probs = (1 + np.tanh(params @ design / 2)) / 2
        hessian = (design * counts * probs * (1 - probs)) @ design.T + 1e-6 * np.eye(2)
        params += np.linalg.solve(hessian, design @ (counts * (targets - probs)))
    # Keep the slope positive: thresholds only preserve recall if probability rises with the logit.
    return max(float(params[0]), 1e-3), float(params[1])
