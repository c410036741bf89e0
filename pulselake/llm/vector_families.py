"""Detect large clusters of near-duplicate vectors, even if they are a tiny fraction of a table.

Vectors within half the threshold angle of a centroid all meet the similarity threshold with each
other, so they need no pairwise comparison. A uniform sample would only reveal clusters that make up
a fixed fraction of the table. Instead, random hyperplanes partition the space into more *cells*
(LSH buckets) than there are vectors, vectors are counted per cell, and centroids are fitted on
samples from the densest cells. Each pass excludes the clusters already found, so that a dominant
cluster cannot mask the others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, pmod, xxhash64

from pulselake.llm.lookup import materialize
from pulselake.llm.vectors import (
    as_matrix,
    iter_matrix_batches,
    group_indices_by_length,
    unit_vectors,
)

# Well above cosine rounding error, so that no pair within a cluster falls below the threshold.
_MARGIN = 1e-9

# Hyperplanes also split clusters, but the densest cell usually keeps 1 / _CLUSTER_PARTS of one.
_CLUSTER_PARTS = 8
_MIN_SAMPLES_PER_CELL = 8
_MIN_WITNESSES = 3


@dataclass(frozen=True)
class VectorClusters:
    """Cluster centroids keyed by dimension, and the cosine similarity threshold between members."""

    threshold: float
    centres: dict[int, np.ndarray] = field(default_factory=dict)

    def labels(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return a negative cluster id for each unit vector, or zero if it is unassigned."""
        count, dim = unit_vecs.shape
        if dim not in self.centres:
            return np.zeros(count, np.int64)
        cosines = unit_vecs @ self.centres[dim].T
        is_member = cosines.max(axis=1) >= self._least_cosine()
        return np.where(is_member, -(dim << 32 | cosines.argmax(axis=1)), 0)

    def extended(self, sample: pa.Array) -> Self | None:
        """Return a copy that adds the clusters in an unassigned sample, or None if it has none."""
        centroids, is_extended = dict(self.centres), False
        for indices in group_indices_by_length(sample):
            unit_vecs = unit_vectors(as_matrix(sample.take(indices)))
            if new_centroids := list(self._centres_among(unit_vecs)):
                centroids[unit_vecs.shape[1]] = np.array(
                    [*centroids.get(unit_vecs.shape[1], ()), *new_centroids]
                )
                is_extended = True
        return VectorClusters(self.threshold, centroids) if is_extended else None

    def _centres_among(self, unit_vecs: np.ndarray) -> Iterator[np.ndarray]:
        is_neighbour = unit_vecs @ unit_vecs.T >= self.threshold
        is_unassigned = np.ones(len(unit_vecs), bool)
        for leader in np.argsort(-is_neighbour.sum(axis=1)):
            neighbours = np.flatnonzero(is_neighbour[leader] & is_unassigned)
            if len(neighbours) >= _MIN_WITNESSES:
                is_unassigned[neighbours] = False
                (centroid,) = unit_vectors(
                    unit_vecs[neighbours].mean(axis=0, keepdims=True)
                )
                if (
                    np.sum(unit_vecs[neighbours] @ centroid >= self._least_cosine())
                    >= _MIN_WITNESSES
                ):
                    yield centroid

    def _least_cosine(self) -> float:
        return math.cos(math.acos(self.threshold) / 2) + _MARGIN


def find_clusters(
    nodes: DataFrame,
    n_nodes: int,
    threshold: float,
    family_vectors: int,
    sample_size: int,
    passes: int,
    seed: int = 0,
) -> VectorClusters:
    """Find clusters of roughly ``family_vectors`` or more vectors in ``nodes``, largest first.

    ``nodes`` has ``n_nodes`` rows, each with a unique ``node`` and a finite, non-zero ``vector``.
    Runs at most ``passes`` passes. Each scans all rows, shuffles one number per row, and fits on at
    most ``2 * sample_size`` vectors. An empty table yields no clusters.
    """
    nodes = nodes.select("node", "vector")
    clusters = VectorClusters(threshold)
    n_bits = n_nodes.bit_length() + 2
    for pass_index in range(passes):
        assign_cells = partial(_assign_cells, clusters, n_bits, (seed, pass_index))
        cells = materialize(nodes.mapInArrow(assign_cells, "node long, cell long"))
        dense_cells = (
            cells.groupBy("cell")
            .count()
            .filter(
                col("count") >= max(family_vectors / _CLUSTER_PARTS, _MIN_WITNESSES)
            )
            .orderBy(desc("count"), "cell")
            .limit(sample_size // _MIN_SAMPLES_PER_CELL)
            .toArrow()
        )
        if not len(dense_cells):
            break
        sampled_nodes = (
            cells.join(
                broadcast(nodes.sparkSession.createDataFrame(dense_cells)), "cell"
            )
            .filter(pmod(xxhash64("node"), "count") < sample_size // len(dense_cells))
            .limit(2 * sample_size)
        )
        sample = (
            nodes.join(broadcast(sampled_nodes), "node", "left_semi")
            .select("vector")
            .toArrow()
        )
        if not (extended := clusters.extended(sample["vector"].combine_chunks())):
            break
        clusters = extended
    return clusters


def _assign_cells(
    known_clusters: VectorClusters,
    n_bits: int,
    seed: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign an LSH cell to each vector that is not in a known cluster."""

    @cache
    def get_hyperplanes(dim: int) -> np.ndarray:
        return np.random.default_rng([*seed, dim]).standard_normal((dim, n_bits))

    for batch, vectors in iter_matrix_batches(batches):
        unit_vecs = unit_vectors(vectors)
        cells = (unit_vecs @ get_hyperplanes(unit_vecs.shape[1]) >= 0) @ (
            1 << np.arange(n_bits)
        )
        assignments = pa.record_batch({"node": batch["node"], "cell": cells})
        yield assignments.filter(known_clusters.labels(unit_vecs) == 0)
