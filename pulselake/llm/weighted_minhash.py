"""Weighted MinHash signatures and LSH band keys using improved consistent weighted sampling.

Based on Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010): two
weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

import numpy as np

_ELEMENT_BATCH_SIZE = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw ``n_samples`` from a weighted set, each a hash of the sampled element and its level."""
    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    columns = np.arange(n_samples)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        u1, u2, u3, u4, beta = _uniforms(elements[batch], n_samples)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_rows = log_a.argmin(axis=0)
        candidates = mix64(elements[batch][min_rows]) + level[min_rows, columns].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(log_a[min_rows, columns] < min_log_a, candidates, samples)
        min_log_a = np.minimum(log_a[min_rows, columns], min_log_a)
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of samples to a signed 64-bit key, salted so that keys differ across bands."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in samples.reshape(-1, n_bands):
        keys = mix64(keys) + row
    return keys.view(np.int64)


def _uniforms(elements: np.ndarray, n_samples: int) -> np.ndarray:
    """Generate five uniform values in (0, 1) per (element, sample), seeded only by that pair."""
    streams = mix64(np.arange(1, 5 * n_samples // 4 + 2, dtype=np.uint64))
    bits = mix64(elements[:, None] + streams).view(np.uint16)[:, : 5 * n_samples]
    uniforms = (
        bits.reshape(-1, 5, n_samples).transpose(1, 0, 2).astype(np.float32, order="C")
    )
    uniforms += 0.5
    uniforms *= 2.0**-16
    return uniforms
