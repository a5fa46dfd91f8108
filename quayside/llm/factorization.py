"""A factorisation machine over sets of hashed features.

Next to a weight for each feature, the model learns a short vector for each
one; the product of two vectors says what the pair adds when both occur.  The
sum over all pairs costs linear time: half of (the squared sum of the vectors
less the sum of their squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FeatureSets:
    """Distinct feature codes of consecutive texts, end to end, and where each text's codes start."""

    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def distinct(codes: np.ndarray, text_of: np.ndarray, texts: int) -> FeatureSets:
        """Drop repeated codes within each text; codes have 32 bits."""
        keys = np.unique((text_of.astype(np.uint64) << np.uint64(32)) | codes.astype(np.uint64))
        return FeatureSets(keys.astype(np.uint32), np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << np.uint64(32)))


@dataclass(frozen=True)
class FactorizationMachine:
    """Known feature codes in order, their weights and vectors, and the base log odds."""

    codes: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    base: float

    def probabilities(self, sets: FeatureSets) -> np.ndarray:
        """Probability of label 1 for each text; features never seen in training count for nothing."""
        rows, known = _known(self.codes, sets)
        texts = len(sets.bounds) - 1
        odds = self.base + np.bincount(rows, self.weights[known], texts)
        for factor in self.vectors.T:
            values = factor[known]
            odds += (np.bincount(rows, values, texts) ** 2 - np.bincount(rows, values ** 2, texts)) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _known(codes: np.ndarray, sets: FeatureSets) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of each occurrence of a known feature."""
    rows = np.repeat(np.arange(len(sets.bounds) - 1), np.diff(sets.bounds))
    if not len(codes):
        return rows[:0], rows[:0]
    near = np.minimum(np.searchsorted(codes, sets.codes), len(codes) - 1)
    hit = codes[near] == sets.codes
    return rows[hit], near[hit]


def telling_features(sets: FeatureSets, labels: np.ndarray, most: int, least_texts: int = 4) -> np.ndarray:
    """The codes whose share of texts differs most surely between the two labels, in order."""
    codes, at = np.unique(sets.codes, return_inverse=True)
    of_text = np.repeat(labels, np.diff(sets.bounds))
    ones = np.bincount(at, of_text, len(codes))
    zeros = np.bincount(at, 1 - of_text, len(codes))
    n1, n0 = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    share = (ones + zeros + 1) / (n1 + n0 + 2)
    sure = np.abs(ones / n1 - zeros / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    sure[ones + zeros < least_texts] = 0
    chosen = np.argsort(-sure, kind="stable")[:most]
    return np.sort(codes[chosen[sure[chosen] > 3]])


def fit_machine(sets: FeatureSets, labels: np.ndarray, features: int = 4096, factors: int = 8, epochs: int = 30,
                batch: int = 256, rate: float = 0.02, penalty: float = 1e-4, seed: int = 11) -> FactorizationMachine:
    """Fit by Adam on small batches of texts.  With one label only, or no text, the base rate is all it learns."""
    labels = labels.astype(np.float32)
    count, ones = len(labels), float(labels.sum())
    base = float(np.log((ones + 0.5) / (count - ones + 0.5)))
    codes = telling_features(sets, labels, features) if 0 < ones < count else np.zeros(0, np.uint32)
    random = np.random.default_rng(seed)
    state = np.concatenate([np.zeros((len(codes), 1)), random.normal(0, 0.01, (len(codes), factors))], 1).astype(np.float32)
    if not len(codes):
        return FactorizationMachine(codes, state[:, 0], state[:, 1:], base)
    rows, known = _known(codes, sets)
    first = np.searchsorted(rows, np.arange(count + 1))
    mean, spread, step = np.zeros_like(state), np.zeros_like(state), 0
    base_mean = base_spread = 0.0
    for _ in range(epochs):
        order = random.permutation(count)
        for start in range(0, count, batch):
            texts = order[start:start + batch]
            sizes = first[texts + 1] - first[texts]
            entries = np.repeat(first[texts] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            present = np.zeros((len(texts), len(codes)), np.float32)
            present[np.repeat(np.arange(len(texts)), sizes), known[entries]] = 1
            weights, vectors = state[:, 0], state[:, 1:]
            sums = present @ vectors
            odds = base + present @ weights + ((sums ** 2).sum(1) - present @ (vectors ** 2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[texts]) / len(texts)
            pull = present.T @ error
            slope = np.concatenate([pull[:, None], present.T @ (error[:, None] * sums) - vectors * pull[:, None]], 1)
            slope += penalty * state
            step += 1
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope ** 2 - spread)
            state -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
            base_mean += 0.1 * (error.sum() - base_mean)
            base_spread += 0.001 * (error.sum() ** 2 - base_spread)
            base -= rate * float((base_mean / (1 - 0.9 ** step)) / (np.sqrt(base_spread / (1 - 0.999 ** step)) + 1e-8))
    return FactorizationMachine(codes, state[:, 0], state[:, 1:], base)
