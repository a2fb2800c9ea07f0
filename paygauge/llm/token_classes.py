"""Cluster tokens by the tokens that precede them, so that predicting a class leaves little uncertainty within it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paygauge.llm.batches import RaggedArray

# Number of most frequent tokens given their own row (next token) and column (previous token). Others are grouped by kind.
_FOLLOWERS, _LEADERS = 2048, 512
_ROUNDS = 4
_PRIOR_PAIR_COUNT = 20


@dataclass(frozen=True)
class BigramTableLayout:
    """Maps each token to its row and column in a bounded-size bigram count table."""

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def for_tokens(cls, counts: np.ndarray, kinds: np.ndarray) -> BigramTableLayout:
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        buckets_by_axis = (
            np.where((ranks < size) & (counts > 0), ranks, size + kinds)
            for size in (_FOLLOWERS, _LEADERS)
        )
        return cls(
            *(np.unique(buckets, return_inverse=True)[1] for buckets in buckets_by_axis)
        )

    @property
    def shape(self) -> tuple[int, int]:
        return int(self.rows.max()) + 1, int(self.columns.max()) + 1

    def count(self, documents: RaggedArray) -> np.ndarray:
        """Return flattened bigram counts, with the boundary token (the last id) before and after each document."""
        tokens = np.insert(documents.values, documents.offsets, len(self.rows) - 1)
        flat_indices = (self.rows * self.shape[1]).take(tokens[1:]) + self.columns.take(
            tokens[:-1]
        )
        return np.bincount(flat_indices, minlength=np.prod(self.shape))

    def classes(self, bigram_counts: np.ndarray, num_classes: int) -> np.ndarray:
        """Assign each token a class using k-means with Kullback-Leibler divergence. Each new class is seeded with the
        row that fits its current class worst."""
        bigram_counts = bigram_counts.reshape(self.shape)
        prior = (
            _PRIOR_PAIR_COUNT
            * (bigram_counts.sum(axis=0) + 1)
            / (bigram_counts.sum() + self.shape[1])
        )

        def to_log_probs(counts: np.ndarray) -> np.ndarray:
            return np.log(
                (counts + prior)
                / (counts.sum(axis=1, keepdims=True) + _PRIOR_PAIR_COUNT)
            )

        singleton_log_likelihoods = (bigram_counts * to_log_probs(bigram_counts)).sum(
            axis=1
        )
        labels = np.zeros(len(bigram_counts), np.intp)
        for k in range(1, num_classes + 1):
            for _ in range(_ROUNDS if k == num_classes else 1):
                log_likelihoods = (
                    bigram_counts
                    @ to_log_probs((np.arange(k)[:, None] == labels) @ bigram_counts).T
                )
                labels = log_likelihoods.argmax(axis=1)
            if k < num_classes:
                labels[
                    (singleton_log_likelihoods - log_likelihoods.max(axis=1)).argmax()
                ] = k
        return labels[self.rows]
