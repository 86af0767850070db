"""Unsupervised classes of texts, such as languages and registers, by their mix of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import features as ft
from caregap.llm import text as tx

BITS = 14


class Classes:
    """A mixture of multinomials over hashed words."""

    def __init__(self, log_word: np.ndarray, log_share: np.ndarray):
        self.log_word, self.log_share = log_word, log_share

    def _evidence(self, x: ft.Counts) -> np.ndarray:
        return self.log_share[:, None] + np.stack([np.bincount(x.text, x.count * w[x.feature], x.n_texts) for w in self.log_word])

    def assign(self, texts: pa.Array) -> np.ndarray:
        """The likeliest class of each text."""
        return self._evidence(ft.word_occurrences(texts, BITS)).argmax(axis=0)

    def shares(self, x: ft.Counts) -> np.ndarray:
        """The probability of each class, a row each, for each text."""
        share = self._evidence(x)
        share = np.exp(share - share.max(axis=0))
        return share / share.sum(axis=0)


def _word_sums(x: ft.Counts, share: np.ndarray) -> np.ndarray:
    """How often each hashed word occurs in each class."""
    return np.stack([np.bincount(x.feature, x.count * s[x.text], 1 << BITS) for s in share])


def _estimate(sums: np.ndarray, texts: np.ndarray) -> Classes:
    """Classes from their word sums and numbers of texts, smoothed by the words of all classes."""
    everything = sums.sum(axis=0) + 0.01
    counts, weight = sums + 20 * everything / everything.sum(), texts + 0.5
    return Classes(np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(weight / weight.sum()))


def fit(texts: pa.Array, n: int, rounds: int = 20, seed: int = 3) -> Classes:
    """Fit ``n`` classes to a sample, starting from texts that stand for many others."""
    x = ft.word_counts(texts, BITS)
    uniform = np.full((n, 1 << BITS), -np.log(1 << BITS))
    if not x.n_texts or not len(x.text):
        return Classes(uniform, np.full(n, -np.log(n)))
    rows = np.zeros((x.n_texts, 1 << BITS), np.float32)
    rows[x.text, x.feature] = np.sqrt(x.count)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    # Long texts tell classes apart; each next one adds the most likeness to texts that no earlier one resembles.
    long = np.argsort(-np.bincount(x.text, x.count, x.n_texts), kind="stable")[:max(n, x.n_texts // 4)]
    alike = rows @ rows[long].T
    taken, likeness = [], np.zeros((x.n_texts, 1), np.float32)
    while len(taken) < min(n, len(long)):
        taken.append(int(long[np.maximum(alike - likeness, 0).sum(axis=0).argmax()]))
        likeness = np.maximum(likeness, rows @ rows[taken[-1:]].T)
    share = np.zeros((n, x.n_texts))
    share[(rows @ rows[taken].T).argmax(axis=1), np.arange(x.n_texts)] = 1
    for _ in range(rounds):
        model = _estimate(_word_sums(x, share), share.sum(axis=1))
        share = model.shares(x)
    return model


def refit(docs: DataFrame, start: Classes, rounds: int) -> Classes:
    """Re-estimate the classes over the texts of all ``docs``. Tasks return only word sums by class."""
    n = len(start.log_share)
    for _ in range(rounds):
        model = docs.sparkSession.sparkContext.broadcast(start)

        def count(batches, model=model):
            # The last column counts texts.
            total = np.zeros((n, (1 << BITS) + 1))
            for batch in tx.slices(batches):
                x = ft.word_occurrences(batch.column("text"), BITS)
                share = model.value.shares(x)
                total[:, :-1] += _word_sums(x, share)
                total[:, -1] += share.sum(axis=1)
            at = np.flatnonzero(total.any(axis=0))
            yield tx.record(feature=at, **{f"n{k}": total[k, at] for k in range(n)})

        # As many rows as there are hashed words.
        sums = (docs.select("text").mapInArrow(count, "feature bigint, " + ", ".join(f"n{k} double" for k in range(n)))
                .groupBy("feature").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(n))).toArrow())
        total = np.zeros((n, (1 << BITS) + 1))
        total[:, sums.column("feature").to_numpy()] = np.stack([sums.column(f"n{k}").to_numpy() for k in range(n)])
        start = _estimate(total[:, :-1], total[:, -1])
    return start
