"""Quality scores by voting of the nearest labelled documents in a latent-semantic space.

How a text is written (kinds of characters in a row, word lengths, repeated words) is counted over its whole length,
weighted by rarity and projected on the leading singular vectors of a labelled sample. Every document is compared
with every labelled vector by exact cosine products, block after block, and its nearest neighbours vote with weights
that grow with similarity.

The sample has a bounded size, so its vectors can be sent to every task. Null and empty texts are votes of their own:
they get the sample's share of label 1. Nothing but the text is an input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import features as ft
from caregap.llm import text as tx

BITS = 11
#: Documents compared at once.
BLOCK = 1024


@dataclass
class Neighbours:
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    label: np.ndarray
    k: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        x = _weighted(ft.style_counts(texts, BITS), self.rarity) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), float(self.label.mean()) if len(self.label) else 0.5)
        if not len(self.label):
            return out
        for i in range(0, len(texts), BLOCK):
            x = self.embed(texts.slice(i, BLOCK))
            cosine = x @ self.vectors.T
            near = np.argpartition(-cosine, self.k - 1, axis=1)[:, :self.k]
            weight = np.exp(20 * (np.take_along_axis(cosine, near, 1) - 1)) + 1e-9
            vote = (weight * self.label[near]).sum(1) / weight.sum(1)
            known = np.linalg.norm(x, axis=1) > 0
            out[i:i + BLOCK][known] = vote[known]
        return np.clip(out, 0, 1)


def _weighted(x: ft.Counts, rarity: np.ndarray) -> np.ndarray:
    """Dense rows of log counts times rarity, each of length 1."""
    out = np.zeros((x.n_texts, 1 << BITS), np.float32)
    out[x.text, x.feature] = np.log1p(x.count) * rarity[x.feature]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(good: pa.Array, poor: pa.Array, dimensions: int = 64, k: int = 15) -> Neighbours:
    texts = pa.concat_arrays([good, poor])
    label = np.repeat([1.0, 0.0], [len(good), len(poor)]).astype(np.float32)
    if not len(texts):
        return Neighbours(np.zeros(1 << BITS, np.float32), np.zeros((1 << BITS, 1), np.float32), np.zeros((0, 1), np.float32), label, k)
    x = ft.style_counts(texts, BITS)
    rarity = np.log1p(len(texts) / (1 + np.bincount(x.feature, minlength=1 << BITS))).astype(np.float32)
    rows = _weighted(x, rarity)
    _, axes = np.linalg.eigh(rows.T @ rows)
    model = Neighbours(rarity, np.ascontiguousarray(axes[:, -dimensions:], np.float32), np.zeros(0), label, min(k, len(texts)))
    model.vectors = np.concatenate([model.embed(texts.slice(i, BLOCK)) for i in range(0, len(texts), BLOCK)])
    return model


def train(docs: DataFrame, labels: DataFrame, each: int = 2000) -> Neighbours:
    """Fit on at most ``each`` documents of either label."""
    return fit(*(ft.collect_texts(ft.labelled_sample(docs, labels, "quality", y, each)) for y in (1, 0)))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 (higher: more likely good) and predicted."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    return tx.map_texts(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (~ft.learnable()).alias("held_out"), "text"),
        lambda b: tx.record(doc_id=b.column("doc_id"), held_out=b.column("held_out"), score=model.value.score(b.column("text"))),
        "doc_id bigint, held_out boolean, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
