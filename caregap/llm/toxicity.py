"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear model over the words of a text, trained by non-negative positive-unlabelled learning: the risk on clean
text is the risk on unlabelled text less the share that its toxic part must have (the class prior), and is never
taken below zero. Documents labelled clean are used only to estimate that prior.

The model is fitted on samples of bounded size; every document is scored over its whole text. Null and empty texts
get the score of a text without known words. Nothing but the text is an input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import features as ft
from caregap.llm import text as tx

BITS = 20


@dataclass
class Model:
    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        x = ft.word_features(texts, BITS)
        return _sigmoid(self.bias + np.bincount(x.text, self.weight[x.feature], x.n_texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of all features present, counted in parts to bound memory."""
    parts = [ft.word_features(texts.slice(i, 500), BITS) for i in range(0, len(texts), 500)]
    return (np.concatenate([p.text.astype(np.int32) + 500 * i for i, p in enumerate(parts)] or [np.zeros(0, np.int32)]),
            np.concatenate([p.feature.astype(np.int32) for p in parts] or [np.zeros(0, np.int32)]))


def fit_pu(positive: pa.Array, unlabelled: pa.Array, prior: float, n_features: int = 4096, steps: int = 400,
           rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Train on the features most over-represented in the positive texts. Without positive texts every score is 0."""
    weight = np.zeros(1 << BITS, np.float32)
    if not len(positive) or not len(unlabelled):
        return Model(weight, -40.0)
    (pt, pf), (ut, uf) = _presence(positive), _presence(unlabelled)
    p = np.bincount(pf, minlength=1 << BITS) / len(positive)
    u = np.bincount(uf, minlength=1 << BITS) / len(unlabelled)
    lift = (p - u) / np.sqrt((p + u) / min(len(positive), len(unlabelled)) + 1e-9)
    chosen = np.sort(np.argsort(-lift, kind="stable")[:n_features])
    # A feature of one or two texts, or hardly more frequent in toxic ones, is chance.
    chosen = chosen[(lift[chosen] > 2) & (p[chosen] * len(positive) > 2.5)]
    slot = np.full(1 << BITS, -1)
    slot[chosen] = np.arange(len(chosen))
    text = np.concatenate([pt, ut + len(positive)])
    feature = slot[np.concatenate([pf, uf])]
    text, feature = text[feature >= 0], feature[feature >= 0]
    n, is_positive = len(positive) + len(unlabelled), np.arange(len(positive) + len(unlabelled)) < len(positive)
    w, b = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        s = _sigmoid(b + np.bincount(text, w[feature], n))
        # With the logistic loss: how the loss of calling a text toxic, or clean, changes with its margin.
        as_toxic, as_clean = s - 1, s
        clean_loss = -np.log(np.clip(1 - s, 1e-12, 1))
        clean_risk = clean_loss[~is_positive].mean() - prior * clean_loss[is_positive].mean()
        slope = np.where(is_positive, -prior * as_clean / len(positive), as_clean / len(unlabelled))
        if clean_risk < 0:
            slope = -slope
        else:
            slope = slope + np.where(is_positive, prior * as_toxic / len(positive), 0)
        gradient = np.append(np.bincount(feature, slope[text], len(chosen)) + decay * w, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - float(move[-1])
    weight[chosen] = w
    return Model(weight, b)


def train(docs: DataFrame, labels: DataFrame, positives: int = 2000, unlabelled: int = 4000) -> Model:
    """Fit on at most ``positives`` texts labelled toxic and ``unlabelled`` texts drawn from all learnable ones."""
    known = labels.filter(ft.learnable() & F.col("toxic").isNotNull()).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit_pu(ft.collect_texts(ft.labelled_sample(docs, labels, "toxic", 1, positives)),
                  ft.collect_texts(ft.text_sample(docs, ft.learnable(), unlabelled)),
                  float(np.clip(known or 0.0, 1e-3, 0.999)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 (higher: more likely toxic) and predicted."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    return tx.map_texts(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (~ft.learnable()).alias("held_out"), "text"),
        lambda b: tx.record(doc_id=b.column("doc_id"), held_out=b.column("held_out"), score=model.value.score(b.column("text"))),
        "doc_id bigint, held_out boolean, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    return tx.map_texts(docs, lambda b: b.filter(pa.array(model.value.score(b.column("text")) < threshold)), docs.schema)
