"""Hashed text features for the classifiers: how often each occurs in a text, over whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Counts:
    """A sparse matrix in row order: ``text`` and ``feature`` of each entry, and how often it occurs."""
    text: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    n_texts: int


def _count(text: np.ndarray, feature: np.ndarray, n_texts: int, width: int) -> Counts:
    cell, count = np.unique(text * width + feature, return_counts=True)
    return Counts(cell // width, cell % width, count, n_texts)


def _hash(found: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string, from its first 8 bytes, its last 8 and its length."""
    chars = np.append(np.frombuffer(found.buffers()[2], np.uint8), np.zeros(8, np.uint8)) if len(found) else np.zeros(8, np.uint8)
    ends = np.frombuffer(found.buffers()[1], np.int64)
    size = np.diff(ends)
    eight = np.lib.stride_tricks.as_strided(chars, (len(chars) - 7, 8), (1, 1))
    head = np.ascontiguousarray(eight[ends[:-1]]).view("<u8").ravel()
    short = np.minimum(size, 8).astype(np.uint64)
    head = np.where(short < 8, head & ((np.uint64(1) << (short * np.uint64(8) % np.uint64(64))) - np.uint64(1)), head)
    tail = np.ascontiguousarray(eight[np.maximum(ends[1:] - 8, ends[:-1])]).view("<u8").ravel()
    tail = np.where(short < 8, head, tail)
    mixed = (head * _MIX) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F)) ^ size.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def word_occurrences(texts: pa.Array, bits: int) -> Counts:
    """Words of digits, letters and non-ASCII characters in lower case, hashed to ``bits`` bits: an entry for every occurrence,
    which is enough, and faster, where counts are only summed."""
    found, before = tx.words(*tx.flat(texts, lower=True), tx.ALNUM)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    return Counts(text, (_hash(found) >> np.uint64(64 - bits)).astype(np.int64), np.ones(len(text), np.int64), len(texts))


def word_counts(texts: pa.Array, bits: int) -> Counts:
    """The same words with an entry for each different one of a text."""
    every = word_occurrences(texts, bits)
    return _count(every.text, every.feature, every.n_texts, 1 << bits)


def word_features(texts: pa.Array, bits: int) -> Counts:
    """Words of digits, letters and non-ASCII characters in lower case, and their first 4 and 5 bytes, which
    inflected forms share; each hashed to ``bits`` bits."""
    found, before = tx.words(*tx.flat(texts, lower=True), tx.ALNUM)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    chars, ends = np.frombuffer(found.buffers()[2], np.uint8), np.frombuffer(found.buffers()[1], np.int64)
    hashes, texts_of = [_hash(found)], [text]
    for size in (4, 5):
        long = np.diff(ends) > size
        cut = chars[tx.spread(ends[:-1][long], np.full(int(long.sum()), size))]
        hashes.append(_hash(tx.binaries(cut, np.arange(0, len(cut) + 1, size))) + np.uint64(size))
        texts_of.append(text[long])
    feature = (np.concatenate(hashes) >> np.uint64(64 - bits)).astype(np.int64)
    return _count(np.concatenate(texts_of), feature, len(texts), 1 << bits)


#: Characters by kind: lower case, upper case, digit, non-ASCII; white space and each sign stay as they are.
_KIND = np.arange(256)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 97


def style_counts(texts: pa.Array, bits: int) -> Counts:
    """How a text is written: runs of three kinds of characters, and words by their length and whether they repeat
    one of the two words before."""
    data, at = tx.flat(texts)
    kind = _KIND[data]
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    begins = np.ones(len(kind), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (text[1:] != text[:-1])
    kind, text = kind[begins], text[begins]
    runs = kind[:-2] << 16 | kind[1:-1] << 8 | kind[2:] if len(kind) > 2 else np.zeros(0, np.int64)
    whole = text[:-2] == text[2:] if len(kind) > 2 else np.zeros(0, bool)
    found, before = tx.words(data, at, ~tx.SPACE)
    word = _hash(found)
    of = np.repeat(np.arange(len(texts)), np.diff(before))
    length = np.minimum(np.diff(np.frombuffer(found.buffers()[1], np.int64)), 15) if len(found) else np.zeros(0, np.int64)
    again = np.zeros(len(word), np.int64)
    for back in (1, 2):
        if len(word) > back:
            again[back:] |= (word[back:] == word[:-back]) & (of[back:] == of[:-back])
    shape = (1 << 24) + length + 16 * again
    feature = np.concatenate([runs[whole], shape]).astype(np.uint64)
    feature = ((feature * _MIX) >> np.uint64(64 - bits)).astype(np.int64)
    return _count(np.concatenate([text[:-2][whole] if len(kind) > 2 else text[:0], of]), feature, len(texts), 1 << bits)


def learnable(column: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """False for the rows held out from learning: those whose id, as text, has a CRC-32 of ``part`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts != part, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, value: int, limit: int) -> DataFrame:
    """Texts of at most ``limit`` learnable documents that carry this label, chosen by a hash of their id.

    A document with several labels counts as 1 if any of them is 1.
    """
    ids = (labels.filter(learnable() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max(label).alias("y")).filter(F.col("y") == value)
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id"))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text").limit(limit)


def text_sample(docs: DataFrame, where: Column, limit: int) -> DataFrame:
    """Texts of at most ``limit`` documents for which ``where`` holds, chosen by a hash of their id."""
    ids = (docs.filter(where & F.col("doc_id").isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text").limit(limit)


def collect_texts(sample: DataFrame) -> pa.Array:
    """The texts of a sample of bounded size, in an order that does not depend on the run."""
    texts = sample.toArrow().column("text").combine_chunks().cast(pa.large_string())
    return texts.take(pa.array(np.argsort(_hash(texts.cast(pa.large_binary()).fill_null(b"")), kind="stable")))
