"""Finds benchmark text inside training documents and removes the documents that hold any.

Each batch of documents is one shard with a suffix array over its words: every position from which a
benchmark passage could start, sorted by the words that follow. All passages are binary-searched in it, so a
passage finds every place where it occurs verbatim, and touching passages join into the longest match.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A passage is ``window``
words long; a shorter item is one passage. Null and empty texts have no words and never match. Repeated rows
and repeated items are each judged by themselves; an item without an id counts under the empty id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx

#: Benchmarks are curated test sets. They are sent to every task, so a larger one is refused.
MAX_BENCHMARK_BYTES = 256 << 20

MATCHES = ("doc_id bigint, n_words bigint, n_hit bigint, "
           "items array<struct<item_id: string, words: int, doc_word: int, item_word: int>>")


@dataclass
class Passages:
    """All passages of a benchmark: their words as codes, padded with 0, and where they come from."""
    vocabulary: pa.Array
    codes: np.ndarray
    length: np.ndarray
    item: np.ndarray
    at: np.ndarray
    names: list[str]
    #: For each code, the length of the shortest passage that starts with it.
    least: np.ndarray


def passages(benchmark: DataFrame, window: int) -> Passages:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; split it into parts of {MAX_BENCHMARK_BYTES}")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").collect()
    found, before = tx.words(*tx.flat(pa.array([r[1] for r in rows], pa.string()), lower=True), tx.ALNUM)
    coded = found.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    count = np.diff(before)
    length = np.minimum(count, window)
    starts = np.where(count > 0, count - length + 1, 0)
    item = np.repeat(np.arange(len(rows)), starts)
    first = tx.spread(before[:-1], starts)
    length = length[item]
    codes = np.zeros((len(first), window), ">u4")
    for k in range(window):
        here = k < length
        codes[here, k] = code[first[here] + k]
    least = np.full(len(coded.dictionary) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, codes[:, 0].astype(np.int64), length)
    return Passages(coded.dictionary, codes, length, item, first - before[item], [r[0] or "" for r in rows], least)


def _keys(codes: np.ndarray) -> np.ndarray:
    """Rows of codes as fixed-width byte strings, which sort as the rows do."""
    return np.ascontiguousarray(codes).view(f"S{codes.shape[1] * 4}").ravel()


def _search(code: np.ndarray, before: np.ndarray, p: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence as (word position in the shard, passage); ``code`` is 0 for words no passage has."""
    window = p.codes.shape[1]
    # How many words from here on are known to the benchmark, without leaving the document.
    stop = np.full(len(code) + 1, len(code))
    stop[:-1][code == 0] = np.flatnonzero(code == 0)
    here = np.arange(len(code))
    run = np.minimum(np.minimum.accumulate(stop[::-1])[::-1][:-1], np.repeat(before[1:], np.diff(before))) - here
    suffix = np.flatnonzero((code > 0) & (run >= p.least[code]))
    rows = np.zeros((len(suffix), window), ">u4")
    for k in range(window):
        here = run[suffix] > k
        rows[here, k] = code[suffix[here] + k]
    keys = _keys(rows)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    low = np.searchsorted(keys, _keys(p.codes), "left")
    beyond = p.codes.copy()
    beyond[np.arange(window) >= p.length[:, None]] = 0xFFFFFFFF
    high = np.searchsorted(keys, _keys(beyond), "right")
    count = np.maximum(high - low, 0)
    return suffix[order][tx.spread(low, count)], np.repeat(np.arange(len(low)), count)


def _matches(texts: pa.Array, p: Passages) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """For each text: its words, its words inside any occurrence, and the longest match with each item."""
    found, before = tx.words(*tx.flat(texts, lower=True), tx.ALNUM)
    code = pc.index_in(found, value_set=p.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    where, which = _search(code, before, p) if len(p.codes) else (np.zeros(0, np.int64),) * 2
    edge = np.zeros(len(code) + 1, np.int64)
    np.add.at(edge, where, 1)
    np.add.at(edge, where + p.length[which], -1)
    hit = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))
    items: list[list[dict]] = [[] for _ in range(len(texts))]
    if len(where):
        doc = np.searchsorted(before, where, "right") - 1
        item, at, length = p.item[which], p.at[which], p.length[which]
        shift = where - at
        order = np.lexsort((where, shift, item, doc))
        doc, item, at, length, shift, where = (x[order] for x in (doc, item, at, length, shift, where))
        new = np.ones(len(where), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(where) != 1)
        begin = np.flatnonzero(new)
        words = np.diff(np.append(begin, len(where))) - 1 + length[begin]
        best = np.lexsort((where[begin], -words, item[begin], doc[begin]))
        begin, words = begin[best], words[best]
        first = np.ones(len(begin), bool)
        first[1:] = (np.diff(doc[begin]) != 0) | (np.diff(item[begin]) != 0)
        for b, n in zip(begin[first].tolist(), words[first].tolist()):
            items[doc[b]].append({"item_id": p.names[item[b]], "words": n, "doc_word": int(where[b] - before[doc[b]]),
                                  "item_word": int(at[b])})
    return np.diff(before), hit[before[1:]] - hit[before[:-1]], items


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, how many lie in benchmark passages, and its longest match with each item."""
    p = docs.sparkSession.sparkContext.broadcast(passages(benchmark, window))

    def one(batch):
        n, hit, items = _matches(batch.column("text"), p.value)
        return tx.record(doc_id=batch.column("doc_id"), n_words=n, n_hit=hit, items=pa.array(items, pa.list_(pa.struct([
            ("item_id", pa.string()), ("words", pa.int32()), ("doc_word", pa.int32()), ("item_word", pa.int32())]))))

    return tx.map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), one, MATCHES)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    p = docs.sparkSession.sparkContext.broadcast(passages(benchmark, window))
    return tx.map_texts(docs, lambda b: b.filter(pa.array(_matches(b.column("text"), p.value)[1] == 0)), docs.schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document with counts and a digest of the items that occur in it."""
    names = F.array_sort(F.array_distinct(F.col("items.item_id")))
    return benchmark_matches(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size(names).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "items")
