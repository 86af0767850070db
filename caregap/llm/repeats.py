"""Removes passages that occur more than once in a corpus, byte for byte, with suffix arrays.

Every string of ``length`` bytes that starts at two places, in one document or in two, is removed wherever it occurs.

Sorting all suffixes of a corpus would cost many times its size, so three steps narrow it down without losing a repeat:

1. Each string of ``length`` bytes has an anchor, its 32-byte gram with the smallest hash. Equal strings have equal anchors.
   An anchor and all bytes of the strings it serves form its context. Only short hashes of both are shuffled.
2. Contexts that occur twice are repeated throughout. That settles copies, however many there are.
3. Different contexts of the same anchor may still share strings. One of each is fetched, and a suffix array is built over
   them: suffixes smaller than their successors are sorted directly, bucket scans induce the rest, and neighbours with a
   common prefix of ``length`` bytes are repeats. An anchor with very many different contexts, such as the edge of a
   passage that a large part of the corpus quotes, is instead counted string by string, which needs no group in one place.

Texts are taken as UTF-8; null texts are empty. Rows that repeat a document's id and text are copies like any others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx
from caregap.llm.tables import Scratch

GRAM = 32
#: Bytes handled at once: of texts when anchors are chosen, and of contexts in one suffix array.
SLICE, ARRAY = 1 << 20, 1 << 18
#: Different contexts of one anchor that are sorted together.
TOGETHER = 2048

_CODE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_P, _M = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_P), -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M
    return h ^ (h >> np.uint64(29))


def _powers(p: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, p, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of all texts: text number, first and last start they serve (from the text's begin), and the hashes of
    the gram and of the context."""
    n = len(data) - length + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "low", "high", "gram", "context")}
    power, back = _powers(_P, len(data)), _powers(_INVERSE, len(data))
    total = np.append(np.uint64(0), np.cumsum(_CODE[data] * power[:-1], dtype=np.uint64))
    gram = _mixed((total[GRAM:] - total[:-GRAM]) * back[:len(data) - GRAM + 1])
    # The smallest hash in each window of grams, leftmost first, found by doubling the window.
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    pick = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    count = np.maximum(np.diff(at) - length + 1, 0)
    start = tx.spread(at[:-1], count)
    text, pick = np.repeat(np.arange(len(count)), count), pick[start]
    first = np.flatnonzero(np.append(True, (np.diff(pick) != 0) | (np.diff(text) != 0))) if len(start) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(start)) - 1 if len(start) else first
    text, low, high, pick = text[first], start[first], start[last], pick[first]
    context = (total[high + length] - total[low]) * back[low] + (pick - low).astype(np.uint64) * _M + (high - low).astype(np.uint64)
    return {"text": text, "low": low - at[text], "high": high - at[text], "gram": gram[pick].view(np.int64),
            "context": _mixed(context).view(np.int64)}


def suffix_order(s: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``s`` in order of their first ``depth`` bytes, by two-stage sorting."""
    n = len(s)
    change = np.flatnonzero(s[1:] != s[:-1])
    rises = np.append(s[change] < s[change + 1], False)
    small = rises[np.searchsorted(change, np.arange(n))]  # smaller than the suffix after it
    padded = np.append(s, np.zeros(depth, np.uint8))
    prefix = np.lib.stride_tricks.as_strided(padded, (n, depth), (1, 1))
    direct = np.flatnonzero(small)
    pair = padded[direct].astype(np.uint16) << 8 | padded[direct + 1]
    by_pair = np.argsort(pair, kind="stable")
    direct, pair = direct[by_pair], pair[by_pair]
    edges = np.append(np.flatnonzero(np.append(True, pair[1:] != pair[:-1])), len(pair)) if len(pair) else np.zeros(1, np.int64)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a > 1:
            direct[a:b] = direct[a:b][np.argsort(np.ascontiguousarray(prefix[direct[a:b]]).view(f"S{depth}").ravel(), kind="stable")]
    bucket = np.searchsorted(s[direct], np.arange(257)) if len(direct) else np.zeros(257, np.int64)
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[s[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        scan = 0
        while scan < len(induced[c]):  # runs of one character induce within their own bucket
            before = induced[c][scan] - 1
            before = before[before >= 0]
            before = before[(s[before] == c) & ~small[before]]
            if len(before):
                induced[c].append(before)
            scan += 1
        here = np.concatenate([*induced[c], direct[bucket[c]:bucket[c + 1]]])
        out.append(here)
        before = here[here > 0] - 1
        before = before[(s[before] > c) & ~small[before]]
        if len(before):
            before = before[np.argsort(s[before], kind="stable")]
            cut = np.flatnonzero(np.append(True, np.diff(s[before]) != 0))
            for part in np.split(before, cut[1:]):
                induced[s[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, where strings of ``length`` bytes start that also start elsewhere in these contexts."""
    size = np.array([len(c) for c in contexts])
    # Bytes move up by one to free 0 as a mark between contexts; UTF-8 has no byte of 255.
    s = np.frombuffer(b"\xff".join(contexts) + b"\xff", np.uint8) + np.uint8(1)
    begin = np.cumsum(size + 1) - size - 1
    served = np.zeros(len(s), bool)
    served[tx.spread(begin, size - length + 1)] = True
    order = suffix_order(s, length)
    order = order[served[order]]
    prefix = np.lib.stride_tricks.as_strided(s, (len(s) - length + 1, length), (1, 1))
    same = np.zeros(len(order) + 1, bool)
    for i in range(0, len(order) - 1, 1 << 16):
        rows = prefix[order[i:i + (1 << 16) + 1]]
        same[i + 1:i + len(rows)] = (rows[1:] == rows[:-1]).all(axis=1)
    twice = np.sort(order[same[:-1] | same[1:]])
    edges = np.searchsorted(twice, np.append(begin, len(s)))
    return [twice[a:b] - o for a, b, o in zip(edges[:-1], edges[1:], begin)]


def _sort_contexts(length: int):
    """Finds repeats among the contexts of each anchor; rows come sorted by anchor."""
    def solve(rows):
        out = {"gram": [], "context": [], "first": [], "last": []}
        for (gram, context, _), starts in zip(rows, repeated_starts([r[2] for r in rows], length)):
            if len(starts):
                cut = np.flatnonzero(np.diff(starts) != 1)
                first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
                for k, v in zip(out, ([gram] * len(first), [context] * len(first), first.tolist(), last.tolist())):
                    out[k] += v
        return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "context", "bytes"))):
                if size > ARRAY and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield solve(rows)

    return run


def repeated_spans(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """(key, spans) of (key, text): the [first, last] starts of repeated strings, for texts that have any."""
    def choose(batches):
        for batch in tx.slices(batches, limit=SLICE):
            found = anchors(*tx.flat(batch.column("text")), length)
            yield tx.record(key=batch.column("key").take(pa.array(found.pop("text"))), **found)

    rows = scratch.keep(docs.mapInArrow(choose, "key bigint, low bigint, high bigint, gram bigint, context bigint"))
    contexts = scratch.keep(rows.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "low", "high")).alias("one")))
    shared = contexts.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    texts = docs.select("key", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
    open_ones = contexts.join(shared, "gram").select("gram", "context", "kinds", F.col("one.key").alias("key"), "one.low", "one.high")
    fetched = scratch.keep(
        texts.join(open_ones, "key").select("gram", "context", "kinds", F.substring("bytes", F.col("low").cast("int") + 1, (
            F.col("high") - F.col("low") + length).cast("int")).alias("bytes")).dropDuplicates(["gram", "context"]))
    found = "gram bigint, context bigint, first bigint, last bigint"
    sorted_ones = (fetched.filter(F.col("kinds") <= TOGETHER).repartition("gram").sortWithinPartitions("gram")
                   .select("gram", "context", "bytes").mapInArrow(_sort_contexts(length), found))
    strings = fetched.filter(F.col("kinds") > TOGETHER).select(
        "gram", "context", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("bytes") - length + 1),
                                                    lambda i: F.xxhash64(F.substring(F.col("bytes"), i, length)))).alias("first", "string"))
    counted = strings.join(strings.groupBy("string").count().filter("count > 1"), "string").select(
        "gram", "context", F.col("first").cast("bigint").alias("first"), F.col("first").cast("bigint").alias("last"))
    copied = contexts.filter("n > 1").select("gram", "context", F.lit(0).cast("bigint").alias("first"), (F.col("one.high") - F.col("one.low")).alias("last"))
    return (rows.join(sorted_ones.union(counted).union(copied), ["gram", "context"])
            .groupBy("key").agg(F.collect_set(F.struct((F.col("low") + F.col("first")).alias("first"), (F.col("low") + F.col("last")).alias("last"))).alias("spans")))


def _cut(text: bytes, spans: list[dict] | None, length: int) -> tuple[bytes, int]:
    """What is left of a text, and how many separate ranges went."""
    kept, end, ranges = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if first > end or not ranges:
            kept.append(text[end:first])
            ranges += 1
        end = max(end, last + length)
    return b"".join([*kept, text[end:]]), ranges


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """The documents with ``__spans``; these names keep clear of the documents' own columns."""
    keyed = docs.withColumn("__key", tx.row_key("doc_id", "text"))
    spans = repeated_spans(keyed.select(F.col("__key").alias("key"), "text"), length, Scratch(docs.sparkSession, "repeats"))
    return keyed.join(spans.toDF("__key", "__spans"), "__key", "left")


def repeat_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (ranges removed) and the SHA-256 of the bytes left."""
    def one(batches):
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
            size = [len(t or b"") for t in texts]
            left = [_cut(t or b"", s, length) for t, s in zip(texts, spans)]
            yield tx.record(doc_id=batch.column("doc_id"), n_bytes=size, n_removed=[n - len(t) for n, (t, _) in zip(size, left)],
                            n_spans=[r for _, r in left], kept_sha256=[hashlib.sha256(t).hexdigest() for t, _ in left])

    rows = _with_spans(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), length)
    return rows.select("doc_id", F.col("text").cast("binary").alias("text"), F.col("__spans").alias("spans")).mapInArrow(
        one, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents, with all their columns, without repeated passages. Characters cut in two at an edge go as well."""
    @F.pandas_udf("string")
    def cut(text, spans):
        return text.combine(spans, lambda t, s: None if t is None else t if s is None else
                            _cut(t.encode(), [dict(first=x["first"], last=x["last"]) for x in s], length)[0].decode("utf-8", "ignore"))

    rows = _with_spans(docs, length)
    return rows.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(cut("text", "__spans"))).select(*docs.columns)
