"""Packs documents into training sequences of fixed length, each window filled with lexically related text.

A document's full windows become sequences as they are. Its rest opens a window as a seed; a BM25 index returns the most
related rests that are not used yet, and they fill the window one after another. The last one is cut to fit and what is left
of it stays in the index, so only the last window of a shard is short.

The index is sharded. Documents are first sorted over the whole corpus by their strongest BM25 terms, so that related ones lie
in the same shard wherever they were read; many documents with the same terms spread over several shards. Term statistics
come from all documents. Terms are token ids, so the statistics have a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx
from caregap.llm.tables import Scratch
from caregap.llm.tokenization import encoder

#: BM25 saturation and length weight.
K1, B = 1.2, 0.75
#: Text encoded at once, tokens of one shard of the index, and shards of one task.
BATCH_BYTES, SHARD_TOKENS, TASK_SHARDS = 3 << 20, 1 << 20, 4
#: A term is common in a shard if more than one in so many documents has it.
COMMON = 3
#: How many of a document's strongest terms decide where it is sorted.
KEY_TERMS = 3

BATCH = "doc_id array<bigint>, tokens array<bigint>, term array<int>, docs array<int>, n bigint, ids binary"
KEYED = "doc_id bigint, place bigint, key array<int>, ids binary"
PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def term_weights(ids: np.ndarray, ends: np.ndarray, idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, BM25 weight) of every distinct term of each document, in that order."""
    length = np.diff(ends)
    cell, count = np.unique(np.repeat(np.arange(len(length)), length) * len(idf) + ids, return_counts=True)
    doc, term = cell // len(idf), cell % len(idf)
    return doc, term, idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[doc] / mean_length))


def sort_keys(ids: np.ndarray, ends: np.ndarray, idf: np.ndarray, mean_length: float, shared: np.ndarray) -> np.ndarray:
    """The strongest terms of each document, strongest first, among those that other documents have too; -1 where there are none."""
    doc, term, weight = term_weights(ids, ends, idf, mean_length)
    doc, term, weight = (x[shared[term]] for x in (doc, term, weight))
    out = np.full((len(ends) - 1, KEY_TERMS), -1, np.int32)
    for i in range(KEY_TERMS):
        if not len(doc):
            break
        begin = np.flatnonzero(np.diff(doc, prepend=-1))
        best = np.flatnonzero(weight == np.repeat(np.maximum.reduceat(weight, begin), np.diff(begin, append=len(doc))))
        best = best[np.diff(doc[best], prepend=-1) != 0]  # the smallest of equally strong terms
        out[doc[best], i] = term[best]
        doc, term, weight = (np.delete(x, best) for x in (doc, term, weight))
    return out


class Index:
    """BM25 over the documents of one shard."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, idf: np.ndarray, mean_length: float):
        self.n = len(ends) - 1
        doc, term, weight = term_weights(ids, ends, idf, mean_length)
        self.row_ends = np.searchsorted(doc, np.arange(self.n + 1))
        self.terms = term
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.list_ends = np.searchsorted(term[order], np.arange(len(idf) + 1))
        # Terms of many documents have a weight for every document as well, since whole rows add up faster than lists.
        common = np.flatnonzero(np.diff(self.list_ends) * COMMON > self.n)
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.n))
        here = self.row[term] >= 0
        self.rows[self.row[term[here]], doc[here]] = weight[here]

    def scores(self, seed: int) -> np.ndarray:
        """The score of every document for all terms of document ``seed``."""
        terms = self.terms[self.row_ends[seed]:self.row_ends[seed + 1]]
        row = self.row[terms]
        terms = terms[row < 0]
        at = tx.spread(self.list_ends[terms], self.list_ends[terms + 1] - self.list_ends[terms])
        return np.bincount(self.doc[at], self.weight[at], self.n) + self.rows[row[row >= 0]].sum(axis=0)


def fill_windows(index: Index, length: np.ndarray, size: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (document, start, length); ``length`` is what each document still has to place, under ``size`` each."""
    left, start = length.copy(), np.zeros(len(length), np.int64)
    windows, seed = [], 0
    while True:
        while seed < len(left) and not left[seed]:
            seed += 1
        if seed == len(left):
            return windows
        window, room = [(seed, int(start[seed]), int(left[seed]))], size - int(left[seed])
        left[seed] = 0
        if room:
            score = index.scores(seed)
            unused = np.flatnonzero(left)
            near = score[unused]
            enough = 32
            while room and len(unused):
                top = np.argpartition(-near, enough)[:enough] if len(unused) > enough else np.arange(len(unused))
                for d in unused[top[np.argsort(-near[top], kind="stable")]].tolist():
                    take = min(room, int(left[d]))
                    window.append((d, int(start[d]), take))
                    start[d] += take
                    left[d] -= take
                    room -= take
                    if not room:
                        break
                rest = left[unused] > 0
                unused, near = unused[rest], near[rest]
        windows.append(window)


def rest_windows(ids: np.ndarray, ends: np.ndarray, size: int, idf: np.ndarray, mean_length: float) -> list[list[tuple[int, int, int]]]:
    """Windows of what each document leaves over after its full ones; the documents are matched as a whole."""
    return fill_windows(Index(ids, ends, idf, mean_length), np.diff(ends) % size, size)


def _tokenize(docs: DataFrame, tokenizer: str, end: int, kind: np.dtype) -> DataFrame:
    def run(batches):
        for batch in tx.slices(batches, limit=BATCH_BYTES):
            ids, at = encoder(tokenizer).encode_with_end(batch.column("text"), end)
            cell = np.sort(np.repeat(np.arange(batch.num_rows), np.diff(at)) << 32 | ids)
            term, n = np.unique(cell[np.diff(cell, prepend=-1) != 0] & 0xFFFFFFFF, return_counts=True)
            lists = {"doc_id": batch.column("doc_id"), "tokens": np.diff(at), "term": term.astype(np.int32), "docs": n.astype(np.int32)}
            yield tx.record(**{k: tx.one_list(v) for k, v in lists.items()}, n=[len(ids)], ids=[ids.astype(kind).tobytes()])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, BATCH)


def _shards(batches, kind: np.dtype):
    """Consecutive documents up to the size of a shard: their ids, tokens and where each begins."""
    held, size = [], 0

    def joined():
        doc_id = pa.concat_arrays([b.column("doc_id") for b in held])
        parts = [tx.flat(b.column("ids")) for b in held]
        count = np.concatenate([np.diff(at) for _, at in parts]) // kind.itemsize
        return doc_id, np.concatenate([data for data, _ in parts]).view(kind), np.append(0, np.cumsum(count))

    for batch in batches:
        for part in tx.slices([batch], "ids", SHARD_TOKENS * kind.itemsize):
            tokens = int(tx.flat(part.column("ids"))[1][-1]) // kind.itemsize
            if held and size + tokens > SHARD_TOKENS:
                yield joined()
                held, size = [], 0
            held.append(part)
            size += tokens
    if held:
        yield joined()


def pack(docs: DataFrame, tokenizer: str, end: int = 0, size: int = 1024) -> DataFrame:
    """One row per piece of a document, with its ids (little-endian unsigned 32-bit) and its place in a sequence.

    Every id, the ``end`` after each document included, is in exactly one piece. Null and empty texts are the end id alone.
    Repeated rows are packed like different documents.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "packing")
    ids_in_all = encoder(tokenizer).tokenizer.get_vocab_size() + 1
    kind = np.dtype("<u2" if ids_in_all <= 1 << 16 else "<u4")  # of the ids on their way to a shard
    encoded = scratch.keep(_tokenize(docs, tokenizer, end, kind))
    terms = (encoded.select(F.explode(F.arrays_zip("term", "docs")).alias("t")).groupBy("t.term").agg(F.sum("t.docs").alias("n"))
             .toArrow())  # as many rows as the vocabulary has ids
    total = encoded.agg(F.sum(F.size("tokens")).alias("docs"), F.sum("n").alias("tokens")).first()
    seen = np.zeros(ids_in_all)
    seen[terms.column("term").to_numpy()] = terms.column("n").to_numpy()
    statistics = spark.sparkContext.broadcast((np.log1p(((total.docs or 0) - seen + 0.5) / (seen + 0.5)), seen > 1))
    mean_length = (total.tokens or 0) / max(total.docs or 0, 1)

    def keyed(batches):
        from pyspark import TaskContext

        place = TaskContext.get().partitionId() << 40
        idf, shared = statistics.value
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), kind)
                ends = np.append(0, np.cumsum(batch.column("tokens")[i].values.to_numpy()))
                key = sort_keys(ids, ends, idf, mean_length, shared)
                yield tx.record(
                    doc_id=batch.column("doc_id")[i].values, place=place + np.arange(len(key)),
                    key=pa.ListArray.from_arrays(pa.array(np.arange(len(key) + 1) * KEY_TERMS, pa.int32()), pa.array(key.ravel())),
                    ids=tx.binaries(ids.view(np.uint8), ends * kind.itemsize).cast(pa.binary()))
                place += len(key)

    def run(batches):
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 40
        for doc_id, ids, ends in _shards(batches, kind):
            count = np.diff(ends)
            full, rest = count // size, count % size
            # Whole windows first: one piece, one sequence each.
            doc = np.repeat(np.arange(len(count)), full)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * size
            windows = rest_windows(ids, ends, size, statistics.value[0], mean_length)
            piece = np.array([p for w in windows for p in w], np.int64).reshape(-1, 3)
            pieces = np.array([len(w) for w in windows], np.int64)
            length = np.append(np.full(len(doc), size), piece[:, 2])
            of = np.append(np.arange(len(doc)), len(doc) + np.repeat(np.arange(len(windows)), pieces))
            doc, start = np.append(doc, piece[:, 0]), np.append(start, piece[:, 1] + (full * size)[piece[:, 0]])
            before = np.cumsum(length) - length
            first = np.ones(len(of), bool)
            first[1:] = of[1:] != of[:-1]
            data = ids[tx.spread(ends[doc] + start, length)].astype("<u4").view(np.uint8)
            yield tx.record(
                doc_id=doc_id.take(pa.array(doc)), start=start, length=length, doc_tokens=count[doc],
                sequence_id=sequence + of, offset=before - before[first][np.cumsum(first) - 1],
                ids=tx.binaries(data, np.append(before, length.sum()) * 4).cast(pa.binary()))
            sequence += int(full.sum()) + len(windows)

    rows = scratch.keep(encoded.select("doc_id", "tokens", "ids").mapInArrow(keyed, KEYED))
    scratch.drop(encoded)
    # The place splits documents with the same terms, however many there are.
    tasks = max(1, -(-(total.tokens or 0) // (SHARD_TOKENS * TASK_SHARDS)))
    return (rows.repartitionByRange(tasks, "key", "place").sortWithinPartitions("key", "place").select("doc_id", "ids")
            .mapInArrow(run, PIECE))


def packed_digests(docs: DataFrame, tokenizer: str, end: int = 0, size: int = 1024) -> DataFrame:
    """The pieces of ``pack`` with the CRC-32 of their ids in place of the ids."""
    return pack(docs, tokenizer, end, size).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
