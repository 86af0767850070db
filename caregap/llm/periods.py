"""Periodic runs in texts: stretches of words that repeat the same group of words at least three times.

A run of period q has words q apart equal, cannot be extended, and is at least ``max(LEAST, 3 * q)`` words long; q is its smallest
period. Runs are found by internal pattern matching over all texts of a slice at once:

1. Prefix doubling ranks the words at every place by their next 1, 2, 4, ... words. The last ranking gives a suffix array; every
   ranking tells whether two blocks of its length are equal.
2. A run holds a block of 2^k words, starting at a multiple of 2^k, that occurs again q words later. For every such block, a wavelet
   tree over the suffix array tells the occurrences in the window of the periods that belong to its length: how many, the first
   and the second. They form an arithmetic progression, whose members are the candidate periods.
3. Each candidate is extended to both sides by comparing ever shorter blocks, and stands if the stretch is long enough.

Words are runs of non-white-space, compared exactly. Null texts have no words. Memory is about 150 bytes a word of the slice.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx

#: Words in the shortest run, and in the shortest block that is looked up.
LEAST, BLOCK = 24, 8
#: Candidates that are extended at once.
AT_ONCE = 1 << 19


def rankings(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of the 2^k items at each place. Equal blocks have equal ranks, and each ranking refines the last
    one. It ends with blocks of ``longest`` items, or when all ranks differ."""
    n = len(ids)
    _, group, count = np.unique(ids, return_inverse=True, return_counts=True)
    out = [(np.cumsum(count) - count)[group]]
    while 2 << (len(out) - 1) <= longest:
        rank, step = out[-1], 1 << (len(out) - 1)
        open_ones = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(open_ones):
            break
        after = np.append(rank, np.full(step, -1))[open_ones + step] + 1
        key = rank[open_ones] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        place = np.arange(len(key))
        new = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), place, 0))
        old = key // (n + 1)
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        rank = rank.copy()
        rank[open_ones[order]] = old + new - first
        out.append(rank)
    return out


class WaveletTree:
    """A sequence of numbers that answers, for any range of it, how many are below a value and which is the k-th smallest."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.append(0, np.cumsum(~ones))
            self.levels.append((bit, zeros))
            values = np.append(values[~ones], values[ones])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at places ``low`` to ``high`` (not included) are smaller than ``value``."""
        above_all = value >> (self.levels[0][0] + 1) > 0
        count, high = np.where(above_all, high - low, 0), np.where(above_all, low, high)
        for bit, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest number, counted from 0, at places ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _common(ranks: list[np.ndarray], x: np.ndarray, y: np.ndarray, back: bool = False) -> np.ndarray:
    """How many items are equal from places ``x`` and ``y`` on, or before them with ``back``."""
    done, n = np.zeros(len(x), np.int64), len(ranks[0])
    for k in range(len(ranks) - 1, -1, -1):
        for _ in range(2 if k == len(ranks) - 1 else 1):
            a, b = (x - done - (1 << k), y - done - (1 << k)) if back else (x + done, y + done)
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < n)
            done += (inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])) << k
    return done


def _candidates(ranks: list[np.ndarray], tree: WaveletTree, sorted_rank: np.ndarray, k: int, low: int, high: int):
    """Blocks of 2^k items and the distances, from ``low`` to below ``high``, at which they occur again."""
    size, rank = 1 << k, ranks[k]
    start = np.arange(0, len(rank), size)
    left = np.searchsorted(sorted_rank, rank[start])
    right = np.searchsorted(sorted_rank, rank[start] + np.bincount(rank, minlength=len(rank))[rank[start]])
    again = right - left > 1
    start, left, right = start[again], left[again], right[again]
    before = tree.below(left, right, start + low)
    many = tree.below(left, right, start + high) - before
    some = many > 0
    start, left, right, before, many = (v[some] for v in (start, left, right, before, many))
    first = tree.smallest(left, right, before)
    step = np.zeros(len(start), np.int64)
    more = many > 1
    step[more] = tree.smallest(left[more], right[more], before[more] + 1) - first[more]
    # A block that repeats within itself lies in a run of that short period. Other distances within that run tell nothing new.
    same = np.zeros(len(start), np.int64)
    end = start[more] + step[more] + _common(ranks, start[more], start[more] + step[more])
    same[more] = np.clip((end - size - first[more]) // step[more] + 1, 0, many[more])
    first, own = first - start, same > 0
    own &= first == step
    many = many - same
    distance = np.repeat(first, many) + tx.spread(same, many) * np.repeat(step, many)
    return np.append(start[own], np.repeat(start, many)), np.append(step[own], distance)


def periodic_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence as rows (start, length, period), by start and period. No run is longer than ``longest``."""
    none = np.zeros((0, 3), np.int64)
    ranks = rankings(ids, longest)
    base = BLOCK.bit_length() - 1
    if longest < LEAST or len(ranks) <= base:
        return none
    # The part of the suffix array whose first BLOCK items occur more than once.
    repeated = np.flatnonzero(np.bincount(ranks[base], minlength=len(ids))[ranks[base]] > 1)
    if not len(repeated):
        return none
    suffixes = repeated[np.argsort(ranks[-1][repeated], kind="stable")]
    tree, found = WaveletTree(suffixes), [none]
    windows = [(base, 1, BLOCK)] + [(k, 1 << k, 2 << k) for k in range(base, len(ranks)) if 3 << k <= longest]
    for k, low, high in windows:
        start, period = _candidates(ranks, tree, ranks[-1][suffixes], k, low, high)
        for i in range(0, len(start), AT_ONCE):
            x, q = start[i:i + AT_ONCE], period[i:i + AT_ONCE]
            before = _common(ranks, x, x + q, back=True)
            length = before + _common(ranks, x, x + q) + q
            good = length >= np.maximum(LEAST, 3 * q)
            found.append(np.unique(np.column_stack([x - before, length, q])[good], axis=0))
    # Of several periods of the same stretch the first is the smallest, and all others are its multiples.
    rows = np.unique(np.concatenate(found), axis=0)
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))] if len(rows) else rows
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _joined(column: pa.Array, keep: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words of all texts, each with a space after it, and where each text's words begin."""
    found, before = tx.words(*tx.flat(column), ~tx.SPACE)
    chars, at = np.frombuffer(found.buffers()[2], np.uint8), np.frombuffer(found.buffers()[1], np.int64)
    size = np.diff(at)
    stays = np.repeat(keep, size)
    end = np.cumsum((size + 1) * keep)
    out = np.full(int(end[-1]) if len(end) else 0, 32, np.uint8)
    out[tx.spread((end - size - 1)[keep], size[keep])] = chars[stays]
    return out.tobytes(), np.append(0, end)[before]


def collapse_runs(column: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and its words without those that any run repeats, joined by one space."""
    word, before = tx.hashed_words(column, lower=False)
    count = np.diff(before)
    place = np.arange(len(word)) + np.repeat(np.arange(len(count)), count)
    ends = before[1:] + np.arange(len(count))
    ids = np.zeros(len(word) + len(count), np.int64)
    ids[place] = np.unique(word, return_inverse=True)[1]
    ids[ends] = len(word) + np.arange(len(count))  # a mark of its own ends each text
    runs = periodic_runs(ids, int(count.max(initial=0)))
    repeats = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    text, at = _joined(column, np.cumsum(repeats)[place] == 0)
    owner = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] -= (before[:-1] + np.arange(len(count)))[owner]
    edge = np.searchsorted(owner, np.arange(len(count) + 1))
    return ([runs[a:b] for a, b in zip(edge[:-1], edge[1:])],
            [text[a:max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist())])


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the number of its runs, and the run with the most repetitions.

    ``start`` (word number), ``length``, ``period`` and ``exponent_milli`` (1000 * length / period, rounded down) describe that run,
    the first by start and period among equals; they are null without runs. ``runs_sha256`` covers all runs as lines of
    start,length,period, and ``collapsed_sha256`` the text that ``drop_repetitions`` leaves. Repeated rows and rows without an id
    are reported like others; other columns are ignored.
    """
    def one(batch):
        best, listed = [], []
        found, texts = collapse_runs(batch.column("text"))
        for runs in found:
            rows = runs.tolist()
            best.append(max(rows, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if rows else [None] * 3)
            listed.append("".join(f"{s},{n},{q}\n" for s, n, q in rows))
        start, length, period = (pa.array(c, pa.int64()) for c in zip(*best))
        return tx.record(
            doc_id=batch.column("doc_id"), n_runs=pa.array([len(r) for r in found], pa.int64()), start=start, length=length,
            period=period, exponent_milli=pa.array([None if r[0] is None else 1000 * r[1] // r[2] for r in best], pa.int64()),
            runs_sha256=[hashlib.sha256(x.encode()).hexdigest() for x in listed],
            collapsed_sha256=[hashlib.sha256(x).hexdigest() for x in texts])

    return tx.map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), one,
                        "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
                        "runs_sha256 string, collapsed_sha256 string")


def drop_repetitions(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, where each run keeps its first period only.

    A text without runs stays as it is, null included; in others, words are then joined by one space.
    """
    @F.pandas_udf("string")
    def cut(text):
        for i in range(0, len(text), 64):
            part = text.iloc[i:i + 64]
            runs, left = collapse_runs(pa.array(part, pa.string()))
            text.iloc[i:i + 64] = [x.decode() if len(r) else t for t, r, x in zip(part, runs, left)]
        return text

    return docs.withColumn("text", cut("text"))
