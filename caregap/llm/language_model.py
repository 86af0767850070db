"""Log-probabilities of whole texts under a word model that falls back to all subword segmentations of a word.

A word's probability mixes its discounted relative frequency in the training documents with a subword model: pieces of
an existing tokenizer vocabulary are drawn one after another until one ends the word, and every way to cut the word
into pieces counts. A forward recursion in log space adds them all up. The pieces' weights start from their rank in the
vocabulary and are re-estimated over all distinct training words.

Word frequencies are kept by class of text, such as its language; classes are found without labels, and a text's probability
is summed over them. Words that a text has used before become likelier in it.

Words are runs of non-white-space of any length with A-Z in lower case. Null and empty texts consist of the end alone.

Word counts grow with the corpus, so they are never gathered: each slice of documents asks for its distinct words, and
the answers are joined to it. Rows are numbered as they are read, so ``docs`` must be a stored table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caregap.llm import classes
from caregap.llm import features as ft
from caregap.llm import text as tx
from caregap.llm.tables import Scratch

#: Rows of a slice as a power of two, the longest word scored together with others of its length, and how many of these at once.
SLICE_BITS, SHORT_WORD, BLOCK = 12, 16, 20_000
#: Bytes of longer words scored side by side.
LONG_BYTES = 1 << 18
#: Words of whole texts whose probabilities are worked out at once.
TEXT_WORDS = 1 << 17
#: How often the classes are re-estimated over all training texts.
CLASS_ROUNDS = 5
#: Taken off each word's count and given to the subword model.
DISCOUNT = 0.75
#: How many words of a text weigh as much as the model in saying what comes next.
FRESH = 3000
_P = np.uint64(0x100000001B3)
_M = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20


def _piece_bytes(vocabulary: dict[str, int]) -> list[tuple[bytes, bool, int]]:
    """(bytes, whether it ends a word, rank) of a byte-level vocabulary, which writes unprintable bytes as characters
    from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    out = []
    for piece, rank in vocabulary.items():
        last = piece.endswith("</w>")
        piece = piece[:-4] if last and len(piece) > 4 else piece
        if all(c in of for c in piece):
            out.append((bytes(of[c] for c in piece), last, rank))
    return out


def _slot(h: np.ndarray) -> np.ndarray:
    return (h * _M) >> np.uint64(64 - _TABLE_BITS)


@dataclass
class Lattice:
    """Pieces by a hash of their bytes, and the log-probability of each as the inner or the last piece of a word.
    ``opens`` holds for the slots of all bytes that a piece begins with, and for few others."""
    opens: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    depth: int
    log_p: np.ndarray
    longest: int

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of the piece with each hash, or -1."""
        at = self.first[_slot(h)]
        out = np.full(h.shape, -1, np.int32)
        for d in range(self.depth):
            here = np.minimum(at + d, len(self.hashes) - 1)
            out = np.where(self.hashes[here] == h, here.astype(np.int32), out)
        return out

    def arcs(self, words: np.ndarray):
        """(begin, end, piece) for every range of columns of ``words``, a word of the same length per row."""
        n, length = words.shape
        columns, nowhere = np.ascontiguousarray(words.T), np.full(n, -1, np.int32)
        for begin in range(length):
            live, h = np.arange(n), np.zeros(n, np.uint64)
            for end in range(begin + 1, min(begin + self.longest, length) + 1):
                piece = nowhere
                if len(live):
                    h = (h + columns[end - 1][live] + np.uint64(1)) * _P
                    more = np.flatnonzero(self.opens[_slot(h)])
                    live, h = live[more], h[more]
                    piece = nowhere.copy()
                    piece[live] = self.find(h)
                yield begin, end, piece

    def forward(self, words: np.ndarray, arcs: list) -> np.ndarray:
        """The log-probability of each prefix over all its segmentations; of the whole word in the last column."""
        n, length = words.shape
        total = np.full((length + 1, n), -np.inf)
        total[0] = 0
        for begin, end, piece in arcs:
            hit = np.flatnonzero(piece >= 0)
            total[end, hit] = np.logaddexp(total[end, hit], total[begin, hit] + self.log_p[int(end == length), piece[hit]])
        return total

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """The natural log of each word's probability; 0 for an empty one."""
        out = np.zeros(len(words))
        for rows, of in _by_length(words):
            out[of] = self.forward(rows, self.arcs(rows))[-1]
        for chars, at, of in _long_words(words):
            arcs = self.long_arcs(chars, at)
            out[of] = _sweep(arcs.end_column, arcs.begin, arcs.end, arcs.log_p, at[:-1] + np.arange(len(of)), arcs.places)[at[1:] + np.arange(len(of))]
        return out

    def long_arcs(self, chars: np.ndarray, at: np.ndarray) -> LongArcs:
        """All pieces in words of different lengths, which lie one after another in ``chars``."""
        word = np.repeat(np.arange(len(at) - 1), np.diff(at))
        live, h, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for size in range(1, self.longest + 1):
            room = live + size <= at[word[live] + 1]
            live, h = live[room], h[room]
            h = (h + chars[live + size - 1] + np.uint64(1)) * _P
            more = self.opens[_slot(h)]
            live, h = live[more], h[more]
            piece = self.find(h)
            hit = piece >= 0
            found.append((live[hit], live[hit] + size, piece[hit]))
        begin, end, piece = (np.concatenate(x) for x in zip(*found))
        word = word[begin]
        last = (end == at[word + 1]).astype(np.int64)
        return LongArcs(begin + word, end + word, begin - at[word], end - at[word], word, last, piece, self.log_p[last, piece], len(chars) + len(at) - 1)

    def expected(self, words: pa.Array) -> np.ndarray:
        """How often each piece is expected in these words, as inner and as last piece."""
        count = np.zeros_like(self.log_p)
        for rows, _ in _by_length(words):
            arcs = list(self.arcs(rows))
            total = self.forward(rows, arcs)
            length = rows.shape[1]
            rest = np.full_like(total, -np.inf)
            rest[length] = 0
            for begin, end, piece in reversed(arcs):
                hit = np.flatnonzero(piece >= 0)
                p, last = piece[hit], int(end == length)
                onward = self.log_p[last, p] + rest[end, hit]
                rest[begin, hit] = np.logaddexp(rest[begin, hit], onward)
                count[last] += np.bincount(p, np.exp(total[begin, hit] + onward - total[-1, hit]), count.shape[1])
        for chars, at, of in _long_words(words):
            a, n = self.long_arcs(chars, at), np.arange(len(of))
            total = _sweep(a.end_column, a.begin, a.end, a.log_p, at[:-1] + n, a.places)
            rest = _sweep(-a.begin_column, a.end, a.begin, a.log_p, at[1:] + n, a.places)
            share = np.exp(total[a.begin] + a.log_p + rest[a.end] - total[at[1:] + n][a.word])
            np.add.at(count, (a.last, a.piece), share)
        return count


@dataclass
class LongArcs:
    """Pieces in several words: the places of the prefixes they lead from and to, how long these prefixes are, the word, whether
    the piece ends it, the piece and its log-probability. A word has one place more than bytes."""
    begin: np.ndarray
    end: np.ndarray
    begin_column: np.ndarray
    end_column: np.ndarray
    word: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray
    places: int


def _sweep(column: np.ndarray, source: np.ndarray, target: np.ndarray, log_p: np.ndarray, starts: np.ndarray, places: int) -> np.ndarray:
    """The log-probability of each place over all paths from ``starts``, taking the arcs in the order of ``column``."""
    total = np.full(places, -np.inf)
    total[starts] = 0
    order = np.lexsort((target, column))
    column, source, target, log_p = column[order], source[order], target[order], log_p[order]
    groups = np.flatnonzero(np.append(True, np.diff(target) != 0))
    edges = np.append(np.flatnonzero(np.append(True, np.diff(column) != 0)), len(column))
    at = np.searchsorted(groups, edges)
    for a, b, i, j in zip(edges[:-1].tolist(), edges[1:].tolist(), at[:-1].tolist(), at[1:].tolist()):
        group = groups[i:j]
        total[target[group]] = np.logaddexp.reduceat(total[source[a:b]] + log_p[a:b], group - a)
    return total


def _words_at(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, and where each begins and the last ends."""
    return np.frombuffer(words.buffers()[2], np.uint8), np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]


def _long_words(words: pa.Array):
    """Blocks of the words over ``SHORT_WORD`` bytes: their bytes, where each begins, and the number of each word."""
    chars, ends = _words_at(words)
    size = np.diff(ends)
    long = np.flatnonzero(size > SHORT_WORD)
    long = long[np.argsort(size[long], kind="stable")]
    block = np.cumsum(size[long]) // LONG_BYTES
    for of in np.split(long, np.flatnonzero(np.diff(block)) + 1) if len(long) else []:
        yield chars[tx.spread(ends[of], size[of])].astype(np.uint64), np.append(0, np.cumsum(size[of])), of


def _by_length(words: pa.Array):
    """Blocks of words of equal length, up to ``SHORT_WORD``, as rows of bytes, with the number of each word."""
    chars, ends = _words_at(words)
    size = np.diff(ends)
    order = np.argsort(size, kind="stable")
    edges = np.searchsorted(size[order], np.arange(1, SHORT_WORD + 2))
    for length in range(1, SHORT_WORD + 1):
        for i in range(edges[length - 1], edges[length], BLOCK):
            here = order[i:min(i + BLOCK, edges[length])]
            yield chars[ends[here][:, None] + np.arange(length)].astype(np.uint64), here


def lattice(tokenizer: str) -> Lattice:
    """The pieces of a vocabulary, weighted by rank."""
    pieces = _piece_bytes(Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=False))
    hashes, begun = [], set()
    with np.errstate(over="ignore"):
        for piece, _, _ in pieces:
            h = np.uint64(0)
            for b in piece:
                h = (h + np.uint64(b) + np.uint64(1)) * _P
                begun.add(h)
            hashes.append(h)
    distinct, of = np.unique(np.array(hashes, np.uint64), return_inverse=True)
    weight = np.zeros((2, len(distinct)))
    for (_, last, rank), i in zip(pieces, of):
        weight[int(last), i] = 1 / (rank + 100)
    opens = np.zeros(1 << _TABLE_BITS, bool)
    opens[_slot(np.array(list(begun), np.uint64))] = True
    slot = _slot(distinct)
    order = np.argsort(slot, kind="stable")
    first = np.searchsorted(slot[order], np.arange(1 << _TABLE_BITS)).astype(np.int32)
    depth = int(np.bincount(slot.astype(np.int64)).max())
    return Lattice(opens, first, distinct[order], depth, _log_share(weight[:, order]), max(len(piece) for piece, _, _ in pieces))


def _log_share(weight: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(weight / weight.sum())


def estimate(words: DataFrame, start: Lattice, rounds: int) -> Lattice:
    """Re-estimate the pieces' weights over all distinct words. Pieces that no word needs keep a small share."""
    for _ in range(rounds):
        model = words.sparkSession.sparkContext.broadcast(start)

        def count(batches, model=model):
            total = np.zeros_like(model.value.log_p)
            for batch in batches:
                total += model.value.expected(batch.column("word").cast(pa.large_binary()))
            at = np.flatnonzero(total.ravel())
            yield tx.record(piece=at, n=total.ravel()[at])

        # As many rows as the vocabulary has pieces.
        sums = words.select("word").mapInArrow(count, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        weight = np.where(np.isfinite(start.log_p), 1e-2, 0).ravel()
        weight[sums.column("piece").to_numpy()] += sums.column("n").to_numpy()
        start = replace(start, log_p=_log_share(weight.reshape(start.log_p.shape)))
    return start


@dataclass
class Totals:
    """Sizes of the training text: tokens, distinct words and texts, overall and by class."""
    tokens: int
    words: int
    texts: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    class_texts: np.ndarray


def _log_words(count: np.ndarray, fallback: np.ndarray, t: Totals) -> np.ndarray:
    """The natural log of each word's share among all words of each class, from its counts by class (a row each) and its subword
    log-probability: each count gives up a share to the words of all classes, and these to the subword model. The shares of all
    possible words add up to 1."""
    every = count.sum(axis=0)
    rest = (DISCOUNT * t.class_words + 1)[:, None]
    spoken, class_spoken = t.tokens - t.texts, (t.class_tokens - t.class_texts)[:, None]
    # In logs throughout: a long word's probability is too small for a double.
    with np.errstate(divide="ignore"):
        overall = np.logaddexp(np.log(np.maximum(every - DISCOUNT, 0)), np.log(DISCOUNT * t.words + 1) + fallback) - np.log(spoken + 1)
        return np.logaddexp(np.log(np.maximum(count - DISCOUNT, 0)), np.log(rest) + overall) - np.log(class_spoken + 1)


def _end(t: Totals) -> np.ndarray:
    """The chance that the next token of a text ends it, in each class."""
    return (t.class_texts + 0.5) / (t.class_tokens + 1)


def _text_log_probability(word: np.ndarray, before: np.ndarray, log_p: np.ndarray, end: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The natural log-probability of texts, given as word numbers: over all classes, each token ends the text with the chance
    ``end``, or is a word that is either drawn anew, with weight ``FRESH``, or repeated from the words before it in its text."""
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    cell = text * max(log_p.shape[1], 1) + word
    order = np.argsort(cell, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(cell[order]) != 0)) if len(cell) else np.zeros(0, np.int64)
    earlier = np.empty(len(cell))
    earlier[order] = np.arange(len(cell)) - np.repeat(first, np.diff(np.append(first, len(cell))))
    place = np.log(FRESH + np.arange(len(cell)) - before[text])
    with np.errstate(divide="ignore"):
        again = np.log(earlier)
    out = np.stack([s + np.log(e) + np.diff(before) * np.log1p(-e)
                    + np.bincount(text, np.logaddexp(np.log(FRESH) + p[word], again) - place, len(before) - 1)
                    for s, e, p in zip(np.log(share), end, log_p)])
    top = out.max(axis=0)
    return top + np.log(np.exp(out - top).sum(axis=0))


def _log_probabilities(word: np.ndarray, before: np.ndarray, *model: np.ndarray) -> np.ndarray:
    """``_text_log_probability`` of any number of texts, some at a time, so that memory does not grow with all their words."""
    begins = np.flatnonzero(np.diff(before[:-1] // TEXT_WORDS, prepend=-1))
    return np.concatenate([np.zeros(0)] + [_text_log_probability(word[before[a]:before[b]], before[a:b + 1] - before[a], *model)
                                           for a, b in zip(begins, np.append(begins[1:], len(before) - 1))])


def text_scores(docs: DataFrame, tokenizer: str, rounds: int = 1, n_classes: int = 6, sample: int = 3000) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (both log10).

    The words of documents held out (a fifth, by their id) are not learnt from. ``base_score`` is the plain unigram score
    with half a count added to every word. The classes start from a sample of at most ``sample`` texts and are then re-estimated
    over all texts that are learnt from.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "language_model")
    learnt = ft.learnable(parts=5, part=1)
    start = classes.fit(ft.collect_texts(ft.text_sample(docs, learnt, sample)), n_classes)
    model = spark.sparkContext.broadcast(classes.refit(docs.filter(learnt), start, CLASS_ROUNDS))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (~learnt).alias("held_out"), "text",
                       F.shiftright(F.monotonically_increasing_id(), SLICE_BITS).alias("slice"))
    ns = [f"n{k}" for k in range(n_classes)]

    def distinct(batches):
        for batch in batches:
            slices = batch.column("slice").to_numpy()
            edges = np.flatnonzero(np.append(True, np.diff(slices) != 0)).tolist()
            for a, b in zip(edges, [*edges[1:], len(slices)]):
                texts, held = batch.column("text").slice(a, b - a), batch.column("held_out").slice(a, b - a).to_numpy(zero_copy_only=False)
                kind = np.where(held, n_classes, model.value.assign(texts))
                found, before = tx.words(*tx.flat(texts, lower=True), ~tx.SPACE)
                coded = found.dictionary_encode()
                cell = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * (n_classes + 1) + np.repeat(kind, np.diff(before))
                count = np.bincount(cell, minlength=len(coded.dictionary) * (n_classes + 1)).reshape(-1, n_classes + 1)
                # The end of each text is counted as the empty word.
                ends = np.bincount(kind, minlength=n_classes + 1)
                word = pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([b""], pa.binary())])
                yield tx.record(slice=np.full(len(word), slices[a]), word=word,
                                **{n: np.append(count[:, k], ends[k]) for k, n in enumerate(ns)})

    asked = rows.mapInArrow(distinct, "slice bigint, word binary, " + ", ".join(f"{n} bigint" for n in ns))
    asked = asked.groupBy("slice", "word").agg(*(F.sum(n).alias(n) for n in ns))
    whole = Window.partitionBy("word")
    asked = scratch.keep(asked.select("slice", "word", *(F.sum(n).over(whole).alias(n) for n in ns),
                                      (F.col("slice") == F.min("slice").over(whole)).alias("first")))
    known = asked.filter(F.col("first") & (sum(F.col(n) for n in ns) > 0))
    sums = known.agg(*(F.coalesce(F.sum(x), F.lit(0)) for n in ns for x in (
        F.col(n), (F.col(n) > 0).cast("int") * (F.col("word") != b"").cast("int"), F.when(F.col("word") == b"", F.col(n)))), F.count("*")).first()
    by_class = np.array(sums[:-1], np.int64).reshape(n_classes, 3)
    ends = int(by_class[:, 2].sum())
    total = Totals(int(by_class[:, 0].sum()), sums[-1] - (ends > 0), ends, *by_class.T)
    pieces = spark.sparkContext.broadcast(estimate(known.filter(F.col("word") != b""), lattice(tokenizer), rounds))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        text = texts.column("text").combine_chunks()
        found, before = tx.words(*tx.flat(text, lower=True), ~tx.SPACE)
        word = answers.column("word").combine_chunks().cast(pa.large_binary())
        count = np.stack([answers.column(n).to_numpy() for n in ns])
        every = count.sum(axis=0)
        at = pc.index_in(found, value_set=word).to_numpy(zero_copy_only=False).astype(np.int64)
        base = np.log10((every + 0.5) / (total.tokens + 0.5 * (total.words + (ends > 0) + 1)))
        end = int(pc.index(word, pa.scalar(b"", pa.large_binary())).as_py())
        summed = [np.append(0, np.cumsum(x[at])) for x in (base, every > 0)]
        base_sum, seen = (s[before[1:]] - s[before[:-1]] for s in summed)
        share = (total.class_texts + 0.5) / (total.class_texts + 0.5).sum()
        own = _log_probabilities(at, before, _log_words(count, pieces.value.log_probability(word), total), _end(total), share)
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": np.diff(before) + 1,
                         "n_known": seen.astype(np.int64) + int(ends > 0), "train_tokens": np.full(len(text), total.tokens),
                         "base_score": base_sum + base[end], "score": own / np.log(10)})

    return rows.groupBy("slice").cogroup(asked.select("slice", "word", *ns).groupBy("slice")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
