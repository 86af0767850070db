"""Exact top-k inner products over integer vectors, with blocks of vectors skipped when they cannot matter.

Vectors are grouped into blocks of neighbouring ids. A block stores its vectors as one matrix, its forward index, and the
largest and smallest value of each dimension. For a query these give an upper bound on every score in the block, so
blocks are scored from the highest bound down, until the bounds fall below the query's k-th best score.

The corpus is split into shards of bounded size; every query visits every shard, and the shards' best k are merged. Queries
stream through a task after its shard is loaded, so neither side has to fit anywhere as a whole.

Vectors that are null or hold null, NaN or infinite components take no part, nor do rows without an id. A shorter vector counts
as filled up with zeros. A row is never its own neighbour; repeated rows of a query give one result.

Scores are exact at every size of the components. One that a bigint cannot hold is returned as the nearest bigint, and still
ranked by its exact value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregap.llm import text as tx

BLOCK, SHARD_ROWS = 512, 50_000
#: Vectors with a component from here on are searched apart, so that they do not slow down the others.
LARGE = 1 << 20
_LAST = (1 << 63) - 1


def quantized(column: str, scale: int) -> Column:
    """floor(scale * x) of each component, as a double, or null for a vector that takes no part."""
    x = F.transform(F.col(column), lambda v: v.cast("double") * scale)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    # Doubles from 2^53 on are whole numbers, and may be too large for floor's bigint.
    return F.when(~odd, F.transform(x, lambda v: F.when(F.abs(v) < 2.0 ** 53, F.floor(v).cast("double")).otherwise(v)))


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    ends = column.offsets.to_numpy().astype(np.int64)
    size = np.diff(ends)
    out = np.zeros((len(column), max(width, int(size.max(initial=0)))))
    out[np.repeat(np.arange(len(column)), size), tx.spread(np.zeros(len(size), np.int64), size)] = column.values.to_numpy()[ends[0]:ends[-1]]
    return out


def _by_size(vectors: np.ndarray) -> list[np.ndarray]:
    """The rows without and with large components, where there are any."""
    large = np.abs(vectors).max(axis=1, initial=0) >= LARGE
    return [rows for rows in (np.flatnonzero(~large), np.flatnonzero(large)) if len(rows)]


def _order_key(score: int) -> bytes | None:
    """Sorts the scores that a bigint cannot tell apart; products of doubles stay below 2^2100."""
    return (score + (1 << 2110)).to_bytes(264, "big") if abs(score) >= _LAST else None


class Shard:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK)
        self.high = np.maximum.reduceat(self.vectors, starts, axis=0)
        self.low = np.minimum.reduceat(self.vectors, starts, axis=0)
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, score) of the best ``k`` of this shard for each query, ties to the smaller id."""
        width = max(queries.shape[1], self.vectors.shape[1])
        queries, vectors, high, low = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, self.vectors, self.high, self.low))
        # Doubles multiply fastest, and exactly while all sums stay below 2^53; Python's integers have no limit.
        limit = self.largest * float(np.abs(queries).max(initial=0)) * width
        kind = np.float64 if limit < 2 ** 53 else np.int64 if limit < 2 ** 62 else object
        if kind is object:
            queries, vectors, high, low = (np.frompyfunc(int, 1, 1)(x) for x in (queries, vectors, high, low))
        queries, vectors, high, low = (x.astype(kind) for x in (queries, vectors, high, low))
        bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        order = np.argsort(-bound, axis=1, kind="stable")
        none = -_LAST if kind is np.int64 else -np.inf  # its negative must exist too
        best, ids = np.full((len(queries), k), none, kind), np.full((len(queries), k), np.iinfo(np.int64).max)
        live = np.arange(len(queries))
        for step in range(order.shape[1]):
            block = order[live, step]
            live = live[bound[live, block] >= best[live, -1]]
            if not len(live):
                break
            block = order[live, step]
            for b in np.unique(block).tolist():
                q, rows = live[block == b], slice(b * BLOCK, (b + 1) * BLOCK)
                score = queries[q] @ vectors[rows].T
                score[query_ids[q][:, None] == self.ids[rows]] = none
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                all_scores = np.concatenate([best[q], np.take_along_axis(score, top, 1)], axis=1)
                all_ids = np.concatenate([ids[q], self.ids[rows][top]], axis=1)
                keep = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                best[q], ids[q] = np.take_along_axis(all_scores, keep, 1), np.take_along_axis(all_ids, keep, 1)
        row, place = np.nonzero(best > none)
        return row, ids[row, place], best[row, place]


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) for every row of (vec_id, embedding) that ``is_query`` selects."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), quantized("embedding", scale).alias("v")).filter(
        "vec_id is not null and v is not null")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("query"), "vec_id", "v")
    asked = rows.filter(is_query).distinct().select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), F.lit(True).alias("query"), "vec_id", "v")

    def search(batches):
        number, parts, loaded = None, [], []
        for batch in batches:
            keys, query = batch.column("shard").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.append(True, (np.diff(keys) != 0) | (np.diff(query.astype(np.int8)) != 0)))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)]):
                ids, v = batch.column("vec_id").to_numpy()[a:b], batch.column("v").slice(a, b - a)
                if keys[a] != number:
                    number, parts, loaded = keys[a], [], []
                if not query[a]:
                    parts.append((ids, v))
                    continue
                if not loaded and parts:
                    stored_ids, vectors = np.concatenate([p[0] for p in parts]), _matrix(pa.concat_arrays([p[1] for p in parts]))
                    loaded, parts = [Shard(stored_ids[rows], vectors[rows]) for rows in _by_size(vectors)], []
                queries = _matrix(v)
                for asking in _by_size(queries) if loaded else []:
                    for shard in loaded:
                        row, near, score = shard.search(ids[asking], queries[asking], k)
                        exact = [_order_key(x) for x in score] if score.dtype == object else pa.nulls(len(row), pa.binary())
                        score = np.array([max(-_LAST - 1, min(_LAST, x)) for x in score], np.int64) if score.dtype == object else score.astype(np.int64)
                        yield tx.record(query_id=ids[asking[row]], v=v.take(pa.array(asking[row])), vec_id=near, score=score,
                                        exact=pa.array(exact, pa.binary()))

    found = (stored.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "query", "vec_id")
             .mapInArrow(search, "query_id bigint, v array<double>, vec_id bigint, score bigint, exact binary"))
    best = Window.partitionBy("query_id", "v").orderBy(F.desc("score"), F.desc("exact"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
