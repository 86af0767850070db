"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint has a bit set where more than half of the text's word shingles have it set in their XXH64 hash
(seed 42). Words are runs of non-white-space with A-Z in lower case. A text of fewer words than a shingle is one
shingle; a text without words, null included, has the fingerprint zero, linked like any other.

Two fingerprints that differ in at most ``radius`` bits agree on two of ``radius + 2`` bit ranges, so only
fingerprints that share two ranges are compared, and every link is found. Comparison is bit-sliced: bit j of many
fingerprints lies in one array, and carry-save counters add up the differing bits of 64 pairs per machine word.
Equal fingerprints are compared once, however many documents have them. Where very many different ones share two ranges, they
are dealt into tiles, and each pair of tiles is compared as a group of its own, so no task holds them all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx
from caregap.llm.components import connected_components
from caregap.llm.tables import Scratch

#: Bit planes added between two looks at which pairs are still within the radius.
PLANES_A_LOOK = 8
#: Fingerprints of one tile of a crowded group; at most two tiles are compared in one place.
TILE = 16_384


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text."""
    data, at = tx.flat(texts, lower=True)
    found, before = tx.words(data, at, ~tx.SPACE)
    chars, ends = np.frombuffer(found.buffers()[2], np.uint8), np.frombuffer(found.buffers()[1], np.int64)
    # One space after each word, so that a shingle is a slice.
    begin = ends[:-1] + np.arange(len(found))
    spaced = np.full(len(chars) + len(found), 32, np.uint8)
    spaced[tx.spread(begin, np.diff(ends))] = chars
    stop = np.append(begin[1:], len(spaced)) - 1
    n = np.diff(before)
    count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    first = tx.spread(before[:-1], count)
    last = np.minimum(first + shingle, np.repeat(before[1:], count)) - 1
    raw, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], 42) for a, b in zip(begin[first].tolist(), stop[last].tolist())),
                         np.uint64, len(first))
    out, edge = np.zeros(len(n), np.uint64), np.append(0, np.cumsum(count))
    weight = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for d in np.flatnonzero(count):
        bits = np.unpackbits(hashes[edge[d]:edge[d + 1]].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        out[d] = weight[2 * bits.sum(axis=0, dtype=np.int64) > count[d]].sum(dtype=np.uint64)
    return out


def planes(values: np.ndarray) -> np.ndarray:
    """Bit j of every value as row j, 64 values to a word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    bits = np.pad(bits, ((0, 0), (0, -len(values) % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)


def within(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs of values, given as bit planes, differ in at most ``radius`` bits; as words of 64 answers.

    Counters are kept as bits of 64 pairs each; one that passes the radius stays marked as over. Words in which all
    pairs are over are left out of the rest.
    """
    size = (radius + 1).bit_length()
    live = np.arange(left.shape[1])
    out = np.zeros(left.shape[1], np.uint64)
    count, over = np.zeros((size, len(live)), np.uint64), np.zeros(len(live), np.uint64)
    for j in range(0, 64, PLANES_A_LOOK):
        for k in range(j, j + PLANES_A_LOOK):
            carry = left[k, live] ^ right[k, live]
            for c in count:
                c ^= carry
                carry &= ~c
            full = ~np.uint64(0)
            beyond = np.full(len(live), full)
            for b, c in enumerate(count):
                beyond &= c if (radius + 1) >> b & 1 else ~c
            over |= beyond | carry
        keep = np.flatnonzero(~over)
        live, count, over = live[keep], count[:, keep], over[keep]
        if not len(live):
            return out
    out[live] = ~over
    return out


def spanning_links(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of the same group (sorted) within the radius of each other, without the
    redundant ones: fewer links than values."""
    parent = np.arange(len(values))
    size = np.bincount(np.unique(group, return_inverse=True)[1]) if len(group) else np.zeros(0, int)
    size = np.repeat(size, size)
    here = np.arange(len(values))
    a, b, lag = [], [], 1
    while True:
        here = here[size[here] > lag]
        if not len(here):
            break
        left = here[:-lag]
        right = here[lag:]
        same = group[left] == group[right]
        left, right = left[same], right[same]
        same = parent[left] != parent[right]
        left, right = left[same], right[same]
        if len(left):
            near = within(planes(values[left]), planes(values[right]), radius).view(np.uint8)
            near = np.unpackbits(near, bitorder="little")[:len(left)].astype(bool)
            changed = False
            for x, y in zip(left[near].tolist(), right[near].tolist()):
                p, q = x, y
                while parent[p] != p:
                    p = parent[p]
                while parent[q] != q:
                    q = parent[q]
                if p != q:
                    parent[max(p, q)] = min(p, q)
                    a.append(x)
                    b.append(y)
                    changed = True
            while changed:
                up = parent[parent]
                changed = bool((up != parent).any())
                parent = up
        lag += 1
    return values[np.array(a, np.int64)], values[np.array(b, np.int64)]


def _whole_groups(batches, key: str):
    """Batches of a partition sorted by ``key``, cut so that no group is in two of them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def tiled(keyed: DataFrame, tile: int) -> DataFrame:
    """(fingerprint, key) with each key of more than ``tile`` rows replaced by keys for pairs of tiles of about that size."""
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > tile).select(
        "key", F.ceil(F.col("n") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("own"))
    pairs = F.transform(others, lambda t: F.xxhash64("key", F.least("own", t), F.greatest("own", t)))
    return keyed.join(crowded, "key", "left").withColumn("own", own).select(
        "fingerprint", F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(pairs)).alias("key"))


def near_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """``prints`` holds distinct fingerprints; returns enough links (a, b) to connect all within the radius."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    ranges = list(zip(edges, edges[1:]))
    keys = []
    for i, pair in enumerate(combinations(ranges, 2)):
        value = F.lit(i).cast("bigint")
        for low, high in pair:
            value = F.shiftleft(value, high - low).bitwiseOR(
                F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1))
        keys.append(value)

    def link(batches):
        for table in _whole_groups(batches, "key"):
            a, b = spanning_links(table.column("fingerprint").to_numpy().view(np.uint64), table.column("key").to_numpy(), radius)
            yield tx.record(a=a.view(np.int64), b=b.view(np.int64))

    return (tiled(prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")), tile).repartition("key")
            .sortWithinPartitions("key", "fingerprint").mapInArrow(link, "a bigint, b bigint"))


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """(key, doc_id, fingerprint, root, component_id) for each row of ``docs``."""
    scratch = Scratch(docs.sparkSession, "near_duplicates")

    def one(batch):
        return tx.record(key=batch.column("key"), doc_id=batch.column("doc_id"),
                         fingerprint=fingerprints(batch.column("text"), shingle).view(np.int64))

    rows = docs.select(tx.row_key("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    prints = scratch.keep(tx.map_texts(rows, one, "key bigint, doc_id bigint, fingerprint bigint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius), scratch)
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links of
    at most ``radius`` differing bits reach.

    A document without an id gets its group's smallest id, or null if no document of the group has one.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id.

    Documents without an id come last in this choice, and of rows that repeat an id and text one stays.
    """
    kept = _grouped(docs, shingle, radius).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select(F.col("first.key").alias("__key"))
    return (docs.withColumn("__key", tx.row_key("doc_id", "text")).join(kept, "__key", "left_semi")
            .dropDuplicates(["__key"]).select(*docs.columns))
