"""Near-duplicate documents by the Jaccard similarity of their sets of word shingles, found with bottom-k sketches.

A set keeps the ``SKETCH`` smallest hashes of its shingles under one hash function. Among the smallest hashes of the union of two
sets, the share that lies in both estimates their similarity, so two sets similar enough to be linked share at least ``SHARED``
retained values; the chance that such a pair does not is below 10^-9 at a similarity of 0.8 and falls fast above it.

1. Documents with equal sets become one set, however many there are.
2. The retained values are inverted into lists of sets. Of each set, only the rarest values are listed: as many as leave fewer than
   ``SHARED`` out, so linked sets still meet in a list, while text that much of the corpus repeats makes no long lists.
3. In each list every set is compared with the one that has the fewest values of its own, the likely origin of its copies: the
   union of both sketches gives an estimate, and the full sets confirm it. That connects most groups with one comparison a member.
4. Sets that met in the lists of one origin but are still in different groups are compared on their full sets.

Words are runs of non-white-space with A-Z in lower case. A text with fewer words than a shingle has all of them as its only
shingle. Texts without words, null included, have empty sets, which are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx
from caregap.llm.components import connected_components
from caregap.llm.tables import Scratch

SKETCH, SHARED = 128, 71
#: Shingles in a block of sets that are compared with another block in one task.
BLOCK = 200_000


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    word, before = tx.hashed_words(texts)
    padded = np.append(word, np.zeros(shingle, np.uint64))
    step = np.uint64(0x2545F4914F6CDD1D)
    whole = np.zeros(len(word), np.uint64)
    for i in range(shingle):
        whole = whole * step + padded[i:i + len(word)]
    whole = tx.mixed(whole)
    out = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if 0 < b - a < shingle:  # unlike any full shingle
            short = np.append(word[a:b], np.uint64(b - a)) * step ** np.arange(b - a + 1, dtype=np.uint64)
            out.append(tx.mixed(short.sum(dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.unique(whole[a:max(a, b - shingle + 1)]))
    return out


def _prefix(n, percent: int):
    """How many of the rarest of its retained values a set must list."""
    kept = F.least(n, F.lit(SKETCH))
    needed = F.when(n * 100 <= SKETCH * percent, F.ceil(n * percent / 100)).otherwise(F.least(F.lit(SHARED), F.ceil(n * percent / 100)))
    return (kept - needed + 1).cast("int")


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """(value, set_id, n, own): the inverted lists of the rarest values; ``own`` counts the values that no other set retains."""
    entries = sets.select("set_id", "n", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    shared = entries.join(common, "value").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "value"))).alias("values"))
    own = F.least(F.col("n"), F.lit(SKETCH)) - F.size("values")
    return (shared.withColumn("own", own).withColumn("listed", _prefix(F.col("n"), percent) - F.col("own")).filter("listed > 0")
            .select("set_id", "n", "own", F.explode(F.slice("values", F.lit(1), F.col("listed"))["value"]).alias("value")))


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, estimated first and then confirmed."""
    def side(name):
        return sets.select(*[F.col(c).alias(x) for c, x in (("set_id", name), ("n", f"n_{name}"), ("key", f"key_{name}"),
                                                            ("sketch", f"sketch_{name}"))])

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    in_both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    likely = both.filter(in_both * SKETCH >= F.size(union) * SHARED).select("a", "b", "key_a", "key_b")

    def confirm(batches):
        last, known = None, None
        for batch in batches:
            good = []
            for part in tx.slices(iter([batch]), "text_a"):
                for a, b, left, right in zip(part.column("a"), part.column("b"), shingle_sets(part.column("text_a"), shingle),
                                             part.column("text_b")):
                    if b != last:
                        last, known = b, shingle_sets(pa.array([right.as_py()]), shingle)[0]
                    common = len(np.intersect1d(left, known, assume_unique=True))
                    if 100 * common >= percent * (len(left) + len(known) - common):
                        good.append((a.as_py(), b.as_py()))
            yield tx.record(a=pa.array([g[0] for g in good], pa.int64()), b=pa.array([g[1] for g in good], pa.int64()))

    return (likely.join(texts.select(F.col("key").alias("key_a"), F.col("text").alias("text_a")), "key_a")
            .join(texts.select(F.col("key").alias("key_b"), F.col("text").alias("text_b")), "key_b")
            .select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint"))


def linking_pairs(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets of different groups, only as many as connect the groups.

    An inverted list of all values counts the overlaps of one set with all others at once.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    value, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = owner[np.argsort(place, kind="stable")]
    edge = np.append(0, np.cumsum(np.bincount(place, minlength=len(value))))
    at = np.append(0, np.cumsum(size))
    group = np.unique(group, return_inverse=True)[1]
    largest, out = np.bincount(group).argmax(), []
    for x in np.flatnonzero(group != largest).tolist():  # what links the largest group to others is found from their side
        mine = place[at[x]:at[x + 1]]
        common = np.bincount(owner[tx.spread(edge[mine], edge[mine + 1] - edge[mine])], minlength=len(sets))
        found = np.flatnonzero((100 * common >= percent * (size + size[x] - common)) & (group != group[x]))
        if len(found):
            joined, one = np.unique(group[found], return_index=True)
            out += [(x, y) for y in found[one].tolist()]
            group[np.isin(group, joined)] = group[x]
    return out


def _between_groups(met: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between sets of different groups that met in the lists of one origin.

    Large meetings are split into blocks, and each pair of blocks is compared by itself.
    """
    open_ones = met.groupBy("origin").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("n").alias("size")).filter(
        "low < high").select("origin", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tile = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.least(i, block) * F.col("blocks") + F.greatest(i, block))
    rows = met.join(open_ones, "origin").select("origin", "set_id", "root", F.explode(tile).alias("tile"))

    def solve(rows):
        found = linking_pairs([r[4] for r in rows], np.array([r[3] for r in rows]), percent)
        return tx.record(a=pa.array([rows[x][2] for x, _ in found], pa.int64()), b=pa.array([rows[y][2] for _, y in found], pa.int64()))

    def compare(batches):
        rows = []
        for batch in batches:
            for part in tx.slices(iter([batch])):
                ids = (part.column(c).to_pylist() for c in ("origin", "tile", "set_id", "root"))
                for row in zip(*ids, shingle_sets(part.column("text"), shingle)):
                    if rows and row[:2] != rows[-1][:2]:
                        yield solve(rows)
                        rows = []
                    rows.append(row)
        if rows:
            yield solve(rows)

    return (rows.join(sets.select("set_id", "key"), "set_id").join(texts, "key").select("origin", "tile", "set_id", "root", "text")
            .repartition("origin", "tile").sortWithinPartitions("origin", "tile").mapInArrow(compare, "a bigint, b bigint"))


def near_duplicate_sets(docs: DataFrame, shingle: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set), component_id (the smallest doc_id that links reach) and kept.

    Two documents are linked when their intersection holds at least ``percent`` per cent of their union. ``kept`` marks the
    documents that are their component's smallest id. Rows that repeat an id and text stay as they are; a document without an id
    takes its group's smallest id, or null when the group has none, and is not kept. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicate_sets")
    rows = docs.select(tx.row_key("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def sketch(batch):
        found = shingle_sets(batch.column("text"), shingle)
        small = [f[:SKETCH] for f in found]
        at = np.append(0, np.cumsum([len(s) for s in small])).astype(np.int32)
        values = np.concatenate(small) if small else np.zeros(0, np.uint64)
        ids = np.array([tx.mixed(f ^ np.uint64(1)).sum(dtype=np.uint64) for f in found], np.uint64)
        return tx.record(key=batch.column("key"), doc_id=batch.column("doc_id"), n=pa.array([len(f) for f in found], pa.int64()),
                         set_id=ids.view(np.int64), sketch=pa.ListArray.from_arrays(pa.array(at), pa.array(values.view(np.int64))))

    members = scratch.keep(tx.map_texts(rows, sketch, "key bigint, doc_id bigint, n bigint, set_id bigint, sketch array<bigint>"))
    sets = scratch.keep(members.filter("n > 0").groupBy("set_id").agg(
        F.min("key").alias("key"), F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch")))
    texts = rows.dropDuplicates(["key"]).select("key", "text")

    lists = scratch.keep(_lists(sets, percent))
    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    first = lists.groupBy("value").agg(F.min(F.struct("own", "set_id", "n")).alias("origin"))
    stars = scratch.keep(lists.join(first, "value").withColumn("m", F.col("origin.n")).filter(alike & F.expr("set_id <> origin.set_id"))
                         .select(F.col("set_id").alias("a"), F.col("origin.set_id").alias("b")).distinct())
    links = scratch.keep(_similar(stars, sets, texts, shingle, percent))

    near = connected_components(links, scratch)
    met = lists.join(first, "value").select("set_id", "n", F.col("origin.set_id").alias("origin")).distinct()
    named = scratch.keep(met.join(near, F.col("set_id") == F.col("node"), "left").select(
        "origin", "set_id", "n", F.coalesce("root", "set_id").alias("root")))
    more = scratch.keep(_between_groups(named, sets, texts, shingle, percent))

    roots = connected_components(links.union(more), scratch)
    placed = members.select("doc_id", "n", "set_id").join(roots, F.col("set_id") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    least = placed.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
