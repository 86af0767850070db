"""The tree of all beginnings that conversations share, with what sharing them would save.

A node stands for a sequence of turns with which at least one conversation starts; the root is the empty sequence.

1. Every turn gets a code from its role and text. A conversation is the sequence of its codes, and equal conversations become one
   sequence with a count, however many there are.
2. The sequences are sorted and dealt to shards by range, so a very common beginning is spread over many shards.
3. Each shard puts its sequences into a ternary search tree, the middle one first, which keeps the tree balanced. A walk from the
   last node back to the first adds up members, leaves and savings of all subtrees.
4. Only beginnings that cross the edge of a shard are in several shards. A shard knows the sequences next to its own and counts a
   node of the shard before it as known, so all figures of such nodes simply add up.

Null roles and texts count as empty, and turns without a conversation id are left out. Turns are ordered by ``turn``, null first, and
equal ones by their codes. One conversation's codes (16 bytes a turn) must fit in a task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregap.llm import text as tx
from caregap.llm.tables import Scratch

#: Turns of different sequences in one shard.
SHARD_TURNS = 1 << 18
CODE = 16


class TernaryTree:
    """A trie whose nodes keep their children in binary search trees. Parents have lower numbers than their children."""

    def __init__(self):
        self.key, self.less, self.more, self.child, self.parent, self.words = [-1], [-1], [-1], [-1], [-1], [0]

    def _add(self, parent: int, key: int, words: int) -> int:
        for column, value in ((self.key, key), (self.less, -1), (self.more, -1), (self.child, -1), (self.parent, parent), (self.words, words)):
            column.append(value)
        return len(self.key) - 1

    def insert(self, keys: list[int], words: list[int]) -> int:
        """The node of a sequence, with the nodes on the way to it."""
        at = 0
        for key, count in zip(keys, words):
            side, owner, node = self.child, at, self.child[at]
            while node >= 0 and self.key[node] != key:
                side, owner = (self.less if key < self.key[node] else self.more), node
                node = side[owner]
            if node < 0:
                node = side[owner] = self._add(at, key, count)
            at = node
        return at

    def path(self, keys: list[int]) -> list[int]:
        """The nodes of a sequence as far as they exist, from the root on."""
        nodes = [0]
        for key in keys:
            node = self.child[nodes[-1]]
            while node >= 0 and self.key[node] != key:
                node = (self.less if key < self.key[node] else self.more)[node]
            if node < 0:
                break
            nodes.append(node)
        return nodes


def middle_first(n: int):
    """The numbers below n, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(rows: list[dict], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """The nodes of one shard, given the sequences just before and after it (None at the ends)."""
    paths = [r["path"] for r in rows] + [before or b"", after or b""]
    codes = np.unique(np.frombuffer(b"".join(paths), f"S{CODE}"), return_inverse=True)[1].tolist()
    edge = np.append(0, np.cumsum([len(p) // CODE for p in paths])).tolist()
    keys = [codes[a:b] for a, b in zip(edge[:-1], edge[1:])]
    tree, end = TernaryTree(), [0] * len(rows)
    for i in middle_first(len(rows)):
        end[i] = tree.insert(keys[i], rows[i]["words"])
    n = len(tree.key)
    members, least, ends = [0] * n, [None] * n, [None] * n
    for row, node in zip(rows, end):
        members[node], least[node], ends[node] = row["members"], row["conv_id"], row["ends"]
    beside = [(path, tree.path(k)) for path, k in ((before, keys[-2]), (after, keys[-1])) if path is not None]
    names = {node: hashlib.md5(path[:CODE * d]).digest() for path, nodes in beside for d, node in enumerate(nodes)}
    known = set(tree.path(keys[-2])) if before is not None else set()
    continued = set(tree.path(keys[-1])) if after is not None else set()
    children, leaves, saved, depth = [0] * n, [0] * n, [0] * n, [0] * n
    for v in range(n - 1, -1, -1):
        leaves[v] += tree.child[v] < 0 and v not in continued
        saved[v] += (members[v] - (v not in known)) * tree.words[v]
        if v:
            p = tree.parent[v]
            members[p] += members[v]
            least[p] = least[v] if least[p] is None else min(least[p], least[v])
            children[p] += v not in known
            leaves[p] += leaves[v]
            saved[p] += saved[v]
    for v in range(1, n):
        depth[v] = depth[tree.parent[v]] + 1
    up = [None, *tree.parent[1:]]
    return tx.record(
        node=pa.array([names.get(v) for v in range(n)], pa.binary()), parent=pa.array([names.get(p) for p in up], pa.binary()),
        conv_id=pa.array(least, pa.int64()), depth=pa.array(depth, pa.int64()),
        parent_conv_id=pa.array([None if p is None else least[p] for p in up], pa.int64()), n_convs=pa.array(members, pa.int64()),
        n_children=pa.array(children, pa.int64()), n_leaves=pa.array(leaves, pa.int64()), saved_tokens=pa.array(saved, pa.int64()),
        ends_sha256=pa.array(ends, pa.string()))


def _ends(members: DataFrame) -> DataFrame:
    """(name, ends): the SHA-256 of the ids of all conversations of a sequence, which stream through in order."""
    def digest(batches):
        name, state = None, None
        for batch in batches:
            out = []
            for key, conv in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()):
                if key != name:
                    if state is not None:
                        out.append((name, state.hexdigest()))
                    name, state = key, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            if out:
                yield tx.record(name=[n for n, _ in out], ends=[e for _, e in out])
        if state is not None:
            yield tx.record(name=[name], ends=[state.hexdigest()])

    return members.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(
        digest, "name string, ends string")


def _sequences(turns: DataFrame, conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """Every different sequence: path (the turns' codes), words of each turn, members, smallest conv_id and ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("code"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    lists = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "code", "words"))).alias("t"))
    every = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null").distinct()
    path = F.coalesce(F.unhex(F.array_join("t.code", "")), F.lit(b""))
    members = scratch.keep(every.join(lists, "conv_id", "left").select(
        "conv_id", path.alias("path"), F.coalesce("t.words", F.array().cast("array<int>")).alias("words"), F.md5(path).alias("name")))
    counted = members.groupBy("name").agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"),
                                          F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("members"))
    return scratch.keep(counted.join(_ends(members), "name").drop("name"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree that ``turns`` (conv_id, turn, role, text) form.

    A node has the smallest conv_id of its members, the conversations that start with it; its depth; the conv_id of its parent (null
    for the root); the numbers of members, children and leaves below it, itself included; the words that would be saved if every
    turn in its subtree were kept once; and the SHA-256 of the ids of the conversations that end with it, in order and joined by
    commas. ``conversations`` may name conversations without turns, which end at the root. An empty table has no nodes. Repeated
    turns are turns like others, and other columns are ignored.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "prefix_trie")
    sequences = _sequences(turns, turns if conversations is None else conversations, scratch)
    size = sequences.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0)).alias("n")).first()["n"]
    dealt = scratch.keep(sequences.repartitionByRange(max(1, -(-size // SHARD_TURNS)), "path").withColumn("shard", F.spark_partition_id()))

    # One row per shard is left for this window.
    order = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    sides = edges.select("shard", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("path")),
                                                    F.struct(F.lit(1).alias("side"), F.col("after").alias("path")))).alias("e"))
    rows = dealt.withColumn("side", F.lit(2)).unionByName(sides.select("shard", "e.side", "e.path"), allowMissingColumns=True)

    def build(batches):
        shard, sequences, beside = None, [], {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if sequences:
                        yield shard_nodes(sequences, beside[0], beside[1])
                    shard, sequences, beside = row["shard"], [], {}
                if row["side"] < 2:
                    beside[row["side"]] = row["path"]
                else:
                    sequences.append(row)
        if sequences:
            yield shard_nodes(sequences, beside[0], beside[1])

    nodes = scratch.keep(rows.repartition("shard").sortWithinPartitions("shard", "side", "path").mapInArrow(
        build, "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
               "n_leaves bigint, saved_tokens bigint, ends_sha256 string"))
    whole = nodes.filter("node is null")
    merged = scratch.keep(nodes.filter("node is not null").groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")))
    # The parent of a node at the edge is at the edge too, and only now has its smallest member.
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    below_edge = whole.filter("parent is not null").unionByName(merged).join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("known", "parent_conv_id")).drop("known")
    nothing = hashlib.sha256(b"").hexdigest()
    return whole.filter("parent is null").unionByName(below_edge).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
