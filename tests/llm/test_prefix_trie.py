"""The tree of shared beginnings against a plain count of all prefixes; all conversations are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from caregap.llm import prefix_trie


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, ids in members.items():
        below = [p for p in members if p[:len(node)] == node]
        kids = [p for p in below if len(p) == len(node) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(kids), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard", [1 << 18, 40, 1])
def test_all_nodes(spark, monkeypatch, shard):
    """With any number of shards, down to one sequence in each."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = np.random.default_rng(3)
    texts = ["", "hi", "hello there", "grün \t über", "a  b c"]
    conversations = {i: [(("user", "assistant")[int(r)], texts[t]) for r, t in zip(rng.integers(0, 2, n), rng.integers(0, 5, n) ** 2 // 4)]
                     for i, n in enumerate(rng.integers(0, 7, 60).tolist())}
    conversations |= {100 + i: conversations[7] for i in range(30)} | {-5: [("user", "hi")] * 40, 999: [("", ""), ("user:", "1")]}
    rows = [(c, d, r or None, t or None, 1) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 7]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int")
    got = prefix_trie.prefix_trie(turns.repartition(4), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(conversations)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    got = prefix_trie.prefix_trie(none, spark.createDataFrame([(3,), (1,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == plain({3: [], 1: []})
