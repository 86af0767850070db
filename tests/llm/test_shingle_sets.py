"""Near-duplicate sets against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from caregap.llm import minhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows):
    """(doc_id, n_shingles, component_id) from all pairs of full sets."""
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    linked = [[j for j in range(len(rows)) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
              for i in range(len(rows))]
    for start in range(len(rows)):
        todo = [start]
        while todo:
            for j in linked[todo.pop()]:
                if group[j] > group[start]:
                    group[j] = group[start]
                    todo.append(j)
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def edited(rng, text, edits):
    w = text.split()
    for k in rng.choice(len(w), edits, replace=False):
        w[k] = f"new{rng.integers(1 << 40)}"
    return " ".join(w)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    base = [" ".join(f"w{v}" for v in rng.integers(0, 5000, n)) for n in (30, 60, 120, 400, 1500)]
    passage = " ".join(f"p{v}" for v in range(80))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three", "two one three", "a b c d", "grün über ÄÖ grün", *base, *base[:2]]
    # Copies at every distance around the limit, copies of copies, and a passage that many different texts share.
    texts += [edited(rng, b, int(len(b.split()) * share)) for b in base for share in (.005, .01, .02, .03, .04, .05, .06, .08) for _ in range(4)]
    texts += [edited(rng, t, 2) for t in texts[20:40]]
    texts += [passage + " " + " ".join(f"u{v}" for v in rng.integers(0, 1 << 40, n)) for n in range(5, 60)]
    texts += [" ".join(f"v{v}" for v in rng.integers(0, 50, 300_000))]  # over 1 MB
    order = rng.permutation(len(texts))
    return [*((int(order[k]), t) for k, t in enumerate(texts)), (int(order[10]), texts[10]), (None, texts[11]), (None, "nobody else")]


def test_components_equal_those_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1.0, 2) for i, t in rows], "doc_id bigint, text string, key string, root double, n int")
    got = minhash.near_duplicate_sets(docs.repartition(5)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == expected(rows)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in got)


def test_an_empty_table_has_no_components(spark):
    assert minhash.near_duplicate_sets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_linked_sets_share_enough_retained_values():
    """So the rarest values that each lists are enough for them to meet, whatever the order of rarity."""
    rng = np.random.default_rng(1)
    for n in (20, 101, 103, 120, 140, 800):
        for _ in range(50):
            common = rng.integers(0, 1 << 63, int(np.ceil(.8 * n)), np.uint64)
            a, b = (np.unique(np.append(common, rng.integers(0, 1 << 63, k, np.uint64)))[:minhash.SKETCH] for k in (n - len(common), 0))
            assert len(np.intersect1d(a, b)) >= min(len(common), minhash.SHARED)
