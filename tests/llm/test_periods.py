"""Periodic runs against a comparison of all words at all distances; all texts are made up."""

from __future__ import annotations

import hashlib
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa

from caregap.llm import periods


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str | None]:
    rng = np.random.default_rng(0)

    def words(n, kinds=10 ** 6):
        return [f"w{v}" for v in rng.integers(0, kinds, n)]

    out = [None, "", "  \t", "one", "a " * 23, "a " * 24, " a" * 700, "A a " * 30, "x y " * 40, "ab\tab\nab " * 9, "ü   " * 15]
    for q in (1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100):
        for extra in (-1, 0, 1, q // 2, 2 * q + 1):
            group, n = words(q), max(24, 3 * q) + extra
            out.append(" ".join(words(int(rng.integers(0, 20))) + (group * (n // q + 1))[:n] + words(int(rng.integers(0, 20)))))
    # Runs within runs, and runs that meet; few different words give many overlapping ones.
    inner = ["a"] * 30 + ["b"]
    out += [" ".join(inner * 4), " ".join((["a"] * 9 + ["b"] + ["a"] * 20 + ["c"]) * 5), " ".join(words(5) * 9 + words(3) * 20)]
    out += [" ".join(words(n, 2)) for n in (30, 200, 1000, 3000)] + [" ".join((words(4, 2) * 8 + words(2, 2)) * 6) for _ in range(30)]
    return out


def test_every_run_is_found():
    rows = texts()
    runs, left = periods.collapse_runs(pa.array(rows))
    for text, found, rest in zip(rows, runs, left):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = all_runs(words)
        assert [tuple(r) for r in found.tolist()] == want, text
        assert rest.decode() == collapsed(words, want)


def test_report_and_texts(spark):
    rows = [*enumerate(texts()), (5, "a " * 24), (None, "b c " * 12), (900, "x y " * 150_000 + "z")]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id bigint, text string, start int, period string")
    want = []
    for i, text in rows:
        words = (text or "").split(" ") if i == 900 else re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 300_000, 2)] if i == 900 else all_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        want.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                     hashlib.sha256(collapsed(words, runs).encode()).hexdigest()))
    assert sorted(map(tuple, periods.run_report(docs).collect()), key=repr) == sorted(want, key=repr)
    cut = {r.doc_id: r for r in periods.drop_repetitions(docs).collect()}
    assert cut[0].text is None and cut[2].text == "  \t" and cut[5].text == "a" and cut[900].text == "x y z" and cut[5].period == "k"
    assert periods.run_report(docs.limit(0)).count() == 0
