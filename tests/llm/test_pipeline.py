"""All stages of the corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from caregap.llm import packing
from caregap.llm.queries import tokenizer_file


def prose(seed: int, n: int, toxic: bool = False) -> str:
    rng = np.random.default_rng(seed)
    words = [f"word{v}" for v in rng.integers(0, 4000, n)]
    if toxic:
        for i in range(0, n, 4):
            words[i] = ("vile", "hateful", "scum")[i % 3]
    return " ".join(words)


PASSAGE, QUESTION = prose(1, 52), prose(2, 15)
SPECIAL = {
    1000: None, 1001: "", 1002: "   ", 1003: prose(3, 160_000),  # over 1 MB
    1004: prose(4, 100), 1005: prose(4, 100),
    1007: prose(5, 80) + " " + PASSAGE + " " + prose(6, 80), 1008: PASSAGE + " " + prose(7, 200),
    1009: prose(8, 60) + " " + QUESTION + " " + prose(9, 60), 1010: prose(10, 120, toxic=True), 1011: "ein kurzer Text über nichts",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns named like those the stages use themselves."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(100 + i, 120, toxic=i % 4 == 0) for i in range(240)} | SPECIAL
    rows = [(i, t, "k", 1, "s") for i, t in texts.items()] + [(1011, SPECIAL[1011], "k", 1, "s")]
    spark.createDataFrame(rows, "doc_id bigint, text string, key string, spans int, root string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(240)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        assert {(r.key, r.spans, r.root) for r in docs.collect()} == {("k", 1, "s")}
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert len(kept[name]) == docs.count() or name == "toxicity"  # the repeated row goes with the near duplicates
    everything = set(range(240)) | set(SPECIAL)
    assert set(kept["toxicity"]) == everything - set(range(0, 240, 4)) - {1010}
    # The three texts without words are near duplicates of each other.
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {1001, 1002, 1005}
    cut = kept["repeated_passages"]
    assert all(PASSAGE[20:-20] not in (t or "") for t in cut.values())
    changed = {i for i, t in cut.items() if t != kept["near_duplicates"][i]}
    assert changed == {1007, 1008} and cut[1007].startswith(prose(5, 80)) and cut[1007].endswith(prose(6, 80)[8:])
    assert set(cut) - set(kept["decontamination"]) == {1009} and kept["decontamination"][1000] is None


def test_the_whole_run_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    tokens, places = defaultdict(int), defaultdict(int)
    for p in pieces:
        tokens[p.doc_id] += p.length
        places[p.sequence_id] += p.length
    assert max(places.values()) <= 1024 and {1000, 1003, 1007} <= set(tokens) and not {0, 1005, 1009, 1010} & set(tokens)
    assert all(tokens[p.doc_id] == p.doc_tokens for p in pieces) and tokens[1000] == 1


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
    assert packing.pack(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
