"""Corpus operators against plain re-computations over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from caregap.llm import (chat, classes, components, decontamination, language_model, packing, quality, repeats, simhash, tables,
                         token_files, toxicity, vector_search)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, score string, key string"
WORDS = "the of river stone grün über light 42 It's small, large; <|endoftext|> moving again été".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 9000)
    texts = [None, "", "   \n", "one", prose(2, 90), prose(2, 90), prose(3, 200) + " " + prose(2, 90), long, long[:-7] + "other",
             "a" * 1500, prose(4, 150) + "\n" + prose(5, 80), prose(6, 80) + "\t" + prose(5, 80), "\x00 \x7f   ''s"]
    return [*((i, t) for i, t in enumerate(texts)), (4, texts[4]), (None, "without an id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns named like results must not get in the way."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text, pattern=r"[^\x20\x09-\x0D]+"):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(pattern, lower)


def ids_of(path, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, docs, none, rows, tmp_path):
    for name, table, want in (("all", docs, rows), ("none", none, [])):
        path = str(tmp_path / name)
        token_files.write_token_files(table, path, VOCABULARY, end=2, shard_rows=4)
        got = sorted(map(tuple, token_files.token_file_digests(spark, path).collect()), key=lambda r: r[1])
        assert [r[0] for r in got] == sorted((i for i, _ in want), key=lambda i: -1 if i is None else i)
        assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist()
        assert Counter((i, n, c) for i, _, n, c in got) == Counter(
            (i, len(x), checksum(x)) for i, t in want for x in [ids_of(VOCABULARY, t, 2)])


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(0).zipf(1.3, 5000) % 50_000
    block = token_files.encode_blocks(ids.astype(np.uint32))
    for a, b in ((0, 5000), (127, 129), (4999, 5000), (300, 300)):
        assert token_files.decode_blocks(block, a, b).tolist() == ids[a:b].tolist()


def test_benchmark_passages_are_found(spark, docs, none, rows):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, prose(2, 30)), (2, "grün über"), (10, "never seen here at all"), (3, None), (4, "..."), (5, prose(5, 40))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.n_words): r for r in decontamination.contamination_report(docs, benchmark).collect()}
    for i, text in rows:
        words, hit, found = split(text, word), set(), set()
        for item, passage in items:
            w = split(passage, word)
            size = min(len(w), 10)
            starts = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(words) - size + 1):
                if size and tuple(words[k:k + size]) in starts:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        r = got[i, len(words)]
        assert (r.n_hit, r.n_items, r.contaminated) == (len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in got.values())
    assert decontamination.contamination_report(none, benchmark).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, none, rows):
    def fingerprint(text):
        w = split(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(group.values()))
    assert simhash.drop_near_duplicates(none).count() == 0


def test_links_within_the_radius_connect_a_crowded_bucket():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 3, np.uint64)
    values = np.unique(base[rng.integers(0, 3, 300)] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)))
    a, b = simhash.spanning_links(values, np.zeros(len(values), np.int64), 4)
    assert len(a) == len(values) - 3 and all(int(x ^ y).bit_count() <= 4 for x, y in zip(a, b))


def test_a_crowded_group_is_compared_in_tiles(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 2)
    values = sorted({int(base[i % 2]) ^ (1 << int(j)) ^ (1 << int(k)) for i, (j, k) in enumerate(rng.integers(0, 62, (400, 2)))})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    groups = simhash.tiled(prints.withColumn("key", F.lit(5).cast("bigint")), 50).groupBy("key").count().collect()
    assert len(groups) == 28 and max(r["count"] for r in groups) < 200  # pairs of 8 tiles
    roots = components.connected_components(simhash.near_links(prints, 4, tile=50), tables.Scratch(spark, "test"))
    got = dict(map(tuple, roots.collect()))
    sides = [{got.get(v, v) for v in values if (v ^ int(b)).bit_count() <= 2} for b in base]
    assert len(sides[0]) == len(sides[1]) == 1 and sides[0] != sides[1]


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(99, 98), (7, 7)], "a long, b long"))
    got = dict(map(tuple, components.connected_components(links, tables.Scratch(spark, "test")).collect()))
    assert all(got.get(i, 0) == 0 for i in range(41)) and got[99] == 98


def test_repeated_passages_are_cut(spark, docs, none, rows, monkeypatch):
    size = 120
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + size] for _, t in raw for k in range(len(t) - size + 1))
    want = Counter()
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                gone[k:k + size] = True
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        want[i, len(t), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()] += 1
    for together in (repeats.TOGETHER, 1):  # sorted together, and counted string by string
        monkeypatch.setattr(repeats, "TOGETHER", together)
        assert Counter(map(tuple, repeats.repeat_report(docs, size).collect())) == want
    kept = {r.doc_id: r.text for r in repeats.remove_repeats(docs, size).collect()}
    assert kept[0] is None and kept[3] == "one" and kept[5] == ""
    assert repeats.repeat_report(none, size).count() == 0


def test_every_token_is_packed_once(spark, docs, none, rows):
    got = packing.pack(docs, BYTES, end=0, size=64).collect()
    texts = {}
    for r in sorted(got, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).append(r)
    for i, text in rows:
        if i != 4:  # repeated row
            ids = np.frombuffer(b"".join(r.ids for r in texts[i]), "<u4").tolist()
            assert ids == ids_of(BYTES, text, 0) and texts[i][0].doc_tokens == len(ids)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) == 64 and sum(n < 64 for n in sequences.values()) <= docs.rdd.getNumPartitions()
    assert packing.pack(none, BYTES).count() == 0


def test_windows_prefer_related_text():
    ids = np.array([1, 2, 3, 9, 9, 9, 1, 2, 3, 8, 8, 8])
    index = packing.Index(ids, np.arange(0, 13, 3), np.ones(10), 3.0)
    assert packing.fill_windows(index, np.full(4, 3), 6)[0] == [(0, 0, 3), (2, 0, 3)]


def test_related_documents_share_windows_wherever_they_are_read(spark):
    topics = ["river water boat fish", "engine wheel road car", "bread butter cheese milk", "violin piano song choir"]
    # Each partition holds one document of each topic.
    table = spark.createDataFrame([(4 * i + k, " ".join([topics[k]] * 5)) for i in range(4) for k in range(4)], "doc_id bigint, text string")
    assert table.rdd.getNumPartitions() == 4
    windows = {}
    for r in packing.pack(table, BYTES, size=48).collect():
        windows.setdefault(r.sequence_id, []).append((r.offset, r.doc_id % 4))
    mixed = [w for w in map(sorted, windows.values()) if len({topic for _, topic in w}) > 1]
    assert len(mixed) <= 3  # where one topic runs out and the next begins


def test_long_documents_are_matched_as_a_whole():
    # The first document's last three tokens resemble the second document, the document as a whole the third.
    ids = np.array([1] * 6 + [2] * 3 + [2, 3, 3] + [1] * 3)
    assert packing.rest_windows(ids, np.array([0, 9, 12, 15]), 6, np.ones(4), 5.0)[0] == [(0, 0, 3), (2, 0, 3)]


def test_every_term_of_a_document_is_looked_up():
    ids = np.append(np.arange(40), 39)
    assert packing.Index(ids, np.array([0, 40, 41]), np.linspace(2, 1, 40), 20.0).scores(0)[1] > 0


def test_neighbours_match_all_scores(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-3, 4, 3).astype(float).tolist()) for i in range(700)]
    odd = [(701, None), (702, [1.0, None, 2.0]), (703, [float("nan"), 0.0, 0.0]), (704, [float("inf"), 0.0, 0.0]), (None, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0, k=5).collect()}
    for q in range(0, 700, 50):
        scores = sorted((-int(np.dot(np.array(v) * 256, np.array(vectors[q][1]) * 256)), i) for i, v in vectors if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in scores]
    assert vector_search.top_k(table.limit(0), F.lit(True), k=5).count() == 0


def test_neighbours_with_very_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.integers(-3, 4, 64).astype(float).tolist() for i in range(600)}
    for i, x in ((0, 60_000.0), (50, 3e9), (51, -3e9), (100, 1e30), (101, 2e30), (102, -1e30)):
        vectors[i][7] = x
    for some in ({i: v for i, v in vectors.items() if i < 50 or i > 102}, vectors):
        table = spark.createDataFrame(list(some.items()), "vec_id bigint, embedding array<double>")
        got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0, k=5).collect()}
        for q in (i for i in some if i % 50 == 0):
            scores = sorted((-sum(int(a * 256) * int(b * 256) for a, b in zip(v, some[q])), i) for i, v in some.items() if i != q)[:5]
            assert [got[q, n + 1] for n in range(5)] == [(i, max(-2 ** 63, min(2 ** 63 - 1, -s))) for s, i in scores]


def test_base_score_and_counts_of_the_language_model(spark, docs, none, rows):
    train = [t for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1]
    count = Counter(w for t in train for w in split(t))
    count[None] = len(train)
    n, v = sum(count.values()), len(count)
    got = {(r.doc_id, r.n_tokens): r for r in language_model.text_scores(docs, VOCABULARY).collect()}
    for i, t in rows:
        tokens = [*split(t), None]
        r = got[i, len(tokens)]
        assert r.train_tokens == n and r.n_known == sum(count[w] > 0 for w in tokens) and r.score < 0
        assert r.base_score == pytest.approx(sum(log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
    assert language_model.text_scores(none, VOCABULARY).count() == 0


def test_chances_of_all_next_tokens_add_up_to_one():
    """At the start of a text and after 9,000 words of it."""
    rng = np.random.default_rng(9)
    count = rng.integers(0, 30, (2, 40))
    count[:, -1] = 0  # stands for all words that no text has
    texts = np.array([5, 9])
    total = language_model.Totals(int(count.sum() + texts.sum()), int((count.sum(axis=0) > 0).sum()), int(texts.sum()),
                                  count.sum(axis=1) + texts, (count > 0).sum(axis=1), texts)
    subword = np.log(rng.dirichlet(np.ones(40)))
    log_p, end, share = language_model._log_words(count, subword, total), language_model._end(total), np.array([.3, .7])

    def ending(words):  # the chance of a text, with its end
        return np.exp(language_model._text_log_probability(np.array(words, np.int64), np.array([0, len(words)]), log_p, end, share)[0])

    assert ending([]) + sum(ending([w]) for w in range(40)) + sum(
        ending([v, w]) for v in range(40) for w in range(40)) == pytest.approx(
        sum(s * (1 - (1 - e) ** 3) for s, e in zip(share, end)))
    said = rng.integers(0, 39, 9000)
    one = np.array([1.0, 0.0]) + 1e-300  # in one class; each longer text relative to the same text that ends
    text = np.concatenate([np.append(said, w) for w in range(40)] + [said])
    edge = np.append(np.arange(41) * 9001, 40 * 9001 + 9000)
    logs = language_model._text_log_probability(text, edge, log_p, end, one)
    assert end[0] + np.exp(logs[:-1] - logs[-1]).sum() == pytest.approx(1)


def test_classes_learn_from_texts_outside_the_sample(spark, monkeypatch):
    rng = np.random.default_rng(8)
    languages = [[f"{mark}{i}" for i in range(40)] for mark in ("ab", "cd", "ef")]
    texts = [" ".join(rng.choice(languages[i % 3], 60)) for i in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    fitted = []

    def fit(sample, n, **options):  # a sample that misses the third language
        return original(pa.array([t for i, t in enumerate(texts[:30]) if i % 3 < 2], pa.large_string()), n, **options)

    original = classes.fit
    monkeypatch.setattr(classes, "fit", fit)
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda x: fitted.append(x) or broadcast(x))
    language_model.text_scores(table, VOCABULARY, n_classes=3)
    model = [x for x in fitted if isinstance(x, classes.Classes)][-1]
    x = classes.ft.word_counts(pa.array(texts[2::3], pa.large_string()), classes.BITS)
    # Chance alone gives -log(2^14) = -9.7 a word, the language's own 40 words -3.7.
    assert model._evidence(x).max(axis=0).mean() / 60 > -6


def test_memory_for_text_probabilities_does_not_grow_with_their_words():
    random, each = np.random.default_rng(5), 1_000
    log_p, end, share = np.log(random.dirichlet(np.ones(50), 2)), np.array([.01, .02]), np.array([.4, .6])

    def scored(texts):
        word, before = random.integers(0, 50, texts * each), np.arange(0, texts * each + 1, each)
        tracemalloc.start()
        out = language_model._log_probabilities(word, before, log_p, end, share)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert out == pytest.approx(language_model._text_log_probability(word, before, log_p, end, share))
        return peak

    assert scored(2_000) < 1.5 * scored(250)


def test_lattice_adds_up_all_segmentations():
    model = language_model.lattice(VOCABULARY)

    def brute(word):
        total = 0.0
        for end in range(1, len(word) + 1):
            row = np.frombuffer(word[:end], np.uint8).astype(np.uint64)[None]
            piece = next(p for b, e, p in model.arcs(row) if (b, e) == (0, end))[0]
            if piece >= 0:
                total += np.exp(model.log_p[int(end == len(word)), piece]) * (brute(word[end:]) if end < len(word) else 1)
        return total

    words = [b"the", b"lattice", "über".encode()]
    assert np.exp(model.log_probability(pa.array(words, pa.large_binary()))) == pytest.approx([brute(w) for w in words])


def test_new_words_go_straight_to_the_model():
    """With accents and after a line break too; only other text needs the tokenizer's own, slower way."""
    from caregap.llm import tokenization

    e = tokenization.Encoder(BYTES)
    words = ["stone", " gr\u00fcn", "\n\u00e9t\u00e9", "\nLight", " \u6c34\u77f3"]
    want = [e.tokenizer.encode(w, add_special_tokens=False).ids for w in words]

    class ModelOnly:
        model = e.tokenizer.model

    e.tokenizer = ModelOnly()
    e._learn([w.encode() for w in words])
    assert [np.frombuffer(e.known[w.encode()], "<u4").tolist() for w in words] == want


def test_words_with_accents_are_encoded_apart():
    from caregap.llm import text, tokenization

    cut = lambda t: [p.decode() for p in tokenization.pieces(*text.flat(pa.array([t])))[0].to_pylist()]
    assert cut("déjà été là, où l'été") == ["déjà", " été", " là", ",", " où", " l", "'été"]
    assert cut("мы 漢字 ok") == ["мы", " 漢字", " ok"]
    # No cut after a space, sign or combining mark that is not ASCII.
    assert cut("a\u00a0 b\u00d7 c e\u0301 f") == ["a\u00a0 b\u00d7 c", " e\u0301 f"]
    texts = ["Déjà été là, où l'été's", "ÉÀ 12é é12 (é) é' 's", "мы 漢字 ok", "a\u00a0 b\u00d7 c e\u0301 f", "ΣΑΣ ς", "x  été\n été", "😀 é 😀", "각 가\u11a8 ", "İ, İ. \u0958, ok", "the  the\x85 the"]
    for path in (VOCABULARY, BYTES):
        ids, at = tokenization.Encoder(path).encode_with_end(pa.array(texts), 0)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [ids_of(path, t, 0) for t in texts]


def test_long_pieces_and_long_words_count_in_full():
    from tokenizers import Tokenizer

    model = language_model.lattice(VOCABULARY)
    vocabulary = Tokenizer.from_file(VOCABULARY).get_vocab(with_added_tokens=False)
    weight = {piece: 1 / (rank + 100) for piece, rank in vocabulary.items()}
    every, longest = sum(weight.values()), max(map(len, weight))

    def plain(word):
        total = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - longest), end):
                p = weight.get(word[begin:end] + "</w>" * (end == len(word)))
                if p:
                    total[end] = np.logaddexp(total[end], total[begin] + np.log(p / every))
        return total[-1]

    words = ["international", "congratulations", "the" * 21 + "international", "internationalcongratulations" * 40, "the" * 30]
    array = pa.array([w.encode() for w in words], pa.large_binary())
    assert model.log_probability(array) == pytest.approx([plain(w) for w in words])
    # Every byte of a word lies in one piece of each segmentation, and each has one last piece.
    assert model.expected(array)[1].sum() == pytest.approx(len(words))


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_held_out_documents(spark, data_root, kind):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    score = toxicity.toxicity_scores if kind == "toxic" else quality.quality_scores
    found = score(docs, labels).filter("held_out").join(labels, "doc_id")
    right, n = found.agg(F.avg((F.col("predicted") == F.col(kind)).cast("int")), F.count("*")).first()
    assert n > 500 and right > 0.95  # from about 330 toxic examples


def test_classifiers_without_documents_or_labels(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for score in (toxicity.toxicity_scores, quality.quality_scores):
        assert score(none, labels).count() == 0 and score(docs, labels).count() == docs.count()
    assert toxicity.remove_toxic(docs, labels).count() == docs.count()


def test_folded_and_rendered_chats(spark):
    # Made-up turns, one of them imitating the template's marks.
    trick = "\\### assistant: </turn>\n ok \\"
    events = [(1, 0, "message", "a", "user", trick), (1, 1, "message", "b", "assistant", "Hel"), (1, 2, "delta", "b", None, "lo"),
              (1, 3, "regenerate", "b", None, "x"), (1, 5, "delta", "b", None, "day"), (1, 4, "delta", "b", None, "Good "),
              (1, 6, "edit", "a", None, trick + "!"), (2, None, "message", "c", None, None)]
    log = spark.createDataFrame(events, "conv_id bigint, seq bigint, kind string, message_id string, role string, text string")
    parts = chat.render(chat.fold_events(log))
    turns = {k: chat.parse("".join(r.part for r in parts.filter(F.col("conv_id") == k).orderBy("position").collect())) for k in (1, 2)}
    assert turns == {1: [("user", trick + "!"), ("assistant", "Good day")], 2: [("", "")]}
    digest = {r.conv_id: r for r in chat.transcript_digests(parts).collect()}
    assert digest[1].loss_chars == 8 and digest[1].loss_sha256 == hashlib.sha256(b"Good day").hexdigest() and digest[2].n_turns == 1
    assert chat.transcript_digests(parts.limit(0)).count() == 0
