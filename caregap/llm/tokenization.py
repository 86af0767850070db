"""Token ids of whole texts by a ``tokenizers`` file, with each distinct piece of text encoded once per task.

Tokenizers that split text into words before merging give a text the ids of its words, one after another. Texts are
therefore cut where such a split is certain, and the library encodes each distinct piece.
"""

from __future__ import annotations

import codecs
import os
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from caregap.llm import text as tx

#: New pieces after which a Python worker forgets those it has not met since the last time, about 200 bytes each.
GENERATION = 400_000
#: Bytes of text cut into pieces at once; more would need more memory and save little time.
AT_ONCE = 3 << 20
#: Stands between pieces that are encoded in one go; its middle character marks the place among the ids.
_BETWEEN = "\n\x7f\n"

# Kinds of bytes for the cuts: 0 space, 1 part of a letter, 2 digit, 3 sign, 4 apostrophe, 5 part of any other character.
_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91] = _KIND[97:123] = 1
_KIND[48:58] = 2
_KIND[39] = 4
_KIND[128:] = 5
_KIND[:9] = _KIND[14:32] = _KIND[127] = 5
#: Whether a text may be cut between two kinds: where a word ends before a space, and between letters, digits and signs.
_CUT = np.zeros((6, 6), bool)
_CUT[1:4, 0] = True
for _a, _b in ((1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (1, 4), (2, 4)):
    _CUT[_a, _b] = True
#: The characters by which byte-level vocabularies spell the 256 bytes: printable ones as they are, others from U+0100 on.
_ODD = [*range(33), *range(127, 161), 173]
_SPELLED = "".join(chr(256 + _ODD.index(b) if b in _ODD else b) for b in range(256))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each character of up to three bytes is a letter and stays letters when a tokenizer normalizes it.

    In old versions of Unicode as well as in new ones, since tokenizers have their own tables.
    """
    def letter(c: str) -> bool:
        return unicodedata.category(c)[0] == unicodedata.ucd_3_2_0.category(c)[0] == "L"

    return np.array([letter(c) and all(map(letter, unicodedata.normalize("NFC", c).lower())) for c in map(chr, range(1 << 16))])


@lru_cache(maxsize=1)
def _is_word():
    """A match for texts of letters alone, with or without a space or a line break before them."""
    edges = np.flatnonzero(np.diff(_letters(), prepend=False, append=False)).tolist()
    ranges = "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2]))
    return re.compile(f"[ \n]?[{ranges}]+").fullmatch


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of every byte of UTF-8 texts."""
    kind = _KIND[data]
    lead = np.flatnonzero(data >= 0xC2)
    for low, high, size in ((0xC2, 0xE0, 2), (0xE0, 0xF0, 3)):
        at = lead[(data[lead] >= low) & (data[lead] < high)]
        code = data[at].astype(np.int64) & (0x3F >> size - 1)
        for i in range(1, size):
            code = code << 6 | data[at + i] & 0x3F
        at = at[_letters()[code]]
        for i in range(size):
            kind[at + i] = 1
    return kind


def pieces(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into pieces that can be encoded alone, and the number of pieces before each text."""
    kind = _kinds(data)
    starts = np.ones(len(data), bool)
    starts[1:] = _CUT[kind[:-1], kind[1:]]
    starts[at[:-1][at[:-1] < at[1:]]] = True
    begin = np.flatnonzero(starts)
    return tx.binaries(data, np.append(begin, len(data))), np.searchsorted(begin, at)


def _cut(data: np.ndarray, at: np.ndarray) -> list[bytes]:
    """The byte strings that lie one after another in ``data``; many times faster than Arrow's own conversion."""
    raw, at = data.tobytes(), at.tolist()
    return [raw[a:b] for a, b in zip(at, at[1:])]


class Encoder:
    """Encodes columns of texts; ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.between = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.mark = len(self.between) // 2
        # A normalizer costs more per call than the longer text does.
        self.joins = self.tokenizer.normalizer is not None
        # Lower-casing first leaves fewer distinct pieces where the tokenizer would do it anyway.
        self.lower = self.joins and self.tokenizer.normalizer.normalize_str("AZ") == "az"
        # Whether a word goes to the model as it is, byte by byte with the space before it, but without a line break.
        split = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str("Ab c\u00e0\nEf")
        self.direct = not self.joins and [w for w, _ in split or ()] == ["Ab", "\u0120c\u00c3\u0142", "\u010a", "Ef"]

    def _learn_words(self, words: list[bytes]) -> None:
        tokenize = self.tokenizer.model.tokenize
        line_break = [t.id for t in tokenize(_SPELLED[10])]
        spelled = codecs.charmap_decode(b"\0".join(words), "strict", _SPELLED)[0].split(_SPELLED[0]) if words else []
        for word, text in zip(words, spelled):
            if text[0] == _SPELLED[10]:
                self.known[word] = array("I", line_break + [t.id for t in tokenize(text[1:])]).tobytes()
            else:
                self.known[word] = array("I", [t.id for t in tokenize(text)]).tobytes()

    def _learn(self, new: list[bytes]) -> None:
        plain, rest = [], []
        if self.direct:
            self._learn_words([piece for piece in new if _is_word()(piece.decode())])
        for piece in new:
            if piece in self.known:
                continue
            text = piece.decode()
            (plain if self.joins and text.split() == [text.removeprefix(" ")] and "\x7f" not in text else rest).append((piece, text))
        for i in range(0, len(plain), 5_000):
            part = plain[i:i + 5_000]
            joined = _BETWEEN + _BETWEEN.join(t for _, t in part) + _BETWEEN
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            mark = np.flatnonzero(ids == self.between[self.mark]) * 4
            raw, after, before = ids.tobytes(), (len(self.between) - self.mark) * 4, self.mark * 4
            self.known.update((piece, raw[a + after:b - before]) for (piece, _), a, b in zip(part, mark[:-1].tolist(), mark[1:].tolist()))
        for i in range(0, len(rest), 5_000):
            part = rest[i:i + 5_000]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast([t for _, t in part], add_special_tokens=False)]
            at = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))) * 4
            self.known.update(zip((piece for piece, _ in part), _cut(np.fromiter(chain.from_iterable(ids), "<u4"), at)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids before each text."""
        size = tx.flat(texts)[1]
        edges = np.unique(np.searchsorted(size, np.arange(0, size[-1] + AT_ONCE, AT_ONCE), "right") - 1)
        edges = np.unique(np.append(edges, [0, len(texts)]))
        parts = [self._encode(texts.slice(a, b - a)) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        if not parts:
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        count = np.concatenate([np.diff(at) for _, at in parts])
        return np.concatenate([ids for ids, _ in parts]), np.append(0, np.cumsum(count))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = tx.flat(texts)
        found, before = pieces(tx.LOWER[data] if self.lower else data, at)
        coded = found.dictionary_encode()
        distinct = _cut(*tx.flat(coded.dictionary))
        if len(self.known) > GENERATION:
            self.known, self.older = {}, self.known
        packed = list(map(self.known.get, distinct))
        missing = [i for i, ids in enumerate(packed) if ids is None]
        if missing:
            new = []
            for i in missing:
                piece = distinct[i]
                ids = self.older.get(piece)
                if ids is None:
                    new.append(piece)
                else:
                    self.known[piece] = ids
            self._learn(new)
            for i in missing:
                packed[i] = self.known[distinct[i]]
        size = np.fromiter(map(len, packed), np.int64, len(packed))
        ids = tx.binaries(np.frombuffer(b"".join(packed), np.uint8), np.append(0, np.cumsum(size)))
        out, ends = tx.flat(ids.take(coded.indices))
        out, ends = out.view("<u4"), ends[before] // 4
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            return self._whole(raw, at, out, ends)
        return out, ends

    def _whole(self, raw: bytes, at: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, with texts that spell out a special token encoded in one go, since cuts could run through it."""
        parts = []
        for i in range(len(at) - 1):
            text = raw[at[i]:at[i + 1]]
            parts.append(np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")
                         if any(s in text for s in self.special) else ids[ends[i]:ends[i + 1]])
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))

    def encode_with_end(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The same, with the id ``end`` after each text."""
        ids, ends = self.encode(texts)
        return np.insert(ids, ends[1:], end), ends + np.arange(len(ends))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, which later tasks of that worker go on using."""
    return Encoder(path)
