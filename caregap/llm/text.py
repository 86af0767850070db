"""Arrow text columns as flat byte arrays, and words cut from them with array operations.

Every function takes one Arrow batch at a time, so memory is bounded by the batch. Null texts count as
empty. ASCII letters can be lower-cased; all other characters keep their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once inside a task.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Digits, letters and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def row_key(*columns: str) -> Column:
    """A key made of a row's content, so that it is the same whenever and wherever the row is read again."""
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns))


def flat(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins, with the total length at the end."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None else np.zeros(0, np.uint8)
    return (LOWER[data] if lower else data), at - at[0]


def binaries(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """Byte strings that lie one after another in ``data``; ``at`` as ``flat`` returns it."""
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(at, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def words(data: np.ndarray, at: np.ndarray, part_of_word: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The maximal runs of word bytes in each text, in order, and the number of words before each text."""
    inside = part_of_word[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    first, last = at[:-1][filled], at[1:][filled] - 1
    starts[first], stops[last] = inside[first], inside[last]
    begin = np.flatnonzero(starts)
    return binaries(data[inside], np.append(0, np.cumsum(np.flatnonzero(stops) + 1 - begin))), np.searchsorted(begin, at)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all elements of the given ranges, range after range."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``limit`` bytes at most; a longer text stands alone."""
    for batch in batches:
        size = flat(batch.column(column))[1][1:]
        begin = 0
        while begin < batch.num_rows:
            done = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
              column: str = "text") -> DataFrame:
    """Apply ``function`` to batches of whole rows, each of bounded text size."""
    def run(batches):
        for batch in slices(batches, column):
            out = function(batch)
            if out is not None and out.num_rows:
                yield out

    return docs.mapInArrow(run, schema)


def record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def one_list(values: pa.Array | np.ndarray) -> pa.Array:
    """All values as the list of a single row."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def hashed_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run of non-white-space) of all texts, in order, and the number of words before each text."""
    found, before = words(*flat(column, lower), ~SPACE)
    chars, at = np.frombuffer(found.buffers()[2], np.uint8), np.frombuffer(found.buffers()[1], np.int64)
    if not len(found):
        return np.zeros(0, np.uint64), before
    # A word's hash is a difference of running sums, brought back to power 0 by the inverse of its first power.
    up, down = np.full(len(chars), _BASE, np.uint64), np.full(len(chars), pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    total = np.append(np.uint64(0), np.cumsum(_CODE[chars] * np.multiply.accumulate(up), dtype=np.uint64))
    first = at[:-1]
    return mixed((total[at[1:]] - total[first]) * np.multiply.accumulate(down)[first]), before
