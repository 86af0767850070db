"""Training text as compact binary token files.

Ids are stored in blocks of 128 by patched frame of reference: each block keeps its smallest id, the rest as
differences packed at a width that suits most of them, and the few larger ones in a list of exceptions. The start of
every block is indexed, so any token can be read without decoding what lies before it.

A token table holds one row per segment of consecutive documents: the documents' ids and token counts, and the encoded
blocks. Its rows are written by Spark, so a task that is repeated after a lost executor leaves no trace, and any store
Spark writes to will do. Segments lie in ascending order of doc_id; a small second table holds the number of tokens
before each partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx
from caregap.llm.tokenization import encoder

BLOCK = 128
#: The share of a block's differences that its width must fit.
FITTING = 0.98

SEGMENT = ("shard int, start bigint, doc_id array<bigint>, tokens array<bigint>, n bigint, base binary, width binary, "
           "block_start binary, packed binary, exception_start binary, exception_at binary, exception binary")


def encode_blocks(ids: np.ndarray) -> dict[str, bytes | int]:
    """Pack ids; the parts of the result are the columns of a segment."""
    n = len(ids)
    rows = np.concatenate([ids, np.full(-n % BLOCK, ids[-1] if n else 0)]).astype(np.uint32).reshape(-1, BLOCK)
    base = rows.min(axis=1) if n else np.zeros(0, np.uint32)
    rest = rows - base[:, None]
    high = np.sort(rest, axis=1)[:, int(BLOCK * FITTING) - 1] if n else base
    width = np.ceil(np.log2(high.astype(np.float64) + 1)).astype(np.uint8)
    limit = (np.uint64(1) << width.astype(np.uint64))[:, None]
    over = rest >= limit
    start = np.zeros(len(rows) + 1, np.int64)
    start[1:] = np.cumsum(width.astype(np.int64) * (BLOCK // 8))
    out = np.zeros(start[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        here = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[here].astype("<u4").view(np.uint8).reshape(len(here), BLOCK, 4), axis=2, bitorder="little")[:, :, :w]
        out[start[here][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(here), -1), axis=1, bitorder="little")
    return {"n": n, "base": base.astype("<u4").tobytes(), "width": width.tobytes(), "block_start": start.astype("<u8").tobytes(),
            "packed": out.tobytes(), "exception_start": np.append(0, np.cumsum(over.sum(axis=1))).astype("<u4").tobytes(),
            "exception_at": np.nonzero(over)[1].astype(np.uint8).tobytes(), "exception": rest[over].astype("<u4").tobytes()}


def decode_blocks(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to ``last``, reading only the blocks they lie in."""
    last = segment["n"] if last is None else min(last, segment["n"])
    if last <= first:
        return np.zeros(0, np.uint32)
    a, b = first // BLOCK, (last - 1) // BLOCK + 1
    base = np.frombuffer(segment["base"], "<u4")[a:b]
    width = np.frombuffer(segment["width"], np.uint8)[a:b]
    start = np.frombuffer(segment["block_start"], "<u8")[a:b].astype(np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    out = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        here = np.flatnonzero(width == w)
        bits = np.unpackbits(packed[start[here][:, None] + np.arange(w * BLOCK // 8)], axis=1, bitorder="little")
        wide = np.zeros((len(here), BLOCK, 32), np.uint8)
        wide[:, :, :w] = bits.reshape(len(here), BLOCK, w)
        out[here] = np.packbits(wide, axis=2, bitorder="little").view("<u4")[:, :, 0]
    edge = np.frombuffer(segment["exception_start"], "<u4")[a:b + 1].astype(np.int64)
    at = np.frombuffer(segment["exception_at"], np.uint8)[edge[0]:edge[-1]]
    out[np.repeat(np.arange(b - a), np.diff(edge)), at] = np.frombuffer(segment["exception"], "<u4")[edge[0]:edge[-1]]
    return (out + base[:, None]).ravel()[first - a * BLOCK:last - a * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, shard_rows: int = 10_000) -> None:
    """Encode every text, add ``end`` to each, and write the token table to ``path`` in ascending order of doc_id.

    Null texts count as empty. Rows that repeat a doc_id are all kept, ordered by their text's hash; documents
    without an id come first. Partitions hold about ``shard_rows`` documents each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def encode(batches):
        from pyspark import TaskContext

        before, shard = 0, TaskContext.get().partitionId()
        for batch in tx.slices(batches, limit=1 << 20):
            ids, at = encoder(tokenizer).encode_with_end(batch.column("text"), end)
            yield tx.record(shard=pa.array([shard], pa.int32()), start=[before], doc_id=tx.one_list(batch.column("doc_id")),
                            tokens=tx.one_list(np.diff(at)), **{k: [v] for k, v in encode_blocks(ids).items()})
            before += len(ids)

    order = ("doc_id", F.xxhash64("text"))
    (rows.repartitionByRange(max(1, -(-rows.count() // shard_rows)), *order).sortWithinPartitions(*order)
     .mapInArrow(encode, SEGMENT).write.parquet(f"{path}/segments"))
    totals = spark.read.parquet(f"{path}/segments").groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect()
    starts = np.append(0, np.cumsum([r.n for r in totals])).tolist()
    spark.createDataFrame([(r.shard, s) for r, s in zip(totals, starts)], "shard int, before bigint").coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document, decoded from the files: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit)."""
    def decode(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, count = decode_blocks(row).astype("<u4"), np.array(row["tokens"], np.int64)
                ends = np.append(0, np.cumsum(count))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_id"], pa.int64()), "start": row["before"] + row["start"] + ends[:-1], "n_tokens": count,
                    "ids": tx.binaries(ids.view(np.uint8), ends * 4).cast(pa.binary())})

    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))  # a row per partition written
    return spark.read.parquet(f"{path}/segments").join(shards, "shard").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_digests(spark, path: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids, read from the files."""
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

