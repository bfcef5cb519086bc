"""Token-id files: many documents' ids in one array, with compact boundaries.

A token file set is a Parquet folder of blocks.  A block holds the ids of
consecutive documents as one little-endian array and the end of each document
in Elias-Fano form: the low bits of the ends packed side by side and the high
bits as a unary bit string, about two bits per document plus the low bits
instead of 64.  ``select`` on the unary string gives any boundary without
unpacking the others.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.tokenizing import ChunkCache, share_file
from matchframe.session import checkpoint_dir

BLOCK_TOKENS = 1_000_000
BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, n_tokens long, id_bytes int, "
                "low_bits int, low binary, high binary, ids binary")


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        # Rank directory: set bits before each byte of the unary string.
        counts = np.bitwise_count(np.frombuffer(high, np.uint8))
        self.ranks = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        places = np.arange(low_bits)
        low = np.packbits((values[:, None] >> places & 1).astype(np.uint8), bitorder="little")
        unary = np.zeros((top >> low_bits) + count + 1, np.uint8)
        unary[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(unary, bitorder="little").tobytes())

    def select(self, k: int) -> int:
        """The k-th value, from 0."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        byte = int(np.searchsorted(self.ranks, k, "right")) - 1
        rest, bits = k - int(self.ranks[byte]), self.high[byte]
        for _ in range(rest):
            bits &= bits - 1
        place = 8 * byte + (bits & -bits).bit_length() - 1
        first = k * self.low_bits
        last = first + self.low_bits
        word = int.from_bytes(self.low[first // 8:(last + 7) // 8], "little") >> first % 8
        return (place - k) << self.low_bits | word & ((1 << self.low_bits) - 1)

    def decode(self) -> np.ndarray:
        """All values."""
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        high = np.flatnonzero(bits)[:self.count] - np.arange(self.count)
        if not self.low_bits:
            return high
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")
        low = low[:self.count * self.low_bits].reshape(self.count, self.low_bits).astype(np.int64)
        return high << self.low_bits | low @ (1 << np.arange(self.low_bits))


def library_cache(path: str) -> ChunkCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()  # one character of a token stands for one byte
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return ChunkCache(lambda chunks: [
        e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)], token_bytes=token_bytes)


def _block(shard: int, number: int, doc_ids: list, parts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    width = 2 if not len(ids) or ids.max() < 65536 else 4
    ends = EliasFano.encode(np.cumsum([len(p) // 4 for p in parts]))
    return {"shard": shard, "block": number, "doc_ids": doc_ids, "n_tokens": len(ids),
            "id_bytes": width, "low_bits": ends.low_bits, "low": ends.low, "high": ends.high,
            "ids": ids.astype(f"<u{width}").tobytes()}


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text and write the ids in ascending doc_id order.

    Every document ends with ``end_id``, so NULL and empty texts have one id.
    Rows without doc_id come first; rows that share one are ordered by their
    text.  A document is never cut; a block ends once it holds
    ``block_tokens`` ids.  ``path`` must not exist yet.
    """
    name, end = share_file(docs, tokenizer_file), np.array([end_id], "<u4").tobytes()

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), ("low_bits", pa.int32()),
                        ("low", pa.binary()), ("high", pa.binary()), ("ids", pa.binary())])

    def blocks(batches):
        cache, shard = library_cache(SparkFiles.get(name)), TaskContext.get().partitionId()
        doc_ids, parts, size, number = [], [], 0, 0
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), cache.encode(texts), strict=True):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= block_tokens:
                    yield pa.RecordBatch.from_pylist([_block(shard, number, doc_ids, parts)], schema)
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_block(shard, number, doc_ids, parts)], schema)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file set, in no particular order.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (unsigned, over the ids as little-endian 32-bit integers).
    """
    blocks = spark.read.parquet(path)

    def documents(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}")
                ends = EliasFano(len(b["doc_ids"]), b["low_bits"], b["low"], b["high"]).decode()
                starts = np.concatenate(([0], ends[:-1]))
                codes = [zlib.crc32(ids[s:e].astype("<u4").tobytes())
                         for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()),
                    "shard": pa.array([b["shard"]] * len(ends), pa.int32()),
                    "block": pa.array([b["block"]] * len(ends), pa.int32()),
                    "inner_start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array(codes, pa.int64())})

    # Ids before each block: within its shard, and in the shards before.
    sizes = blocks.select("shard", "block", "n_tokens")
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    firsts = sizes.join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .alias("block_start"))
    return blocks.select("doc_ids", "shard", "block", "id_bytes", "low_bits", "low", "high", "ids").mapInArrow(
        documents, "doc_id long, shard int, block int, inner_start long, n_tokens long, ids_crc32 long"
    ).join(firsts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("inner_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and index them.

    The result reads the files, so they stay until the shared folder is
    cleaned.  See :func:`write_token_files` and :func:`read_token_files`.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer_file, path)
    return read_token_files(spark, path)
