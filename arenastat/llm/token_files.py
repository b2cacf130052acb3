"""Token files: the ids of a corpus as one long array with document ends.

Documents are dealt out by ranges of ``doc_id`` and encoded in order.  A file
holds blocks of consecutive documents: their ids as one little-endian array
(two bytes an id where the vocabulary allows) and the places where documents
end as Elias-Fano offsets.  Blocks are rows of Parquet files that Spark writes
and commits, so lost or repeated tasks leave no trace, and any store works
that Spark can write to.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat.llm.encoding import encoder
from arenastat.llm.offsets import Offsets, encode

_BLOCK = ("shard int, before long, n_tokens long, id_bytes int, doc_ids array<long>, ends binary, ids binary")


def write(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_tokens: int = 1 << 20) -> None:
    """Write the ids of every text, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a file that every worker can read.  Each
    document gets ``end_id`` after its own ids; a null or empty text has only
    that.  Null ids come first; rows with one id are ordered by a hash of
    their text.  A block ends with the document that takes it over
    ``block_tokens``.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def blocks(batches):
        coder, shard, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = struct.pack("<H" if coder.kind.itemsize == 2 else "<I", end_id)
        held, texts, size = [], [], 0

        def block():
            ends = np.cumsum([len(t) for t in texts]) // coder.kind.itemsize
            row = {"shard": shard, "before": before, "n_tokens": int(ends[-1]), "id_bytes": coder.kind.itemsize,
                   "doc_ids": held, "ends": encode(ends), "ids": b"".join(texts)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(coder.encode(text.as_py()) + end)
                held.append(doc_id)
                size += len(texts[-1]) // coder.kind.itemsize
                if size >= block_tokens:
                    yield block()
                    before += size
                    held, texts, size = [], [], 0
        if texts:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("ids", pa.binary())])
    rows.mapInArrow(blocks, _BLOCK).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row a document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as 32-bit integers)."""
    blocks = spark.read.parquet(path)
    # One row a written file: at most as many as the write had partitions.
    starts = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    placed = blocks.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("before")).alias("start"), "id_bytes", "doc_ids", "ends", "ids")

    def documents(batches):
        for batch in batches:
            for k in range(len(batch)):
                start, width, doc_ids, ends, ids = (batch.column(c)[k] for c in range(5))
                ids = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                ends = Offsets(ends.as_py()).all()
                begins = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + start.as_py()), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
