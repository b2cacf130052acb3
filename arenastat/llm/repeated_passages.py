"""Passages of 400 bytes and more that a corpus holds twice.

The suffixes of all texts are radix-sorted to a depth of ``WINDOW`` bytes, the
most significant part first; those that stay equal to that depth begin the same
passage.  Sorting every suffix would cost many times the corpus, so suffixes
are sorted in runs.  The rarest-hashed ``KEY`` bytes of a window are its
anchor; equal windows have it in the same place, and about one byte in 185 is an
anchor.  The passes are:

1. by anchor and by all bytes that the run's windows cover: runs that stay
   together are repeated as a whole, and an anchor seen once ends the search;
2. for the others, by the bytes that ``STEP`` neighbouring windows share;
3. where that still leaves a choice, byte by byte.

Each pass shuffles only hashes and a few bytes of what the one before left
open, and counts groups instead of collecting them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.llm.joins import join_rows
from arenastat.llm.storage import stored
from arenastat.llm.texts import Block, mix, parts

WINDOW, KEY, STEP = 400, 32, 16
_ROW = ["doc_id", "print"]
_LOW = np.uint64(0xFFFFFFFF)


def _anchor_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's place and hash and the
    first and last window, as places in the block."""
    n = len(block.data)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none, none.view(np.uint64), none, none
    starts = np.arange(n - KEY + 1)
    hashes = block.hashes(starts, starts + KEY)
    # The least hash of each window, the leftmost of equal ones, by doubling.
    least, width, span = (hashes & ~_LOW) | starts.astype(np.uint64), 1, WINDOW - KEY + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n - WINDOW + 1], least[span - width:][:n - WINDOW + 1])
    place = (least & _LOW).astype(np.int64)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(place)]
    place[np.arange(len(place)) + WINDOW > ends] = -1
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.append(first[1:], len(place)) - 1
    use = place[first] >= 0
    first, last = first[use], last[use]
    return place[first], hashes[place[first]], first, last


def _runs(batches):
    for batch in batches:
        for part in parts(batch):
            block = Block(part.column(2))
            place, key, first, last = _anchor_runs(block)
            rows = np.searchsorted(block.offsets, first, "right") - 1
            whole = block.hashes(first, last + WINDOW) ^ mix((place - first).astype(np.uint64))
            begin, take = block.offsets[rows], pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(take), part.column(1).take(take), pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)),
                 *(pa.array((x - begin).astype(np.int32)) for x in (place, first, last))],
                names=[*_ROW, "key", "whole", "anchor", "first", "last"])


def _steps(batches):
    """For the open runs of each text, their windows in groups of ``STEP``:
    a hash of the bytes that the group shares and the few around these."""
    for batch in batches:
        for part in parts(batch):
            block, runs = Block(part.column(2)), part.column(3)
            rows = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy(zero_copy_only=False))
            runs = runs.flatten()
            begin = block.offsets[rows]
            anchor, first, last = (runs.field(k).to_numpy().astype(np.int64) + begin for k in range(3))
            near, far = (anchor - last) // STEP, (anchor - first) // STEP
            which = np.repeat(np.arange(len(anchor)), far - near + 1)
            step = np.arange(len(which)) - np.repeat(np.cumsum(far - near + 1) - (far - near + 1), far - near + 1) + near[which]
            at = anchor[which] - STEP * step
            end = at + WINDOW - STEP + 1
            rows, data = rows[which], block.data.tobytes()
            left, right = np.maximum(at - STEP + 1, block.offsets[rows]), np.minimum(end + STEP - 1, block.offsets[rows + 1])
            key = block.hashes(anchor, anchor + KEY)[which] ^ mix(step.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), pa.array(key.view(np.int64)),
                 pa.array(block.hashes(at, end).view(np.int64)),
                 pa.array([data[a:b] for a, b in zip(left, at)], pa.binary()),
                 pa.array([data[a:b] for a, b in zip(end, right)], pa.binary()),
                 pa.array((at - block.offsets[rows]).astype(np.int32)),
                 pa.array(np.maximum(0, at - last[which]).astype(np.int32)),
                 pa.array(np.minimum(STEP - 1, at - first[which]).astype(np.int32)), runs.field(3).take(pa.array(which))],
                names=[*_ROW, "key", "core", "before", "after", "at", "low", "high", "alone"])


def _removal(batches):
    """Counts for each text and a hash of what stays of it."""
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            again = np.ones(max(0, len(data) - WINDOW + 1), bool)
            if spans.is_valid:
                first, last, repeated = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                for value in (False, True):
                    for a, b in zip(first[repeated == value], last[repeated == value]):
                        again[a:b + 1] = value
            edges = np.zeros(len(data) + 1, np.int32)
            begins = np.flatnonzero(again)
            edges[begins] += 1
            edges[begins + WINDOW] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, len(data), int(gone.sum()), n_spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text without its repeated passages.

    A byte goes if it lies in a string of ``WINDOW`` bytes that also begins
    elsewhere in the corpus, the same text included; every copy goes, the first
    too.  One row a document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept_sha256`` (of the other bytes).
    Null texts are empty, and rows with equal id and text are two copies.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("print"), "text")
    place = "anchor int, first int, last int"
    runs = texts.mapInArrow(_runs, f"doc_id long, print long, key long, whole long, {place}")
    classes = stored(runs.groupBy("key", "whole").agg(
        (F.count("*") == 1).alias("alone"), F.min(F.struct(*_ROW, "anchor", "first", "last")).alias("run"))
        .select("key", "alone", "run.*"), "runs")

    # Runs that occur once have to be told from the others with their anchor.
    several = classes.groupBy("key").agg(F.count("*").alias("n"), F.max("alone").alias("some")).where("n > 1 AND some")
    left = classes.join(several.select("key"), "key").groupBy(*_ROW).agg(
        F.collect_list(F.struct("anchor", "first", "last", "alone")).alias("runs"))
    steps = stored(join_rows(texts, left, _ROW).select("doc_id", "print", "text", "runs").mapInArrow(
        _steps, "doc_id long, print long, key long, core long, before binary, after binary, at int, low int, high int, "
                "alone boolean"), "steps")
    core = ["key", "core"]
    variants = steps.groupBy(*core, "before", "after").agg(F.count("*").alias("n"))
    shared = variants.groupBy(*core).agg(F.count("*").alias("variants"), F.sum("n").alias("total")).where("total > 1")
    variants = stored(variants.join(shared, core), "variants")
    open_steps = stored(steps.where("alone").join(variants, [*core, "before", "after"]), "open-steps")
    equal = open_steps.where("n > 1").select(*_ROW, (F.col("at") - F.col("high")).alias("first"),
                                             (F.col("at") - F.col("low")).alias("last"))

    offset = F.col("offset")
    rest = STEP - 1 - offset
    string = F.xxhash64(*core, offset, F.when(offset > 0, F.expr("right(hex(before), 2 * offset)")).otherwise(""),
                        F.expr(f"left(hex(after), 2 * ({STEP - 1} - offset))"))
    strings = (variants.where("variants > 1").withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(STEP - 1))))
               .where((F.length("before") >= offset) & (F.length("after") >= rest)).select(string.alias("string")))
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = (open_steps.where("n = 1 AND variants > 1").withColumn("offset", F.explode(F.sequence("low", "high")))
              .select(*_ROW, (F.col("at") - offset).alias("first"), (F.col("at") - offset).alias("last"), string.alias("string")))
    single = single.join(again, "string", "left_semi").drop("string")

    # Windows are taken for repeated unless their run occurs once and no later pass found them.
    spans = (classes.where("alone").select(*_ROW, "first", "last", F.lit(False).alias("repeated"))
             .union(equal.union(single).withColumn("repeated", F.lit(True)))
             .groupBy(*_ROW).agg(F.collect_list(F.struct("first", "last", "repeated")).alias("spans")))
    return join_rows(texts, spans, _ROW, "left").select("doc_id", "text", "spans").mapInArrow(
        _removal, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
