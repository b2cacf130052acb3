"""Near duplicates by DartMinHash signatures of five-word shingles.

A text is a weighted set: its shingles, each with the number of times that it
occurs.  Weight and time span a plane; every unit of weight and time is a cell
into which the shingle's own hash throws a random number of darts (one on
average).  A dart that lies within the text's weight falls to one of the
signature's coordinates, which keeps its earliest.  Two texts agree in a
coordinate as often as their weighted sets overlap, and a text needs only a few
darts a coordinate, however many shingles it has.

Texts that agree in all coordinates of a band are compared shingle by shingle,
so the signature only finds candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from arenastat.llm.components import components
from arenastat.llm.joins import join_rows
from arenastat.llm.storage import stored
from arenastat.llm.texts import Block, compute, free_name, mix

SHINGLE = 5
BANDS, ROWS = 30, 5
COUNTER_BITS = 20  # of a shingle's hash, to tell how common it is
BLOCK = 256  # texts of a band that one task compares with others at a time
_DARTS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])  # Poisson distribution of mean 1


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of five-word runs and their rows.  A text of one to four words
    has one shingle, all of them."""
    words = block.words()
    counts, rows = np.diff(words.first), words.rows()
    hashes, at = words.windows(SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        there = counts[short] > k
        whole[there] = mix(whole[there] * np.uint64(31) + words.hashes[words.first[short[there]] + k])
    found, row = np.concatenate((hashes, whole)), np.concatenate((rows[at], short))
    order = np.lexsort((found, row))
    return found[order], row[order]


def _signatures(elements: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The earliest dart of every coordinate, for rows that have elements."""
    size = BANDS * ROWS
    earliest = np.full(n * size, np.iinfo(np.int64).max)
    weights = np.bincount(rows, minlength=n)
    # Coordinates fill up after about size * log(size) darts.
    span = np.ceil(size * (math.log(size) + 2) / np.maximum(weights, 1)).astype(np.int64)
    begin, open_rows = np.zeros(n, np.int64), weights > 0
    while open_rows.any():
        use = open_rows[rows]
        row = rows[use]
        times = span[row]
        cell_row, first = np.repeat(row, times), np.repeat(np.cumsum(times) - times, times)
        time = np.arange(len(cell_row)) - first + begin[cell_row]
        cells = mix(np.repeat(elements[use], times) + mix(time.astype(np.uint64) + np.uint64(1)))
        darts = np.searchsorted(_DARTS, (cells >> np.uint64(11)) / 2.0**53)
        which = np.repeat(np.arange(len(cells)), darts)
        number = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cells[which] ^ mix(number.astype(np.uint64) + np.uint64(99)))
        place = cell_row[which] * size + (dart % np.uint64(size)).astype(np.int64)
        # The time of arrival also tells one dart from another: a cell number and 40 random bits.
        np.minimum.at(earliest, place, time[which] << 40 | (dart >> np.uint64(24)).astype(np.int64))
        begin += np.where(open_rows, span, 0)
        open_rows &= (earliest.reshape(n, size) == np.iinfo(np.int64).max).any(axis=1)
    return earliest.reshape(n, size)


def _bands(block: Block) -> list:
    """One hash a band; none for a text without words."""
    found, rows = _shingles(block)
    new = np.concatenate(([True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))) if len(found) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    repeat = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    elements = mix(found + mix(repeat.astype(np.uint64)))  # one element a unit of weight
    signatures = _signatures(elements, rows, len(block)).astype(np.uint64).reshape(len(block), BANDS, ROWS)
    bands = np.zeros((len(block), BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix(bands * np.uint64(31) + signatures[:, :, k] + np.uint64(1))
    some = np.bincount(rows, minlength=len(block)) > 0
    offsets = np.concatenate(([0], np.cumsum(some * BANDS)))
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands[some].ravel().view(np.int64)))]


def _shingle_bytes(block: Block) -> list:
    found, rows = _shingles(block)
    cuts = np.searchsorted(rows, np.arange(1, len(block)))
    return [[x.tobytes() for x in np.split((found >> np.uint64(32)).astype(np.uint32), cuts)]]


def _overlaps(batches):
    """Weighted Jaccard similarity of two sorted lists of shingle hashes."""
    for batch in batches:
        kept = []
        for k, (a, b) in enumerate(zip(batch.column("of_a"), batch.column("of_b"))):
            a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            left, n = np.unique(a, return_counts=True)
            right, m = np.unique(b, return_counts=True)
            _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
            shared = np.minimum(n[i], m[j]).sum()
            if 5 * shared >= 4 * (len(a) + len(b) - shared):
                kept.append(k)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _near(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` that are near copies."""
    sides = [shingles.select(F.col("node").alias(s), F.col("shingles").alias(f"of_{s}")) for s in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b").mapInArrow(
        _overlaps, "a long, b long")


def _mixed(met: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of ``met`` whose band holds texts of more than one group, with ``root``."""
    keys = ["band", "value"]
    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy(*keys).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return placed.join(mixed, keys, "left_semi")


def _frequencies(shingles: DataFrame) -> np.ndarray:
    """How often shingles occur, by the first ``COUNTER_BITS`` bits of their hashes.

    The table has one size for any corpus.  Tasks count their own texts, and
    slices of the counts are added up apart.
    """
    slices, schema = 64, "slice int, counts binary"

    def counted(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for column in batch.column(0):
                total += np.bincount(np.frombuffer(column.as_buffer(), np.uint32) >> np.uint32(32 - COUNTER_BITS), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(slices, dtype=np.int32)),
                                          pa.array([c.tobytes() for c in np.split(total, slices)])], names=["slice", "counts"])

    def added(batches):
        found = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[k] = found.get(k, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(
                [np.minimum(c, 2**31 - 1).astype(np.int32).tobytes() for c in found.values()])], names=["slice", "counts"])

    made = shingles.select("shingles").mapInArrow(counted, schema).repartition("slice").mapInArrow(added, schema)
    return np.concatenate([np.frombuffer(r.counts, np.int32) for r in sorted(made.collect())])


def _by_rare_shingles(met: DataFrame, shingles: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts of bands with several groups, by the shingles that near copies share.

    Texts with a long notice in common meet in many bands though few of them are
    near copies.  Put all shingles in one order, rare ones first: two texts that
    share 0.8 of theirs have one in common among the first fifth of each.  So
    only texts that meet there need to be compared, and common shingles, which
    come last, bring few texts together.  The result is like ``met``, with the
    text's ``size`` in shingles and how many are ``left`` from the one given on.
    """
    waiting = shingles.join(_mixed(met, roots).select("node").distinct(), "node", "left_semi")
    waiting = stored(waiting.select("node", "shingles"), "waiting-shingles")
    if waiting.isEmpty():
        return met.limit(0)
    counts = waiting.sparkSession.sparkContext.broadcast(_frequencies(waiting))

    def first(batches):
        for batch in batches:
            nodes, found, sizes, left = [], [], [], []
            for node, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(own.as_buffer(), np.uint32)
                repeat = np.arange(len(own)) - np.searchsorted(own, own)
                element = mix(own.astype(np.uint64) + (repeat.astype(np.uint64) << np.uint64(32)))
                order = np.lexsort((element, counts.value[own >> np.uint32(32 - COUNTER_BITS)]))
                found.append(element[order[:len(own) - -(-4 * len(own) // 5) + 1]].view(np.int64))
                nodes.append(np.full(len(found[-1]), node))
                sizes.append(np.full(len(found[-1]), len(own)))
                left.append(len(own) - np.arange(len(found[-1])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, found, sizes, left)],
                                             names=["node", "value", "size", "left"])

    rare = stored(waiting.mapInArrow(first, "node long, value long, size long, left long"), "rare-shingles")
    shared = rare.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    return stored(rare.join(shared, "value").select("node", F.lit(0).alias("band"), "value", "n", "size", "left"), "rare-bands")


def _rest_joined(met: DataFrame, compared: DataFrame, shingles: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after all texts that share a band are compared or joined.

    Every text has its turn in a band, a number below the count of texts there.
    A round compares those whose turn has come with all later ones that are not
    in their group yet, in blocks, and takes eight times as many turns as the one
    before, so groups grow together before most pairs come up.  Where the first
    shingle that two texts share comes too late in either for 0.8 to be left, they
    are no near copies and don't become a pair.
    """
    keys, done, turns = ["band", "value"], 0, 8
    waiting = met.withColumn("turn", F.expr("pmod(xxhash64(node), 1073741824) / 1073741824D * n"))
    while True:
        waiting = stored(_mixed(waiting.where(F.col("turn") >= done), roots), "waiting")
        if waiting.isEmpty():
            return roots
        blocks = F.ceil(F.col("n") / BLOCK)
        now = waiting.where(F.col("turn") < turns).select(
            *keys, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
            F.struct("turn", "node", "size", "left").alias("x"), F.col("root").alias("x_root"))
        later = waiting.select(*keys, F.pmod(F.xxhash64("node", "band"), blocks).alias("block"),
                               F.struct("turn", "node", "size", "left").alias("y"), F.col("root").alias("y_root"))
        enough = "9 * least(x.left, y.left) >= 4 * (x.size + y.size)"
        pairs = now.join(later, [*keys, "block"]).where(f"x < y AND x_root <> y_root AND {enough}").select(
            F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        links = stored(_near(pairs, shingles), "near")
        if not links.isEmpty():
            roots = stored(components(roots.toDF("a", "b").union(links)), "roots")
        compared, waiting = compared.union(pairs), waiting.drop("root")
        done, turns = turns, 8 * turns


def groups(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` of every row: rows with one ``group_id`` are
    copies or near copies of each other, directly or through others.

    Near copies share at least 0.8 of their five-word shingles, repeats
    counted.  ``group_id`` is the lowest ``doc_id`` of the group.  Equal texts
    go by one representative from the start, so a text that fills much of the
    corpus is one node.  Texts that share a band are first compared with the one
    that meets most others there.  Those that stay apart are then compared with each
    other where they share one of their rarest shingles, until all of them are
    compared or in one group.  Texts without words are nobody's copies, and rows
    without an id stay alone with a null ``group_id``.
    """
    keyed = documents.select("doc_id", "text", F.md5("text").alias("print"))
    rows = stored(compute(keyed, ["doc_id", "print"], [StructField("bands", ArrayType(LongType()))], _bands), "signatures")
    known = rows.where("doc_id IS NOT NULL AND size(bands) > 0")
    texts = stored(known.groupBy("print").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "texts")

    banded = texts.select("node", F.posexplode("bands").alias("band", "value"))
    met = stored(join_rows(banded, banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1"),
                           ["band", "value"], "inner"), "bands")
    reach = met.groupBy("node").agg(F.sum("n").alias("reach"))
    centres = met.join(reach, "node").groupBy("band", "value").agg(
        F.max_by("node", F.struct("reach", -F.col("node"))).alias("centre"))
    pairs = stored(met.join(centres, ["band", "value"]).where("node <> centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct(), "pairs")

    members = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    prints = texts.select("node", "print").join(members, "node")
    compared = keyed.join(prints, (F.col("doc_id") == F.col("node")) & (keyed["print"] == prints["print"])).select("node", "text")
    shingles = stored(compute(compared, ["node"], [StructField("shingles", BinaryType())], _shingle_bytes)
                      .dropDuplicates(["node"]), "shingles")
    links = stored(_near(pairs, shingles), "near")
    roots = stored(components(links), "roots")
    roots = _rest_joined(_by_rare_shingles(met, shingles, roots), pairs, shingles, roots)
    classes = texts.select("print", "node").join(roots, "node", "left").select(
        "print", F.coalesce("root", "node").alias("group_id"))
    found = rows.select("doc_id", "print", (F.size("bands") > 0).alias("some")).join(classes, "print", "left")
    return found.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.when(F.col("some"), F.col("group_id")).otherwise(
        F.col("doc_id"))).alias("group_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without copies and near copies of others: of each group
    one row with the lowest id stays, or one without an id if none has any."""
    row = free_name(documents, "row")
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.col(row).alias("row"))
    found = groups(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    first = rows.select(row, order.alias("order")).join(found, row).groupBy("group_id").agg(F.min("order").alias("order"))
    return rows.join(first.select(F.col("order.row").alias(row)), row, "left_semi").select(*documents.columns)
