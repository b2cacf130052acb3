"""Benchmark passages in a corpus, also with other numbers, names or units.

Words become a template: numbers, units and names are replaced by their type.
Runs of eight template words are joined by hash, which finds passages whose
values were changed.  Runs that have the item's own values always count.  In
the others of one alignment of a document with an item, each value of the item
must stand for the same value of the document wherever it occurs, and the other
way round, as it does in a question that was set anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.llm.texts import Block, mix, parts

WINDOW = 8
#: So many words in a row are a leak, however long the item is.
PASSAGE = 25
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees kmh mph"
).split()
#: Bits of the filter of benchmark windows; the filter has this size for any benchmark.
FILTER_BITS = 26
SLICES, _SLICE = 16, "slice int, bits binary"
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (1, 2, 3))
_DIGIT, _UPPER, _LOWER, _STOP = (np.isin(np.arange(256), list(x)) for x in (
    b"0123456789", bytes(range(65, 91)), [*range(97, 123), *range(128, 256)], b".!?:;\n\"|"))
_WINDOWS = "doc_id long, print long, place int, hash long, slots array<long>"


def _unit_hashes() -> np.ndarray:
    words = Block(pa.array([" ".join(UNITS)])).plain_words()
    return np.sort(words.hashes)


def _template(block: Block):
    """The words of a block with placeholders for values, and the hash of the
    value that stands at each (0 for an ordinary word)."""
    words, data = block.plain_words(), block.data
    values, first = words.hashes, data[words.starts]
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    before = np.concatenate(([0], words.ends[:-1]))
    opens = (stops[words.starts] > stops[before]) | np.isin(np.arange(len(words)), words.first)
    kind = np.where(_UPPER[first] & _LOWER[second] & (words.ends - words.starts > 1) & ~opens, _NAME, np.uint64(0))
    units = _unit_hashes()
    near = units[np.minimum(np.searchsorted(units, values), len(units) - 1)]
    kind = np.where(near == values, _UNIT, kind)
    kind = np.where(_DIGIT[first], _NUMBER, kind)
    words.hashes = np.where(kind > 0, kind, values)
    return words, np.where(kind > 0, values, np.uint64(0)).view(np.int64)


def _window_rows(batches, wanted=None):
    """The template windows of each text, or those whose hash is in a filter."""
    for batch in batches:
        for part in parts(batch):
            block = Block(part.column(2))
            words, values = _template(block)
            hashes, at = words.windows(WINDOW)
            # Windows of values alone all look alike as templates; these go by their values.
            bare = np.flatnonzero(np.convolve(values == 0, np.ones(WINDOW, np.int64), "valid")[at] == 0) if len(at) else at
            own = np.zeros(len(bare), np.uint64)
            for k in range(WINDOW):
                own = mix(own * np.uint64(31) + values[at[bare] + k].view(np.uint64))
            hashes[bare] = own
            if wanted is not None:
                bits = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                found = np.flatnonzero(wanted[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
                hashes, at = hashes[found], at[found]
            rows = words.rows()[at]
            slots = values[at[:, None] + np.arange(WINDOW)].ravel() if len(at) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)),
                pa.array((at - words.first[rows]).astype(np.int32)), pa.array(hashes.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW, pa.int32()), pa.array(slots))],
                names=["doc_id", "print", "place", "hash", "slots"])


def _filter_slices(batches):
    """A partition's filter, in slices: the bits of all its windows' hashes."""
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for batch in batches:
        bits = (batch.column("hash").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        np.bitwise_or.at(table, bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES, dtype=np.int32)),
                                      pa.array([x.tobytes() for x in np.split(table, SLICES)])], names=["slice", "bits"])


def _either(batches):
    """One row a slice: the bits that any partition set."""
    found = {}
    for batch in batches:
        for k, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
            found[k] = found.get(k, 0) | np.frombuffer(bits.as_buffer(), np.uint8)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([x.tobytes() for x in found.values()])],
                                         names=["slice", "bits"])


def _has_run(places: Column, length: int) -> Column:
    """Whether sorted distinct places hold ``length`` that follow each other."""
    follows = F.transform(places, lambda x, k: F.get(places, k + (length - 1)) == x + (length - 1))
    return F.array_contains(F.filter(follows, lambda x: x.isNotNull()), True)


def leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """The leaks of ``leaks_by_text`` per document: rows that share an id count as one."""
    return leaks_by_text(documents, benchmark, share).groupBy("doc_id", "item_id").agg(
        F.max("found").alias("found"), F.max("same_values").alias("same_values"))


def leaks_by_text(documents: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``doc_id``, ``print`` (hash of the text), ``item_id``, ``found`` (share of the
    item's windows that the document has) and ``same_values`` (whether its values are the item's own)
    of every leak: ``found`` is at least ``share``, or the document has
    ``PASSAGE`` words of the item in a row.

    An item under eight words is too short to tell and matches nothing, as do
    null texts.  A filter of fixed size drops nearly all windows of documents
    that no item has before the rest are joined.
    """
    text = lambda df, key: df.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    items = (text(benchmark, "item_id").where("doc_id IS NOT NULL").mapInArrow(_window_rows, _WINDOWS)
             .select(F.col("doc_id").alias("item_id"), F.col("place").alias("item_place"), "hash",
                     F.col("slots").alias("item_slots")))
    # Filters are joined before the driver sees them, so it holds one of fixed size.
    tables = items.select("hash").repartition(4).mapInArrow(_filter_slices, _SLICE).repartition("slice").mapInArrow(_either, _SLICE)
    wanted = np.zeros((SLICES, (1 << FILTER_BITS - 3) // SLICES), np.uint8)
    for row in tables.collect():
        wanted[row.slice] = np.frombuffer(row.bits, np.uint8)
    wanted = wanted.ravel()
    shared = documents.sparkSession.sparkContext.broadcast(wanted)
    found = text(documents, "doc_id").mapInArrow(lambda batches: _window_rows(batches, shared.value), _WINDOWS)

    alignment = ["doc_id", "print", "item_id", "shift"]
    met = found.join(items, "hash").select(
        "doc_id", "print", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "item_place",
        F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("own")).alias("pairs")) \
        .withColumn("changed", F.exists("pairs", lambda p: p["item"] != p["own"]))
    # One row for each pair of values in the windows with a changed value.
    values = met.where("changed").select(*alignment, F.explode(F.filter("pairs", lambda p: p["item"] != 0)).alias("pair"))
    fits = values.select(*alignment, "pair.item", "pair.own").distinct().groupBy(*alignment).agg(
        (F.greatest(F.count("*") - F.count_distinct("item"), F.count("*") - F.count_distinct("own")) == 0).alias("fits"))
    aligned = met.groupBy(*alignment).agg(
        F.collect_set("item_place").alias("all"), F.collect_set(F.when(~F.col("changed"), F.col("item_place"))).alias("equal"))
    keys = [F.col(f"a.{k}").eqNullSafe(F.col(f"f.{k}")) for k in alignment]
    fitting = aligned.alias("a").join(fits.alias("f"), keys, "left").select(
        "a.doc_id", "a.print", "a.item_id", F.col("f.fits").isNull().alias("same"),
        F.array_sort(F.when(F.coalesce("f.fits", F.lit(True)), F.col("a.all")).otherwise(F.col("a.equal"))).alias("places"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("windows"))
    # A place that several alignments share counts once.
    places = fitting.select("doc_id", "print", "item_id", "same", F.explode("places").alias("place"),
                            _has_run(F.col("places"), PASSAGE - WINDOW + 1).alias("passage"))
    return (places.groupBy("doc_id", "print", "item_id")
            .agg(F.count_distinct("place").alias("n"), F.max("passage").alias("passage"), F.min("same").alias("same_values"))
            .join(sizes, "item_id").withColumn("found", F.col("n") / F.col("windows"))
            .where((F.col("found") >= share) | F.col("passage"))
            .select("doc_id", "print", "item_id", "found", "same_values"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found.  Rows without an id, or
    with the id of another row, are judged by their own text."""
    leaked = leaks_by_text(documents, benchmark).select(F.col("doc_id").alias("leaked_id"), "print").distinct()
    same = documents["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(documents["text"]) == leaked["print"])
    return documents.join(leaked, same, "left_anti")
