"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times that the mix should take it.
Among all rates that meet the word targets, entropy balancing picks those that
change the corpus least (in relative entropy, each word counting once).  They
have the form exp(sum of one tilt for each constraint that the document falls
under), and Newton steps on the convex dual find the tilts.  Rates are then
rounded to whole copies so that each source's words stay near its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.llm.joins import join_rows
from arenastat.llm.storage import stored
from arenastat.llm.texts import free_name

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (in words) for each source.

    Sources in order of code points, null last, get the weights in turn and
    share the size of the corpus by them.  No target exceeds ``most`` times
    its source; the others take up the rest by weight.  Filling sources in the
    order in which they reach that limit finds the common level in one pass
    over the sources.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("reach", "source")
    place = F.row_number().over(by_name) - 1
    full = F.col("source_size") * most
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
               .withColumn("reach", full / F.col("weight")))
    whole, before = Window.partitionBy(), by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum(full).over(before), F.lit(0))
    shared = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "source", "level"))).over(whole)["level"]
    return (sources.withColumn("level", rest / shared).withColumn("level", F.coalesce(level, F.lit(0.0)))
            .select("source", "source_size", F.least(F.col("level") * F.col("weight"), full.cast("double")).alias("target")))


def balance(cells: DataFrame, constraints: dict[str, str], steps: int = 12) -> DataFrame:
    """``cells`` with the ``rate`` that meets all constraints.

    ``cells`` has the ``words`` of all documents that fall under the same
    constraints.  ``constraints`` maps a column that names a group to the one
    with the group's target.  Groups of one constraint don't overlap, so its
    part of the Hessian is diagonal, and a Newton step needs only the sum of
    words at the present rates within each group.
    """
    tilted = cells.withColumn("tilt", F.lit(0.0))
    for _ in range(steps):
        for group, target in constraints.items():
            now = F.sum(F.col("words") * F.exp("tilt")).over(Window.partitionBy(group))
            step = F.when(now > 0, F.col(target) / now - 1).otherwise(0.0)
            tilted = tilted.withColumn("tilt", F.col("tilt") + F.least(step, F.lit(1.0)))
    return tilted.withColumn("rate", F.exp("tilt")).drop("tilt")


def _round_cells(most: int):
    def whole_copies(groups: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
        """Copies of all documents of one size, from the largest size to the
        smallest, each making up for what the rounding before it left over."""
        cells = groups.sort_values("size", ascending=False)
        copies, left = [], 0.0
        for size, n, rate in zip(cells["size"], cells["documents"], cells["rate"]):
            due = rate * n * size + left
            copies.append(int(np.clip(round(due / size), 0, most * n)))
            left = due - copies[-1] * size
        return cells.assign(copies=copies)[["source", "size", "documents", "copies"]]

    return whole_copies


def mix(documents: DataFrame, most: int = 3, part_rows: int = 10_000) -> DataFrame:
    """One row a document: ``doc_id``, ``tie`` (a hash of its text), ``size``
    in words, ``source_size``, ``target`` and ``copies``.

    No document is taken more than ``most`` times; one without words never.
    Within a source, documents of one size differ by at most one copy, and the
    hash of their ids settles which get it.  They are counted in parts of about
    ``part_rows`` rows, so that a size shared by much of the corpus is not
    ranked in one task.
    """
    rows = stored(documents.select("doc_id", "source", F.xxhash64("text").alias("tie"),
                                   word_count(F.col("text")).alias("size")), "sizes")
    goals = stored(targets(rows, most=most), "targets")
    parts = rows.count() // part_rows + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(parts)))
    counted = stored(rows.where("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n")), "counts")
    cells = counted.groupBy("source", "size").agg(F.sum("n").alias("documents"))
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("words"))
    rates = balance(join_rows(sources, goals, ["source"]), {"source": "target"})
    cells = join_rows(cells, rates, ["source"]).select("source", "size", "documents", "rate")
    copies = cells.groupBy("source").applyInPandas(
        _round_cells(most), "source string, size long, documents long, copies long")

    # Of the copies beyond an equal share, each part gives out those left by the parts before it.
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    shares = counted.withColumn("before", before)
    shares = join_rows(shares, copies, ["source", "size"]).select(
        "source", "size", "part", F.floor(F.col("copies") / F.col("documents")).alias("each"),
        (F.col("copies") % F.col("documents") - F.col("before")).alias("extra"))
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("tie", "doc_id"), "doc_id")))
    taken = join_rows(ranked, shares, ["source", "size", "part"], "left").select(
        "doc_id", "source", "tie", "size",
        F.coalesce(F.col("each") + (F.col("rank") <= F.col("extra")).cast("long"), F.lit(0)).alias("copies"))
    return join_rows(taken, goals, ["source"]).select(
        "doc_id", "tie", "size", "source_size", "target", "copies")


def mixed(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it, with
    their own columns.  Rows that repeat an id and its text count as one."""
    tie, times = free_name(documents, "mix_tie"), free_name(documents, "mix_copies")
    copies = (mix(documents).groupBy("doc_id", F.col("tie").alias(tie)).agg(F.max("copies").alias(times))
              .where(F.col(times) > 0))
    rows = join_rows(documents.withColumn(tie, F.xxhash64("text")), copies, ["doc_id", tie])
    return rows.withColumn(tie, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*documents.columns)
