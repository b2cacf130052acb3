"""A Merkle manifest of a corpus: one digest for all of it, and for every
document the proof that ties it to that digest.

Documents are the leaves of one tree per language, ordered by ``doc_id``; up to
eight neighbours share a parent, and the roots of the languages form a last tree.
A task hashes the subtree of one block of leaves.  The upper levels come from a
butterfly exchange between blocks: in each round, blocks at the same place of up
to eight neighbouring subtrees swap those subtrees' roots, and each of them
hashes the common parent.  After the last round every block knows the root and
all digests above it that its proofs need, so nothing is sent back down.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.llm.storage import stored

FANOUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _field(value: Column | str) -> Column:
    """A value with its length in bytes in front, or ``-`` for null, so that
    no two rows give the same text."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(fields: list[Column | str]) -> Column:
    return F.sha2(F.concat(*map(_field, fields)), 256)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` and its ``size``.

    Rows are dealt out by ranges of ``order``, so a tree that holds most rows
    spreads over many tasks; only row counts of ranges are summed up.
    """
    by = [F.col(c).asc_nulls_first() for c in order]
    rows = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(F.col("tree").alias("of_tree"), "part", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(runs, (F.col("tree") == F.col("of_tree")) & (part == F.col("part"))).select(
        *leaves.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _exchange(blocks: DataFrame) -> DataFrame:
    """The root of each tree at every one of its blocks, with the ``path`` there.

    ``blocks`` has ``tree``, ``block`` (its place from 0 on), ``blocks`` (how many
    the tree has) and ``root``; other columns stay.  ``path`` lists, level by
    level, the digests left and right of the block's own ancestor.  A last
    subtree with fewer blocks than its neighbours lets them stand in for the
    missing ones, at most once more per block and round.
    """
    kept = [c for c in blocks.columns if c != "root"]
    state = blocks.withColumn("path", F.expr("cast(array() AS array<struct<left: string, right: string>>)"))
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        rising = F.col("blocks") > span
        subtree, lane = F.floor(F.col("block") / span), F.col("block") % span
        present = F.least(F.lit(span), F.col("blocks") - subtree * span)
        swapped = state.select("*", subtree.alias("subtree"), lane.alias("home"), F.explode(F.sequence(
            lane, F.when(rising, F.lit(span - 1)).otherwise(lane), present)).alias("lane"))
        own = F.when(F.col("lane") == F.col("home"), F.struct(*kept, "path"))
        groups = swapped.groupBy("tree", F.floor(F.col("subtree") / FANOUT).alias("parent"), "lane").agg(
            F.array_sort(F.collect_list(F.struct("subtree", "root", own.alias("own")))).alias("met"))
        digests = lambda rows: F.array_join(F.transform(rows, lambda m: m["root"]), "")
        each = groups.select("met", F.explode(F.filter("met", lambda m: m["own"].isNotNull())).alias("me"))
        level = F.struct(digests(F.filter("met", lambda m: m["subtree"] < F.col("me.subtree"))).alias("left"),
                         digests(F.filter("met", lambda m: m["subtree"] > F.col("me.subtree"))).alias("right"))
        rising = F.col("me.own.blocks") > span
        state = each.select(*(F.col(f"me.own.{c}").alias(c) for c in kept),
                            F.when(rising, F.sha2(digests(F.col("met")), 256)).otherwise(F.col("me.root")).alias("root"),
                            F.when(rising, F.concat("me.own.path", F.array(level))).otherwise(F.col("me.own.path")).alias("path"))
        state, span = stored(state, "exchange"), span * FANOUT
    return state


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(rows: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a block's subtree from its leaves up to its root.  Only a
    block that is the whole tree may end below ``height`` levels."""
    levels, whole = [list(rows["leaf"])], rows["blocks"].iloc[0] == 1
    while len(levels[-1]) > 1 or not whole and len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return levels


def _block_root(rows: pd.DataFrame, height: int) -> pd.DataFrame:
    root = _levels(rows.sort_values("place"), height)[-1][0]
    return rows[["tree", "block", "blocks"]].head(1).assign(root=root)


def _proofs(rows: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proof digest and folded root of each leaf of one block."""
    rows, above = rows.sort_values("place"), above.iloc[0]
    levels = _levels(rows, height)[:-1]
    upper = [(p["left"], p["right"]) for p in above["path"]]
    upper_text = "".join(left + right for left, right in upper)
    proofs, folded = [], []
    for k, digest in enumerate(rows["received"]):
        siblings = []
        for nodes in levels:
            begin = k - k % FANOUT
            left, right = "".join(nodes[begin:k]), "".join(nodes[k + 1:begin + FANOUT])
            siblings += left, right
            digest, k = _digest(left + digest + right), k // FANOUT
        for left, right in upper:
            digest = _digest(left + digest + right)
        proofs.append(_digest("".join(siblings) + upper_text))
        folded.append(digest)
    return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "leaf": rows["leaf"], "subroot": above["subroot"],
                         "root": above["root"], "proof_sha256": proofs, "folded_root": folded})


def manifest(documents: DataFrame, received: str = "text", height: int = 4) -> DataFrame:
    """The place of every row in the corpus digest, and whether a copy fits.

    ``received`` names the column with each document's text as a copy has it.
    Returned per row: ``doc_id``; ``leaf``, the digest of its fields; ``subroot``
    of its language; ``root`` of the corpus; ``proof_sha256``, over the digests
    that lead from the leaf to the root; ``folded_root``, which they give for the
    received text; ``verified``, whether that equals ``root``.  One task hashes the
    lowest ``height`` levels of a block, which has ``8 ** height`` leaves.

    Null values differ from empty ones.  Null ids and a null language come first;
    repeated rows are leaves of their own, and rows that share an id go by digest.
    Texts of any length are hashed where they are read, and only digests are
    shuffled.  Other columns are ignored; an empty table gives no rows.
    """
    leaves = documents.select("doc_id", "lang", _field("lang").alias("tree"), leaf_digest(FIELDS).alias("leaf"),
                              leaf_digest([*FIELDS[:-1], received]).alias("received"))
    width = FANOUT**height
    placed = stored(_placed(leaves, ["lang", "doc_id", "leaf", "received"]).withColumns({
        "block": F.floor(F.col("place") / width), "blocks": F.ceil(F.col("size") / width)}), "placed")
    roots = placed.select("tree", "block", "blocks", "place", "leaf").groupBy("tree", "block").applyInPandas(
        lambda rows: _block_root(rows, height), "tree string, block long, blocks long, root string")
    blocks = _exchange(stored(roots, "blocks")).withColumnRenamed("root", "subroot")

    languages = placed.where("place = 0").select("lang", F.col("tree").alias("language")).join(
        blocks.where("block = 0").select(F.col("tree").alias("language"), F.col("subroot").alias("root")), "language")
    top = _placed(languages.withColumn("tree", F.lit("")), ["lang"]).select(
        "tree", "language", F.col("place").alias("block"), F.col("size").alias("blocks"), "root")
    top = _exchange(top).select(F.col("language").alias("tree"), "root", F.col("path").alias("last"))
    above = blocks.join(top, "tree").select("tree", "block", "subroot", "root", F.concat("path", "last").alias("path"))

    proved = placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(
        lambda rows, above: _proofs(rows, above, height), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
