"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    where: Column | None = None) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    The rows are those whose ids hash lowest, so reruns take the same ones.
    Labels that are null or neither 0 nor 1 don't count; of several labels of
    one id the highest does.  At most ``rows`` ids are broadcast, which keeps
    the texts from being shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .where(F.lit(True) if where is None else where)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select(F.col("doc_id"), F.col("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(2 * rows)
