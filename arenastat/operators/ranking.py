"""Per-key ranking operators built on window functions.

``latest_per_key`` keeps one row per key (top-1), ``top_n_per_group`` keeps a
ranked top-N.  Both use ``row_number`` over a hash-partitioned window; Spark
plans a partial ``WindowGroupLimit`` before the shuffle, so a hot key sends at
most N rows per map task through the exchange instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row by ``order`` (a total order)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group by ``order``, numbered 1..n."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of each group by ``order`` (1-based)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))
