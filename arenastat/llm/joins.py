"""Joins in which null keys equal each other."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.llm.texts import free_name


def join_rows(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, which both sides have, taking null for a value.  The
    keys appear once, from the left side."""
    names = {k: free_name(left, f"{k}_of_right") for k in keys}
    right = right.withColumnsRenamed(names)
    met = reduce(and_, (F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()))
    joined = left.join(right, met, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*names.values())
