"""Combining one-row summaries without joins.

A global aggregation (``groupBy().agg``) always yields exactly one row, even
over empty input.  ``one_row`` stacks such rows (each with its own columns)
with ``unionByName(allowMissingColumns=True)`` and folds them with ``max``,
which skips the NULL padding — no cross or constant-key join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    return stacked.groupBy().agg(*[F.max(c).alias(c) for c in cols])
