"""Small text helpers shared by jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def part(col: Column, index: int, sep: str = ":") -> Column:
    """The 1-based ``index``-th ``sep``-separated part ('' when missing)."""
    return F.split_part(col, F.lit(sep), F.lit(index))


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def version_key(col: Column, parts: int = 3) -> list[Column]:
    """Sort keys for dotted versions: each part read as an integer, so that
    16.10 sorts after 16.9.  Missing or non-integer parts are NULL."""
    return [F.split_part(col, F.lit("."), F.lit(i + 1)).try_cast("int") for i in range(parts)]
