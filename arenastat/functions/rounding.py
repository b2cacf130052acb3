"""Display rounding used by the serving tables.

Half-up rounding as ``floor(x + 0.5)``: percentages keep one decimal,
averages one or two decimals, gold and damage whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def pct(x: Column) -> Column:
    """Ratio -> percentage with one decimal."""
    return F.floor(x * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)


def r1(x: Column) -> Column:
    return F.floor(x * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)


def r2(x: Column) -> Column:
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(x: Column) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(x, ASCII_UPPER, ASCII_LOWER)
