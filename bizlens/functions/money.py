"""Money arithmetic.

Ledger amounts are doubles with at most a few decimals.  Sums are taken in DECIMAL so a
total never depends on the order in which partitions are combined; results are rounded
half away from zero once, at the end, and returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlens.functions.text import col_

# Exact for every amount with up to six decimals and up to 24 integer digits.
DEC = "decimal(30,6)"


def dec(c: str | Column) -> Column:
    """Amount as an exact decimal (null stays null)."""
    return col_(c).cast(DEC)


def dsum(c: str | Column) -> Column:
    """Order-independent sum of an amount column."""
    return F.sum(dec(c))


def rnd(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero and return a double."""
    return F.round(col_(c), digits).cast("double")


def pct(part: str | Column, whole: str | Column, digits: int = 1, zero_when_zero: bool = True) -> Column:
    """100 * part / whole, rounded; 0 (or null) when whole is 0 or null."""
    p, w = col_(part).cast(DEC), col_(whole).cast(DEC)
    val = F.round(p * F.lit(100) / w, digits).cast("double")
    fallback = F.lit(0.0) if zero_when_zero else F.lit(None).cast("double")
    return F.when(w.isNull() | (w == 0), fallback).otherwise(val)


def change_pct(cur: str | Column, prev: str | Column, digits: int = 1) -> Column:
    """(cur - prev) / |prev| * 100, rounded; null when prev is 0 or null."""
    c, p = col_(cur).cast(DEC), col_(prev).cast(DEC)
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("double")).otherwise(
        F.round((c - p) * F.lit(100) / F.abs(p), digits).cast("double"))
