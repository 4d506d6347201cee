"""Availability and preference filters.

Preference filters run after scoring and never change a score, so the best
surviving row may score below 1. Each is a plain ``where`` that Catalyst can
push down, but never into the statistics branch of the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_BASES = ("prix", "prix_min", "prix_public")


def filter_available(df: DataFrame, basis: str = "prix_min") -> DataFrame:
    """Drop products without a current price, unless scoring on public price."""
    if basis not in PRICE_BASES:
        raise ValueError(f"unknown price basis {basis!r}")
    if basis == "prix_public":
        return df
    return df.where(F.col("prix").isNotNull())


_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


def filter_threshold(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value``; a missing value fails."""
    return df.where(_OPS[op](F.col(col), F.lit(value)))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with lo <= col <= hi, both ends included."""
    return df.where(F.col(col).between(lo, hi))


def filter_contains(df: DataFrame, col: str, pattern: str, negate: bool = False,
                    regex: bool = False) -> DataFrame:
    """Keep rows whose text holds ``pattern`` (case-sensitive), or lacks it."""
    c = F.col(col)
    hit = c.rlike(pattern) if regex else c.contains(pattern)
    return df.where(~hit if negate else hit)


def filter_equals(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """Keep rows equal to ``value``; with ``negate``, drop them and keep nulls."""
    c = F.col(col)
    return df.where(~c.eqNullSafe(value) if negate else c == value)
