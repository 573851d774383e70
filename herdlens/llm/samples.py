"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all rows if there are no more than that.

    The same key is always in or out together, and the choice doesn't depend on how the
    table is partitioned.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS)) < F.lit(size * STEPS // total))


def part_of(key: Column, parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 for each key, to hold rows out."""
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))
