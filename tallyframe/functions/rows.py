"""Keeping rows by a check on costly parsed columns without computing them twice.

Catalyst pushes a filter below the projection that defines the columns it tests,
substituting each column's defining expression into the predicate.  For a reason
column built from a regex split, that recomputes the split for every reference.
Dropping rows inside a generator instead (``explode`` of an array that is null
for unwanted rows) is not pushed down, so the projections below it each run once
and stay in whole-stage code.  Stacked projections are themselves safe: Catalyst
only merges them when that does not repeat a costly expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, keep: Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows of ``df`` where ``keep`` is true (null counts as false)."""
    row = F.array(F.struct(*columns))
    return df.select(F.explode(F.when(keep, row)).alias("_r")).select("_r.*")
