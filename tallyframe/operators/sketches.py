"""Approximate answers with stated error bounds: distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, log_entries: int = 13) -> DataFrame:
    """``(keys..., est)``: distinct values of ``column`` per key, in one partially aggregated pass.

    A theta sketch of up to 2**log_entries entries counts exactly while all values fit;
    beyond, its relative standard error is about 2**(-log_entries / 2), here 1.1%.
    """
    sketch = F.theta_sketch_agg(column, log_entries)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("est"))


def heavy_hitters(words: DataFrame, tracked: int = 100_000, report: int = 200) -> DataFrame:
    """``(word, est)``: the ``report`` most frequent words by a frequent-items sketch.

    Estimates are never too low, and too high by a few of N / ``tracked`` at most for N words.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {report}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("est"))
