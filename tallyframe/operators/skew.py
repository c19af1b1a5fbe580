"""Joining rows to one value per key when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key can spread over.
SALTS = 32


def salt(*columns: str) -> Column:
    """The part of its key that a row belongs to: repeatable, so a retried task deals rows alike."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int")


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` to ``per_key``, which has at most one row for each key.

    The rows of a key are dealt to salts by ``spread_by``.  A key's value is sent only to
    the salts its rows use, so there are never more copies than rows.
    """
    salted = rows.withColumn("_salt", salt(*spread_by))
    used = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    dealt = per_key.join(used, keys).withColumn("_salt", F.explode("_salt"))
    return salted.join(dealt, [*keys, "_salt"], "left").drop("_salt")
