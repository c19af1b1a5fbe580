"""Parsing of headerless rating CSV lines ``movie_id,customer_id,rating``.

Every comma splits (no quoting) and trailing empty fields do not count, as with
Java's ``String.split``.  ``customer_id`` must be a 64-bit and ``rating`` a 32-bit
integer once stripped.  ``movie_id`` is compared as stripped text.  Bad lines go
to a quarantine with reason ``fields`` or ``number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rows import keep_rows
from tallyframe.functions.text import is_int32, is_int64, java_strip

RATING_COLUMNS = ["movie_id", "customer_id", "rating"]


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Every line with typed fields, ``rating_text`` and ``reason`` (null when well-formed).

    ``rating_text`` is the stripped third field as text: the co-rating graph groups
    on it, so ``5`` and ``05`` are different values there.  Each line is split and
    stripped once; select rows with :func:`accepted_ratings` or
    :func:`rating_rejects` rather than a filter on ``reason``.
    """
    split = lines.select("value", F.split(F.regexp_replace("value", r",+\z", ""), ",", -1).alias("_f"))
    f = F.col("_f")
    stripped = split.select(
        "value",
        F.coalesce(F.size(f), F.lit(0)).alias("_size"),
        F.array(*[java_strip(F.get(f, i)) for i in range(3)]).alias("_s"),
    )
    s = F.col("_s")
    customer, rating = F.get(s, 1), F.get(s, 2)
    reason = F.when(F.col("_size") < 3, F.lit("fields")).when(~(is_int64(customer) & is_int32(rating)), F.lit("number"))
    return stripped.select(
        "value",
        reason.alias("reason"),
        F.get(s, 0).alias("movie_id"),
        customer.try_cast("bigint").alias("customer_id"),
        rating.try_cast("int").alias("rating"),
        rating.alias("rating_text"),
    )


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Well-formed ratings keeping ``rating_text`` for grouping by the written value."""
    return keep_rows(parse_ratings(lines), F.col("reason").isNull(), [*RATING_COLUMNS, "rating_text"])


def read_ratings(lines: DataFrame) -> DataFrame:
    """Well-formed rating lines as typed rows; repeated lines give repeated rows."""
    return keep_rows(parse_ratings(lines), F.col("reason").isNull(), RATING_COLUMNS)


def rating_rejects(lines: DataFrame) -> DataFrame:
    """Lines that :func:`read_ratings` drops, as stored, with the first reason each fails."""
    return keep_rows(parse_ratings(lines), F.col("reason").isNotNull(), ["value", "reason"])
