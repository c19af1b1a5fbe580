"""Running totals per key when one key may hold many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values of the order column that one window partition spans, as a power of two.
CHUNK_BITS = 20


def totals_before(rows: DataFrame, key: str, order: str, sums: Sequence[str], chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Adds ``<c>_before`` for each column of ``sums``, and ``<order>_before``, to ``rows``.

    They are the sum over the key's rows with a smaller ``order``, 0 if there are none, and
    the greatest such ``order``, null if there is none.  ``rows`` has one row for each
    (key, order), and ``order`` is an integer.  Sums run inside chunks of ``order`` and then
    over the chunks' totals, so a hot key spreads over as many tasks as it has chunks.
    """
    inside = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_chunk", F.shiftright(order, chunk_bits))
    chunks = rows.groupBy(key, "_chunk").agg(*[F.sum(c).alias(c) for c in sums], F.max(order).alias(order))
    earlier = chunks.select(
        key, "_chunk", *[F.sum(c).over(across).alias(f"_{c}") for c in sums], F.max(order).over(across).alias("_last")
    )
    within = rows.select(
        "*", *[F.sum(c).over(inside).alias(f"{c}_before") for c in sums], F.max(order).over(inside).alias(f"{order}_before")
    )
    zero = F.lit(0).cast("bigint")
    return within.join(earlier, [key, "_chunk"]).withColumns(
        {f"{c}_before": F.coalesce(f"{c}_before", zero) + F.coalesce(f"_{c}", zero) for c in sums}
        | {f"{order}_before": F.coalesce(f"{order}_before", "_last")}
    ).drop("_chunk", "_last", *[f"_{c}" for c in sums])
