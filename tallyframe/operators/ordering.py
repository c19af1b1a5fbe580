"""Global orderings, top-k and 1-based positions without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.workspace import checkpoint_root


def order_by_value(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Descending on the measure, ties broken by the keys ascending (range-partitioned sort)."""
    return df.orderBy(F.col(value).desc(), *[F.col(k).asc() for k in keys])


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge of at
    most ``n`` rows per partition, so only ``n`` rows are ever ranked together.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w).cast("int"))


_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in a global ``order``.

    A window without ``partitionBy`` would pull every row into one task.  Instead
    the rows are range-sorted, tagged with their partition index and offset
    inside it, and materialised with a reliable checkpoint so the numbering is
    stable under retries.  Partition sizes (one small row per partition) are
    turned into starting offsets and broadcast back.  The result stays in order
    within and across partitions.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_tag", _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_tag") - F.shiftleft(F.shiftright("_tag", _ROW_BITS), _ROW_BITS)
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.withColumn(name, F.col("_offset") + local + 1).drop("_tag", "_part", "_offset")
