"""Text reports: one line per result row, written as a set of text files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_lines(report: DataFrame, path: str, line_column: str = "line") -> None:
    """Write the ``line`` column as text files under ``path``.

    The report must already be in report order within and across partitions (as
    produced by a global sort); part files are then in line order.  No row passes
    through the driver.
    """
    report.select(line_column).write.mode("overwrite").text(path)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their numbers, from the number of lines before each piece of a file."""
    piece, met = -1, 0
    for batch in batches:
        if batch.column("before").null_count:
            raise RuntimeError("the report was cut differently between two readings")
        before = batch.column("before").to_numpy()
        if not len(before):
            continue
        heads = np.flatnonzero(np.diff(before, prepend=-1))
        sizes = np.diff(heads, append=len(before))
        place = np.arange(1, len(before) + 1) - np.repeat(heads, sizes)
        if before[0] == piece:
            place[: sizes[0]] += met
        piece, met = before[-1], place[-1]
        yield pa.record_batch([pa.array(before + place), batch.column("line")], names=["line_no", "line"])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a report that :func:`write_lines` wrote, numbered from 1 through all its files.

    Lines are counted in one reading and numbered in another, so they are neither sorted nor saved.
    """
    piece = ["file_name", "file_block_start", "file_block_length"]
    lines = spark.read.option("lineSep", "\n").text(path).select(*[f"_metadata.{c}" for c in piece], F.col("value").alias("line"))
    number = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("bigint")
    earlier = Window.orderBy(number, "file_name", "file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("n"))
    befores = counts.select(*piece, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(F.broadcast(befores), piece, "left").select("before", "line").mapInArrow(_numbered, "line_no bigint, line string")
