"""Writing a job's named outputs under one folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.reports import write_lines
from tallyframe.workspace import fresh_folder


class JobOutput:
    """A folder holding the tables and text reports written by one job run."""

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = "job"):
        self.spark = spark
        self.folder = (folder or fresh_folder(spark, name)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def report(self, name: str, report: DataFrame) -> None:
        """Write the ``line`` column of an ordered report as text files."""
        write_lines(report, self.path(name))


def written_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Write ``report`` as a text file set under a fresh output folder; return the report.

    Reports are numbered from a saved (checkpointed) ordering, so the returned rows
    are the lines that were written.
    """
    JobOutput(spark, name=name).report(name, report)
    return report
