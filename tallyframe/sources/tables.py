"""Loading the input tables by name from a folder of Parquet files or from raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (nothing is inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder of text files: ``value STRING``.

    Use this for CSV lines stored as plain text; Parquet line tables go through
    :func:`read_table`.
    """
    return spark.read.schema(schemas.LINES).text(path)
