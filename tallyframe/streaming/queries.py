"""The streaming jobs run over a folder of tables: each streams its input table to the end and returns the result.

A stream keeps its progress and its log under ``root``; run again with the same one, it goes on
with the files that have been added to its input table since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyframe.sources.tables import read_table, table_path
from tallyframe.streaming.changes import current_objects, current_outcomes, stream_changes
from tallyframe.workspace import fresh_folder


def stream_changes_query(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    objects = read_table(spark, folder, "store_objects")
    root = stream_changes(spark, objects, table_path(folder, "store_changes"), root)
    return current_objects(spark, objects, root)


def stream_change_outcomes_query(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    objects = read_table(spark, folder, "store_objects")
    root = stream_changes(spark, objects, table_path(folder, "store_changes"), root)
    return current_outcomes(spark, objects, root)
