"""Pairs put in order: the same as a plain sort, in parts, and saved in few bytes."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyframe.plans import ratings


def _members(spark, factor=1):
    return spark.range(3000).select((F.col("id") * F.col("id") % 7).alias("g"), ((F.col("id") * 37 % 211 - 90) * factor).alias("c"))


def _saved_bytes(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def _many_links(spark):
    """A folder with ratings made up for the test: 1,000 customers who agree on one movie."""
    folder = tempfile.mkdtemp(prefix="ratings-")
    spark.range(1000).select(F.concat(F.lit("1,"), "id", F.lit(",5")).alias("value")).write.parquet(f"{folder}/rating_lines.parquet")
    return folder


def test_the_graph_is_saved_in_few_bytes_and_sorted_once(spark):
    before = _saved_bytes(spark)
    graph = ratings.co_rating_graph_query(spark, _many_links(spark))
    assert "rangepartitioning" not in graph._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in graph.limit(2).collect()] == [(0, 1, 1), (0, 2, 1)]
    # The table and the text report are most of it.
    assert _saved_bytes(spark) - before < 30 * graph.count()


def test_the_graph_report_is_saved_in_few_bytes(spark):
    before = _saved_bytes(spark)
    report = ratings.co_rating_graph_report_query(spark, _many_links(spark))
    assert [tuple(r) for r in report.orderBy("line_no").limit(2).collect()] == [(1, "(0,1) 1"), (2, "(0,2) 1")]
    assert _saved_bytes(spark) - before < 30 * report.count()
