"""Text reports read back: every line has its number, whatever pieces the files are read in."""

import os

from pyspark.sql import functions as F

from tallyframe.sources.reports import read_report, write_lines


def _saved_files(spark):
    return sum(len(files) for _, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")))


def test_lines_are_numbered_without_saving_them(spark, tmp_path):
    lines = spark.range(0, 30_000, 1, 3).select(F.concat(F.lit("line "), "id").alias("line"))
    write_lines(lines, str(tmp_path / "report"))
    before = _saved_files(spark)
    settings = {"spark.sql.files.maxPartitionBytes": "50000", "spark.sql.files.openCostInBytes": "0", "spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    kept = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = read_report(spark, str(tmp_path / "report"))
        assert found.rdd.getNumPartitions() > 3
        assert sorted(tuple(r) for r in found.collect()) == [(i + 1, f"line {i}") for i in range(30_000)]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert _saved_files(spark) == before


def test_an_empty_report(spark, tmp_path):
    write_lines(spark.range(0).select(F.lit("x").alias("line")), str(tmp_path / "report"))
    assert read_report(spark, str(tmp_path / "report")).collect() == []
