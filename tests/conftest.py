import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-test-"))
    yield session
    session.stop()


def rows(df, ndigits: int = 9):
    """Rows as sorted, comparable tuples (floats rounded, bytes normalised)."""

    def norm(v):
        if isinstance(v, float):
            return round(v, ndigits)
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, dict):
            return tuple(norm(x) for x in v.values())
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    data = df.collect() if hasattr(df, "collect") else df
    return sorted((tuple(norm(x) for x in r) for r in data), key=repr)
