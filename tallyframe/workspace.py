"""Where jobs put intermediate tables, checkpoints and file exports.

All such data lives under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster must be shared storage that every executor can reach.  When the
session has none and runs in local mode, a private temporary folder is used; on a
cluster an unset checkpoint folder is an error rather than a machine-local fallback.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder URI under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_path(uri: str) -> str | None:
    """The plain path of a ``file:`` URI (or bare path); None for other schemes."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Use this for a table that several branches of one plan read: without it each
    branch recomputes (and reshuffles) it, because the branches prune it
    differently and Spark cannot share their exchanges.  The saved copy lives in
    the session's shared checkpoint folder, so a lost executor does not force a
    recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
