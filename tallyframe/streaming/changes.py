"""Keeping the object table current from a streamed log of requests.

Two streams read the log.  One keeps each key's requests in Spark's state store and logs, for
every batch, the outcomes it brings or changes and what the keys hold from then on, named by the
request that put it.  The other saves the payloads of the puts once, so they are never sorted
or kept as state.  A request arriving after higher sequence numbers still takes effect in order,
and a batch costs no more late in a long log than early on (see ``timeline``).

The current table is the stored objects overlaid with what every changed key holds.  Both streams
checkpoint their progress and skip batches that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe import schemas
from tallyframe.operators import keyed
from tallyframe.streaming.batchlog import BatchLog
from tallyframe.streaming.counts import parquet_stream
from tallyframe.streaming.timeline import RequestOutcomes
from tallyframe.workspace import fresh_folder

#: The state store that keeps its data on disk; stateful processors need it.
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Groups that requests without effect are spread over.
_PARTS = 256
_PAYLOADS = "seq bigint, data binary"


def stateful(spark: SparkSession, start: Callable[[], None]) -> None:
    """Run ``start`` with the state store that stateful processors need; the session's own setting is put back."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        start()
    finally:
        if before is None:
            spark.conf.unset(_STORE)
        else:
            spark.conf.set(_STORE, before)


def log_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Publish the outcomes of one batch, once."""
    if not log.is_committed(batch_id):
        log.write("outcomes", batch, batch_id)
        log.commit(batch_id)


def stream_requests(objects: DataFrame, requests: DataFrame, payloads: DataFrame, root: str) -> None:
    """Drain a stream of requests into the log under ``root``.

    ``requests`` has ``seq``, ``key``, ``op`` (null if the request is invalid) and ``target``, which
    is kept with the outcome.  ``payloads`` is the stream of ``(seq, data)`` of the valid puts.
    """
    spark, log = objects.sparkSession, BatchLog(objects.sparkSession, f"{root}/log")
    part = F.when(F.col("op").isNull(), F.pmod(F.xxhash64("seq"), F.lit(_PARTS))).otherwise(-1).cast("int")
    grouped = requests.select("seq", "op", "target", "key", part.alias("part")).groupBy("key", "part")
    stored = objects.select("key", F.lit(-1).alias("part")).groupBy("key", "part")
    outcomes = grouped.transformWithState(RequestOutcomes(), RequestOutcomes.SCHEMA, "update", "none", initialState=stored)

    def start() -> None:
        outcomes.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: log_batch(log, batch, batch_id)
        ).option("checkpointLocation", f"{root}/checkpoints/requests").trigger(availableNow=True).start().awaitTermination()

    stateful(spark, start)
    # The payloads come second, so none is missing of a request that has an outcome.
    payloads.writeStream.format("parquet").option("path", f"{root}/payloads").option(
        "checkpointLocation", f"{root}/checkpoints/payloads"
    ).trigger(availableNow=True).start().awaitTermination()


def stream_changes(
    spark: SparkSession,
    objects: DataFrame,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Drain change files under ``source`` into the log under ``root``; returns ``root``."""
    root = (root or fresh_folder(spark, "change-stream")).rstrip("/")
    changes = parquet_stream(spark, source, schemas.CHANGES, max_files_per_trigger)
    op = F.when(keyed.is_valid_change(), F.col("op"))
    requests = changes.select("seq", "key", op.alias("op"), F.lit(None).cast("string").alias("target"))
    puts = changes.filter(keyed.is_valid_change() & (F.col("op") == "put")).select("seq", "data")
    stream_requests(objects, requests, puts, root)
    return root


def _latest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What changed keys hold, the outcome of every request, and the payloads of the puts."""
    log = BatchLog(spark, f"{root.rstrip('/')}/log")
    logged = log.read("outcomes", StructType.fromDDL(RequestOutcomes.SCHEMA))
    held = logged.filter(F.col("seq").isNull()).groupBy("key").agg(F.max_by("held", "batch").alias("v"))
    last = F.max_by(F.struct("key", "op", "target", "status", F.col("held").alias("v")), "batch")
    outcomes = logged.filter(F.col("seq").isNotNull()).groupBy("seq").agg(last.alias("last")).select("seq", "last.*")
    saved = log.last() >= 0
    payloads = spark.read.schema(_PAYLOADS).parquet(f"{root.rstrip('/')}/payloads") if saved else spark.createDataFrame([], _PAYLOADS)
    return held, outcomes, payloads


def current_objects(spark: SparkSession, objects: DataFrame, root: str) -> DataFrame:
    """The object table as of the last committed batch."""
    held, _, payloads = _latest(spark, root)
    untouched = objects.select("key", "data").join(held.select("key"), "key", "left_anti")
    return untouched.unionByName(keyed.with_payloads(held, objects, payloads, "data").select("key", "data"))


def found_objects(spark: SparkSession, objects: DataFrame, root: str) -> DataFrame:
    """``(seq, target, data)`` of every get that finds an object."""
    _, outcomes, payloads = _latest(spark, root)
    hits = outcomes.filter((F.col("op") == "get") & (F.col("status") == 0)).select("seq", "key", "target", "v")
    return keyed.with_payloads(hits, objects, payloads, "data").select("seq", "target", "data")


def current_outcomes(spark: SparkSession, objects: DataFrame, root: str) -> DataFrame:
    """The latest outcome of every streamed request, one row per seq."""
    _, outcomes, _ = _latest(spark, root)
    returned = found_objects(spark, objects, root).select("seq", F.col("data").alias("returned"))
    return outcomes.select("seq", "status").join(returned, "seq", "left")
