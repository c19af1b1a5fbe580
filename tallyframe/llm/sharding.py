"""Sharding by weighted rendezvous hashing of stable record keys.

Every (key, shard) pair gets a repeatable score, and a record goes to the shard with
its best one.  A new shard takes only the records it scores best on; no other moves.
Expected shares follow the shard weights.

Defined cases: a null key is a key like any other; repeated keys share a shard; an
empty table gives an empty result; other columns are carried along, but for ones named
shard or slot, which are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import pack, read, unpack

#: Each shard is numbered in this many pieces, so none of its rows has to meet all others.
PIECES = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 ...) whose score for ``key`` is best: weight / -ln(uniform hash)."""
    if not weights or any(not 0 < w < math.inf for w in weights):
        raise ValueError("every shard needs a positive, finite weight")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: the row's place in its shard, gapless from 0.

    Rows are numbered inside hashed pieces of each shard and shifted by the sizes of the
    pieces before, so a shard is never sorted as a whole.
    """
    placed = docs.select(
        pack(docs).alias("row"), F.col(key).alias("key"), rendezvous_shard(F.col(key), weights).alias("shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("piece")), F.lit(PIECES)).cast("int").alias("piece"),
    )
    sizes = placed.groupBy("shard", "piece").count()
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key")) - 1
    # At most shards x PIECES rows, a size fixed by the parameters.
    return placed.withColumn("within", within).join(F.broadcast(offsets), ["shard", "piece"]).select(
        *unpack(docs.columns, ("shard", "slot")), "shard", (F.col("offset") + F.col("within")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of :func:`assign_shards` to one folder ``shard=N`` for each shard."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_documents_query(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot among 24 equal shards, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
