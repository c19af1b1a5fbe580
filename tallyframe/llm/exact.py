"""Exact deduplication: of equal texts one row stays, found by three combining steps.

Rows are combined inside each map task, then per salted digest group, and the
winners of the salts are combined once more.  Every step groups by the digest *and*
the whole text, so two texts that share a digest stay apart.  A text that a third
of all rows repeat costs at most one row for each map task and salt in any shuffle.

Defined cases: a null text counts as empty; of equal texts the largest key wins, a
null key loses to any other; of rows repeated with the winning key, one stays; an
empty table gives an empty result; other columns are carried along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import read, save

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _combine(rows: DataFrame, value: Column, key: str, order: Column, size: Column) -> DataFrame:
    """Winners per (digest, text): first by salt, then over the salts."""
    partial = rows.groupBy("digest", "salt", "content").agg(value.alias(key), size.alias("group_size"))
    return partial.groupBy("digest", "content").agg(order.alias(key), F.sum("group_size").alias("group_size"))


def distinct_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", digest=sha256) -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct text, with all its columns."""
    content = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c != text]
    rows = docs.select(
        content.alias("content"),
        F.col(text).isNull().alias("absent"),
        digest(content).alias("digest"),
        F.pmod(F.hash(key), F.lit(SALTS)).alias("salt"),
        F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("row"),
        F.struct(F.col(key).alias("k")).alias("rank"),
    ).withColumn("row", F.struct("absent", "row", "rank"))
    best = F.max_by("row", "row.rank")
    won = _combine(rows, best, "row", best, F.count(F.lit(1)))
    back = {c: F.col(f"row.row.c{i}") for i, c in enumerate(others)}
    back[text] = F.when(~F.col("row.absent"), F.col("content"))
    return won.select(*[back[c].alias(c) for c in docs.columns])


def text_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", digest=sha256) -> DataFrame:
    """One row per input row: key, keep_id, group_size, kept and the digest of its text.

    Only digests and keys are joined back to the rows.  Should distinct texts share a
    digest, the rows of that digest are matched by their whole texts instead.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), content.alias("content"), digest(content).alias("digest"),
        F.pmod(F.hash(key), F.lit(SALTS)).alias("salt"),
    )
    groups = _combine(rows, F.max("key"), "keep_id", F.max("keep_id"), F.count(F.lit(1)))
    won = save(groups.drop("content"), "text-groups")
    shared = won.groupBy("digest").count().filter("count > 1").select("digest")
    members = rows.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("copies")).join(won, "digest")
    if not shared.isEmpty():
        members = members.join(shared, "digest", "left_anti").unionByName(
            rows.join(shared, "digest", "left_semi").groupBy("key", "digest", "content")
            .agg(F.count(F.lit(1)).alias("copies")).join(groups, ["digest", "content"]).drop("content")
        )
    return members.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        ((F.col("copy") == 1) & F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_digest"),
    )


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays (the largest doc_id) and the size of its group."""
    return text_groups(read(spark, folder, "documents")).withColumnRenamed("text_digest", "text_sha256")
