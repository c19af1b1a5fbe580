from pyspark.sql import functions as F

from tallyframe.operators.skew import SALTS, join_per_key

from .conftest import rows


def test_join_per_key_spreads_a_hot_key(spark):
    hot = spark.range(20_000).select(F.when(F.col("id") > 9, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    values = spark.createDataFrame([("hot", 1), ("3", 2), ("unused", 3)], "k string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = join_per_key(hot, values, ["k"], ["id"])
        assert dict(rows(got.groupBy("v").count())) == {None: 9, 1: 19_990, 2: 1}
        tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 8 and max(tasks) < 20_000 * 12 / SALTS
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
