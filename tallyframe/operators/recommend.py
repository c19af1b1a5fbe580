"""Rating prediction: regularised biases plus a low-rank model of the residuals.

The baseline is global mean + movie bias + customer bias, each shrunk toward zero
(alternating least squares on the biases, a few DataFrame aggregations).  Spark
MLlib's ALS then factorises what the biases leave unexplained.  Predictions are
clipped to the rating scale.  Customer and movie ids are mapped to dense integers
with distributed numbering, since ALS needs 32-bit ids.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_position
from tallyframe.workspace import checkpoint_root


def _dense_ids(values: DataFrame, column: str, name: str) -> DataFrame:
    distinct = values.select(column).distinct()
    numbered = with_position(distinct, [F.col(column)], name)
    return numbered.select(column, (F.col(name) - 1).cast("int").alias(name))


def fit_biases(train: DataFrame, reg_movie: float = 10.0, reg_user: float = 5.0, rounds: int = 3):
    """Returns (mu, movie_bias, user_bias) DataFrames fitted to ``label``."""
    mu = train.agg(F.avg("label")).first()[0]
    user_bias = train.select("customer_id").distinct().withColumn("bu", F.lit(0.0))
    movie_bias = None
    for _ in range(rounds):
        movie_bias = (
            train.join(user_bias, "customer_id", "left")
            .groupBy("movie_id")
            .agg((F.sum(F.col("label") - mu - F.coalesce("bu", F.lit(0.0))) / (F.count(F.lit(1)) + reg_movie)).alias("bm"))
        ).checkpoint(eager=True)
        user_bias = (
            train.join(movie_bias, "movie_id", "left")
            .groupBy("customer_id")
            .agg((F.sum(F.col("label") - mu - F.coalesce("bm", F.lit(0.0))) / (F.count(F.lit(1)) + reg_user)).alias("bu"))
        ).checkpoint(eager=True)
    return mu, movie_bias, user_bias


def predict_ratings(
    train: DataFrame,
    test: DataFrame,
    rank: int = 8,
    reg: float = 0.1,
    iterations: int = 10,
    low: float = 1.0,
    high: float = 5.0,
    seed: int = 7,
) -> DataFrame:
    """``(movie_id, customer_id, predicted)`` for every test pair.

    ``train`` has ``(movie_id, customer_id, label)``; ``test`` has the pairs to score.
    """
    checkpoint_root(train.sparkSession)
    mu, bm, bu = fit_biases(train)
    users = _dense_ids(train, "customer_id", "uid")
    items = _dense_ids(train, "movie_id", "iid")
    resid = (
        train.join(bm, "movie_id").join(bu, "customer_id")
        .withColumn("r", F.col("label") - F.lit(mu) - F.col("bm") - F.col("bu"))
        .join(users, "customer_id")
        .join(items, "movie_id")
    )
    als = ALS(
        rank=rank, regParam=reg, maxIter=iterations, userCol="uid", itemCol="iid",
        ratingCol="r", coldStartStrategy="nan", seed=seed, checkpointInterval=5,
    )
    model = als.fit(resid.select("uid", "iid", "r"))
    scored = (
        test.select("movie_id", "customer_id")
        .join(bm, "movie_id", "left")
        .join(bu, "customer_id", "left")
        .join(users, "customer_id", "left")
        .join(items, "movie_id", "left")
    )
    factors = model.transform(scored.fillna(-1, ["uid", "iid"]))
    latent = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    raw = F.lit(mu) + F.coalesce("bm", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0)) + latent
    return factors.select(
        "movie_id", "customer_id", F.least(F.lit(high), F.greatest(F.lit(low), raw)).alias("predicted")
    )
