"""Text quality by positive-unlabelled learning.

Only texts known to be good are trusted; all others are unlabelled.  A small neural network
minimises the non-negative unbiased risk: with class prior p, the risk of calling a text
good or bad is p * E[loss(+) | good] + max(0, E[loss(-)] - p * E[loss(-) | good]).  Where the
second part falls below zero, the network has begun to fit single unlabelled texts, and the
step undoes that instead.  The prior is estimated first: a classifier of good against
unlabelled texts shows which share of the unlabelled ones is as good as the good ones.

A text is described by how its bytes spread over letters, digits and signs, and by how its
words repeat, over its whole length.

Defined cases: a null text counts as empty and is scored like any; without good or without
unlabelled texts every score is 0.5; repeated rows get equal scores; label rows that repeat
or lack a document or label are no harm; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import binary, in_fold, read, share_below

#: Most good texts, and most unlabelled texts, that the classifier is fitted to.
FIT_TEXTS = 20_000
#: A document is good enough from this score on.
THRESHOLD = 0.3


def describe(text: bytes) -> np.ndarray:
    """Features of a whole text: shares of byte values and measures of repetition."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.concatenate([counts[:128], [counts[128:].sum()]]) / max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    lines = text.split(b"\n")
    capitals = counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum())
    return np.concatenate([
        np.sqrt(shares),
        [
            sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(words)) / n,
            len(set(zip(words, words[1:]))) / n,
            len(set(lines)) / len(lines),
            capitals,
            np.log1p(len(words)) / 10,
            len(text) / n / 20 if len(text) < 100 * n else 5.0,
        ],
    ]).astype(np.float32)


@dataclass
class Network:
    """One hidden layer; ``score`` is the probability of the class good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def margins(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.maximum(0, (x - self.centre) / self.scale @ w + b) @ v + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(x).astype(np.float64))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_network(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 32,
                epochs: int = 80, batch: int = 512, rate: float = 3e-3, decay: float = 1e-4) -> Network:
    """Minimise the non-negative risk at ``prior``, or with None separate good from unlabelled texts."""
    rng = np.random.default_rng(11)
    every = np.concatenate([good, unlabelled])
    centre, scale = every.mean(0), every.std(0) + 0.01
    good, unlabelled = (good - centre) / scale, (unlabelled - centre) / scale
    d = every.shape[1]
    ws = [rng.normal(0, np.sqrt(2 / d), (d, hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(())]
    m, s, step = [0 * w for w in ws], [0 * w for w in ws], 0
    for _ in range(epochs):
        order = rng.permutation(len(unlabelled))
        for start in range(0, len(order), batch):
            u = unlabelled[order[start : start + batch]]
            p = good[rng.integers(0, len(good), batch)]
            x = np.concatenate([p, u])
            h = np.maximum(0, x @ ws[0] + ws[1])
            z = h @ ws[2] + ws[3]
            up, uu = _sigmoid(z[: len(p)]), _sigmoid(z[len(p) :])
            if prior is None:
                slope = np.concatenate([(up - 1) / len(p), uu / len(u)])
            else:
                # The loss of calling a text bad is sigmoid(z), that of calling it good 1 - sigmoid(z).
                dp, du = up * (1 - up) / len(p), uu * (1 - uu) / len(u)
                over = uu.mean() < prior * up.mean()
                slope = np.concatenate([prior * dp, -du] if over else [-2 * prior * dp, du])
            back = (slope[:, None] * ws[2]) * (h > 0)
            grads = [x.T @ back + decay * ws[0], back.sum(0), h.T @ slope + decay * ws[2], slope.sum()]
            step += 1
            for i, g in enumerate(grads):
                m[i] = 0.9 * m[i] + 0.1 * g
                s[i] = 0.999 * s[i] + 0.001 * g * g
                ws[i] = ws[i] - rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(s[i] / (1 - 0.999**step)) + 1e-8)
    return Network(centre, scale, ws)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    However a set of texts is chosen, the unlabelled ones hold at least prior times as
    many of it as the good ones.  The bound is tight for a set that bad texts are not in,
    so the estimate is the least ratio over sets of best-scored texts; half of the texts
    train the scores and the other half are counted, with a margin for chance.
    """
    model = fit_network(good[::2], unlabelled[::2], None, epochs=10)
    p, u = np.sort(model.margins(good[1::2])), np.sort(model.margins(unlabelled[1::2]))
    if not len(p) or not len(u):
        return 0.5
    cuts = np.quantile(p, np.linspace(0, 0.7, 71))
    above = lambda x: 1 - np.searchsorted(x, cuts) / len(x)
    a, b = above(u), above(p)
    margin = np.sqrt(a * (1 - a) / len(u)) + np.sqrt(b * (1 - b) / len(p))
    return float(np.clip(((a + margin) / b).min(), 0.01, 0.99))


def learn_quality(docs: DataFrame, good: DataFrame, text: str = "text", key: str = "doc_id",
                  fit_texts: int = FIT_TEXTS) -> Network | None:
    """A classifier from ``docs`` and the keys of those known to be ``good`` (a column named like ``key``)."""
    trusted = good.select(F.col(key).alias("key")).filter("key IS NOT NULL").distinct()
    trusted = trusted.filter(share_below(F.col("key"), fit_texts / max(1, trusted.count())))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    some = share_below(F.concat(F.lit("u"), F.col("key").cast("string")), fit_texts / max(1, rows.count()))
    # The trusted keys are at most about FIT_TEXTS.
    rows = rows.join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "key", "left").select(
        F.coalesce("trusted", F.lit(False)).alias("good"), F.coalesce(some, F.lit(False)).alias("unlabelled"), "text"
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(t.as_py()).tobytes() for t in binary(batch.column("text"))]
            yield pa.record_batch([batch.column("good"), batch.column("unlabelled"), pa.array(found, pa.binary())],
                                  names=["good", "unlabelled", "x"])

    sample = rows.filter("good OR unlabelled").mapInArrow(work, "good boolean, unlabelled boolean, x binary").toPandas()
    if not sample["good"].any() or not sample["unlabelled"].any():
        return None
    # In the order of the features, so that every run learns the same.
    sample = sample.sort_values(["x", "good", "unlabelled"])
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), -1).astype(np.float64)
    order = np.random.default_rng(3).permutation(len(x))
    x, is_good, is_free = x[order], sample["good"].to_numpy()[order], sample["unlabelled"].to_numpy()[order]
    return fit_network(x[is_good], x[is_free], estimate_prior(x[is_good], x[is_free]))


def quality_score(text: Column, model: Network | None) -> Column:
    """Score from 0 to 1 of each whole text, higher for better ones."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([describe(t.encode("utf-8", "replace")) for t in texts])))

    return score(F.coalesce(text, F.lit("")))


def held_out(key: Column) -> Column:
    return in_fold(key, 5, 0)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Network | None:
    """The classifier of ``docs`` from those that ``labels`` marks as good, held-out rows aside."""
    good = labels.filter((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id")
    return learn_quality(docs.filter(~held_out(F.col("doc_id"))), good)


def score_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read(spark, folder, "documents")
    model = learn_from_labels(docs, read(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
