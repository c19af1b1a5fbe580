"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

Entries are first rounded down to multiples of ``1 / steps``, so sums are exact integers and
don't depend on the order in which rows arrive.  The centred rows are then orthogonalised in
passes: each pass sums the rows' Gram matrix over all tasks, factors it by Cholesky on the
driver, and later passes see the rows solved against the factors found so far.  The first
Gram matrix is shifted, so that it has a factor even if dimensions nearly depend on one
another.  The product of the factors is the R of the table's QR decomposition; its singular
vectors are the components.  Only matrices of dimensions by dimensions leave the tasks.

Defined cases: vectors that are null, hold null or non-finite entries, or have another length
than most take no part and get no row; repeated rows and ties count each; a component without
variance has null values; an empty table gives an empty result.  Columns of the table keep
their names, but for those that the operator returns itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import pack, read, unpack

#: Most orthogonalisation passes; dimensions that depend on one another never become orthogonal.
PASSES = 5


@dataclass
class Whitening:
    """Components of the fitted rows, by falling variance; ``sums`` and ``variances`` are in steps."""

    steps: int
    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    #: Largest absolute entry of the whitened rows' covariance minus the identity.
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance is not a number."""
        size = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return _centred(x, self.rows, self.sums) @ self.components.T / size


def usable_rows(column: pa.Array, length: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors that take part, and their entries as whole numbers of steps."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    places = np.nonzero(lengths == length)[0]
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    entries = entries[np.repeat(lengths == length, lengths)].reshape(-1, length)
    good = np.isfinite(entries).all(1)
    return places[good], np.floor(steps * entries[good]).astype(np.int64)


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus their mean; whole multiples are taken off exactly, before any rounding."""
    whole = sums // rows
    return (x - whole).astype(np.float64) - (sums - whole * rows) / rows


def _total(vectors: DataFrame, vector: str, length: int, steps: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(rows)`` over all usable rows; each task sends one value for each cell."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, x = usable_rows(batch.column(0), length, steps)
            if len(x):
                total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.record_batch([np.arange(total.size), total.ravel()], names=["cell", "value"])

    cells = vectors.select(vector).mapInArrow(work, f"cell bigint, value {kind}")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return found["value"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 8, vector: str = "embedding", steps: int = 1024) -> Whitening | None:
    """The first ``components`` of all usable rows; None if there are none."""
    lengths = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    most = lengths.orderBy(F.col("count").desc(), F.col("n").desc()).first()
    if most is None:
        return None
    length = most["n"]
    found = _total(vectors, vector, length, steps, lambda x: np.append(x.sum(0), len(x)), "bigint")
    if not len(found):
        return None
    sums, rows = found[:-1], int(found[-1])
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = _centred(x, rows, sums).T
        for r in factors:
            q = np.linalg.solve(r.T, q)
        return q @ q.T

    rounding = 11 * (rows * length + length * (length + 1)) * np.finfo(float).eps
    while len(factors) < PASSES:
        g = _total(vectors, vector, length, steps, gram, "double").reshape(length, length)
        factors.append(_cholesky(g, rounding * max(1.0, np.trace(g)), always=not factors))
        if np.abs(g - np.eye(length)).max() < 1e-8:
            break
    r = np.eye(length)
    for factor in factors:
        r = factor @ r
    _, singular, axes = np.linalg.svd(r)
    variances = singular**2 / rows
    variances[variances <= 1e-13 * max(variances[0], 1 / rows)] = 0.0
    explained = variances / max(variances.sum(), np.finfo(float).tiny)
    # Either sign of a component is right; the largest entry is made positive so that reruns agree.
    axes *= np.sign(axes[np.arange(length), np.abs(axes).argmax(1)])[:, None]
    k = min(components, length)
    model = Whitening(steps, rows, sums, axes[:k], variances[:k], explained[:k])

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(model.apply(x))
        return np.vstack([w.sum(0), w.T @ w])

    m = _total(vectors, vector, length, steps, moments, "double").reshape(-1, k) / rows
    error = m[1:] - np.outer(m[0], m[0]) - np.diag(model.variances > 0)
    model.identity_error = float(np.abs(error).max())
    return model


def _cholesky(g: np.ndarray, shift: float, always: bool) -> np.ndarray:
    """Upper factor of ``g``, shifted if asked for or if ``g`` has none."""
    if not always:
        try:
            return np.linalg.cholesky(g).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(g + shift * np.eye(len(g))).T


def square_sums(d: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of each row of whole numbers, also beyond 64 bits."""
    high, low = d >> 31, d & 0x7FFFFFFF
    # A square of 31 bits leaves room for two in 64 bits, so squares are halved again before they are summed.
    parts = [(high * high, 62), (high * low, 32), (low * low, 0)]
    total = [0] * len(d)
    for part, bits in parts:
        tops, rest = (part >> 31).sum(1).tolist(), (part & 0x7FFFFFFF).sum(1).tolist()
        total = [t + (((a << 31) + b) << bits) for t, a, b in zip(total, tops, rest)]
    return [Decimal(t) for t in total]


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows with ``whitened``, one value for each component, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared number of
    fitted rows and in squared steps.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            places, x = usable_rows(batch.column("vector"), len(m.sums), m.steps)
            values = m.apply(x).ravel()
            width = len(m.components)
            whitened = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(values, mask=np.isnan(values)))
            deviation = pa.array(square_sums(m.rows * x - m.sums), pa.decimal128(38, 0))
            yield pa.record_batch([batch.column("row").take(pa.array(places)), deviation, whitened], names=["row", "deviation", "whitened"])

    rows = vectors.select(pack(vectors).alias("row"), F.col(vector).alias("vector"))
    kind = f"row {rows.schema['row'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    own = ("deviation", "whitened")
    return rows.mapInArrow(work, kind).select(*unpack(vectors.columns, own), *own)


def whitened_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row for each."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
