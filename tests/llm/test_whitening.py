"""Whitening against a plain eigendecomposition of small tables that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import whitening


def table(spark, data, extra=()):
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(data)] + [(i, v, "odd") for i, v in extra]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string")


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(900, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.01]) @ rng.normal(size=(6, 6)) + 40
    mixed[200:500] = mixed[200]  # one vector held by a third of the rows
    return mixed


def test_components_equal_a_plain_eigendecomposition(spark, data):
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [1.0]), (2005, [])]
    frame = table(spark, data, odd)
    model = whitening.fit_whitening(frame, components=4, steps=1024)
    x = np.floor(1024 * data)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.rows == len(data) and model.identity_error < 1e-9
    assert np.allclose(model.explained, (values / values.sum())[::-1][:4], rtol=1e-9)
    got = whitening.whiten(frame, model)
    assert got.columns == ["vec_id", "embedding", "deviation", "whitened"]
    rows = {r.vec_id: r for r in got.collect()}
    assert sorted(rows) == list(range(len(data)))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(expected), np.abs([rows[i].whitened for i in range(len(data))]), atol=1e-8)
    whole, n = x.astype(int).tolist(), len(data)
    sums = [sum(column) for column in zip(*whole)]
    assert all(int(rows[i].deviation) == sum((n * a - s) ** 2 for a, s in zip(whole[i], sums)) for i in range(0, n, 37))


def test_squares_beyond_64_bits_are_exact():
    d = np.array([[2**61 + 12345, -(2**60) - 7, 3], [-1, 2**31, -(2**31)]])
    assert [int(v) for v in whitening.square_sums(d)] == [sum(int(a) ** 2 for a in row) for row in d]


def test_dependent_dimensions_have_no_value(spark):
    rng = np.random.default_rng(4)
    two = rng.integers(-50, 50, (300, 2)).astype(float)
    frame = table(spark, np.column_stack([two, two.sum(1), np.full(300, 7.0)]))
    model = whitening.fit_whitening(frame, steps=1)
    assert (model.variances > 0).tolist() == [True, True, False, False]
    assert model.identity_error < 1e-9
    assert whitening.whiten(frame, model).filter(F.col("whitened")[2].isNotNull() | F.col("whitened")[1].isNull()).count() == 0


def test_equal_vectors_and_empty_tables(spark):
    same = whitening.fit_whitening(table(spark, np.ones((3, 2))))
    assert same.rows == 3 and not same.variances.any() and same.identity_error == 0
    assert whitening.fit_whitening(table(spark, np.ones((0, 2)), [(1, None)])) is None


def test_query_returns_one_row_a_component(spark, data, tmp_path):
    table(spark, data, [(5000, None)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_vectors_query(spark, str(tmp_path))
    assert [(c, t) for c, t in got.dtypes] == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
        ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    assert got.count() == 6 * len(data)
