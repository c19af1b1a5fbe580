"""Nearest neighbours beyond the tree's usual case, on vectors made up for the tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tallyframe.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def test_a_query_in_a_tiny_leaf_still_gets_all_it_asks_for(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    rng = np.random.default_rng(2)
    centres = np.eye(40)
    rows = [(i, (centres[i % 39] + rng.normal(size=40) / 50).tolist(), "") for i in range(1, 800)] + [(0, centres[39].tolist(), "")]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    counts = {q: sorted(r["rank"] for r in found if r.query_id == q) for q in {r.query_id for r in found}}
    assert counts == {q: [1, 2, 3, 4, 5] for q in range(0, 800, 50)}


def test_repeated_ids_and_empty_tables(spark):
    rows = [(i % 3, [1.0, float(i % 3)], "") for i in range(9)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_visits_are_passed_on_in_pieces(monkeypatch):
    monkeypatch.setattr(neighbours, "HELD_VISITS", 10)
    rows = np.random.default_rng(3).normal(size=(100, 4))
    tree = neighbours.Tree(rows, 8)
    asks = pd.DataFrame({"query": range(100), "vector": list(rows)})
    pieces = list(neighbours.visited_parts(iter([asks]), tree, dict.fromkeys(range(tree.leaves), 20), 3, 5))
    assert max(map(len, pieces)) < 13
    assert pd.concat(pieces)["query"].tolist() == [q for q in range(100) for _ in range(3)]
