"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted to a bounded sample and then holds every vector in one of its leaves.  A
query visits leaves best-bin-first: a priority queue always opens the branch or leaf whose
centre is nearest.  How many leaves it visits is calibrated: for some queries the true
neighbours are found by comparing them with all vectors, and visits widen until the
wanted share of those would have been met.  A query that has met too few vectors by then goes
on.  The vectors of a leaf are compared with all queries that visit it in one matrix product.

Equal vectors are searched as one.  Of each, only the smallest ids can be among the results,
as ties go to them, so a vector that a third of all rows repeat costs no more than another.

Defined cases: vectors that are null, zero, of another length than most, or that hold null
or non-finite components take no part; a query with fewer candidates gets all of them; a
repeated id counts once; an empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import read, save, share_below

#: Most vectors that the tree is fitted to.
SAMPLE = 20_000
#: Vectors that a leaf is meant to hold.  A tree has at most one leaf for each sampled vector.
LEAF_ROWS = 256
#: Queries whose true neighbours are looked up for calibration.
CALIBRATE = 256
#: Vectors of one leaf that one task compares, and queries that it compares with them at a time.
PART_ROWS, QUERY_ROWS = 16_384, 256
#: Visits, about, that a task holds before it passes them on; each carries its query's vector.
HELD_VISITS = 16_384


class Tree:
    """Nested k-means clusters of unit vectors; a node is a leaf number or (centres, children)."""

    def __init__(self, sample: np.ndarray, leaves: int, branches: int = 8):
        self.leaves = 0
        self.root = self._grow(sample, leaves, branches, np.random.default_rng(5))

    def _grow(self, rows, leaves, branches, rng):
        k = min(branches, leaves, len(rows))
        if k > 1:
            centres = rows[rng.choice(len(rows), k, replace=False)]
            for _ in range(10):
                own = (rows @ centres.T).argmax(1)
                centres = np.array([_unit(rows[own == i].sum(0)) if (own == i).any() else centres[i] for i in range(k)])
            own = (rows @ centres.T).argmax(1)
            used = [i for i in range(k) if (own == i).any()]
            if len(used) > 1:
                share = [round(leaves * (own == i).mean()) for i in used]
                return centres[used], [self._grow(rows[own == i], s, branches, rng) for i, s in zip(used, share)]
        self.leaves += 1
        return self.leaves - 1

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that holds each vector: down the nearest centres."""
        found, todo = np.zeros(len(rows), np.int64), [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                found[at] = node
            elif len(at):
                own = (rows[at] @ node[0].T).argmax(1)
                todo += [(child, at[own == i]) for i, child in enumerate(node[1])]
        return found

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue, count = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for near, child in zip((node[0] @ query).tolist(), node[1]):
                count += 1
                heapq.heappush(queue, (-near, count, child))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(-1, keepdims=True)), 1e-300)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def usable(vector: Column, length: int) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == length) & ~bad & F.exists(vector, lambda x: x != 0)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query the ``k`` nearest of ``rows``, ties to the smaller first id."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "score": [], "ids": [], "leaf": []}, dtype=object)
    q, v = _matrix(queries["vector"]), _matrix(rows["vector"])
    q_size, v_size = np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
    first, found = np.array([ids[0] for ids in rows["ids"]]), []
    for start in range(0, len(q), QUERY_ROWS):
        some = slice(start, start + QUERY_ROWS)
        score = q[some] @ v.T / (q_size[some, None] * v_size)
        # All vectors as near as the k-th, so that ties can be told apart by id.
        least = np.partition(score, -k, axis=1)[:, -k] if len(v) > k else np.full(len(score), -np.inf)
        at, row = np.nonzero(score >= least[:, None])
        near = score[at, row]
        order = np.lexsort((first[row], -near, at))
        at, row, near = at[order], row[order], near[order]
        kept = np.arange(len(at)) - np.searchsorted(at, at) < k
        found.append((at[kept] + start, row[kept], near[kept]))
    at, row, near = (np.concatenate(parts) for parts in zip(*found))
    return pd.DataFrame({"query": queries["query"].to_numpy()[at], "score": near,
                         "ids": rows["ids"].to_numpy()[row], "leaf": rows["leaf"].to_numpy()[row]})


_FOUND = "query bigint, score double, ids array<bigint>, leaf bigint"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("ids")[0])
    return found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k).drop("n")


def visits_needed(tree: Tree, index: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that queries meet at least ``recall`` of their true neighbours."""
    some = queries.filter(share_below(F.col("query"), CALIBRATE / max(1, queries.count()))).toPandas()
    if not len(some):
        return tree.leaves

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield _nearest(some, rows, k)

    truth = _best(index.mapInPandas(compare, _FOUND), k).select("query", "leaf").toPandas()
    orders = {q: {leaf: i for i, leaf in enumerate(tree.best_first(v))}
              for q, v in zip(some["query"], _unit(_matrix(some["vector"])))}
    met = np.sort([orders[q][leaf] for q, leaf in zip(truth["query"], truth["leaf"])])
    return int(met[min(len(met) - 1, int(np.ceil(recall * len(met))))]) + 1


def visited_parts(frames: Iterator[pd.DataFrame], tree: Tree, sizes: dict[int, int], visits: int, k: int) -> Iterator[pd.DataFrame]:
    """The queries with each part of a leaf that they visit, a bounded number of rows at a time."""
    for f in frames:
        found = []
        for i, v in enumerate(_unit(_matrix(f["vector"]))):
            met = 0
            for visited, leaf in enumerate(tree.best_first(v)):
                if visited >= visits and met > k:
                    break
                met += sizes.get(leaf, 0)
                found += [(i, leaf, part) for part in range(-(-sizes.get(leaf, 0) // PART_ROWS))]
            if len(found) >= HELD_VISITS or i == len(f) - 1:
                at, leaf, part = np.array(found, np.int64).reshape(-1, 3).T
                yield f.iloc[at].assign(leaf=leaf, part=part)[["query", "vector", "leaf", "part"]]
                found = []


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.94, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` nearest found for every row that ``is_query`` holds for."""
    spark = vectors.sparkSession
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    lengths = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    most = lengths.orderBy(F.col("count").desc(), F.col("n").desc()).first()
    if most is None:
        return spark.createDataFrame([], empty)
    rows = vectors.filter(usable(F.col(vector), most["n"]) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).dropDuplicates(["id"])
    # One more id than results, as a query is no neighbour of its own.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = save(
        rows.select("id", "vector").withColumn("n", first).filter(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    total = distinct.count()
    sample = distinct.filter(share_below(F.col("ids")[0], SAMPLE / max(1, total))).select("ids", "vector").toPandas()
    if not len(sample):
        return spark.createDataFrame([], empty)
    sample = sample.iloc[np.argsort([ids[0] for ids in sample["ids"]])]
    tree = Tree(_unit(_matrix(sample["vector"])), max(1, total // LEAF_ROWS))
    shared = spark.sparkContext.broadcast(tree)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f.assign(leaf=shared.value.leaf_of(_unit(_matrix(f["vector"]))))[["ids", "vector", "leaf"]]

    index = save(distinct.mapInPandas(place, "ids array<bigint>, vector array<float>, leaf bigint"), "vector-index")
    asking = save(rows.filter("asks").select("id", "vector"), "vector-queries")
    queries = asking.groupBy("vector").agg(F.min("id").alias("query")).select("query", "vector")
    visits = visits_needed(tree, index, queries, k + 1, recall)
    # One count for each leaf, of which there are no more than sampled vectors.
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}

    counts = spark.createDataFrame([(leaf, -(-n // PART_ROWS)) for leaf, n in sizes.items()], "leaf bigint, parts bigint")
    held = index.join(F.broadcast(counts), "leaf").withColumn("part", F.pmod(F.xxhash64(F.col("ids")[0]), F.col("parts")))
    probes = queries.mapInPandas(
        lambda frames: visited_parts(frames, shared.value, sizes, visits, k), "query bigint, vector array<float>, leaf bigint, part bigint")
    found = held.groupBy("leaf", "part").cogroup(probes.groupBy("leaf", "part")).applyInPandas(
        lambda rows, asks: _nearest(asks, rows, k + 1), _FOUND)
    near = _best(found, k + 1).select("query", "score", F.explode("ids").alias("near"))
    askers = asking.join(queries, "vector").select("id", "query")
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "near")
    return askers.join(near, "query").filter(F.col("near") != F.col("id")).withColumn(
        "rank", F.row_number().over(order)
    ).filter(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", F.col("near").alias(key), "score")


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
