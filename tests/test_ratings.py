"""Rating jobs: hand-worked cases, the pair-count laws, and graph measures checked by brute force."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tallyframe.operators.graph import connected_components, group_pagerank
from tallyframe.operators.sketches import approx_distinct
from tallyframe.plans import ratings
from tallyframe.sources.ratings import accepted_ratings, rating_rejects, read_ratings

from .conftest import rows

# Invented rating lines, plus malformed ones.
SAMPLE = ["1,10,5", "1,20,5", "1,30,5", "1,40,3", "2,20,4", "2,10,4", "3,10,2", "3,10,2", "3,30,2"]
BAD = {"movie,customer,rating": "number", "": "fields", "1,2": "fields", "1,2,3.5": "number",
       "1,x,3": "number", ",,,": "fields"}


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_and_rejects(spark):
    lines = _lines(spark, SAMPLE + list(BAD) + [" 00391 ,\t7 , 5 ,extra", "1,10,5,,"])
    got = rows(read_ratings(lines))
    assert ("00391", 7, 5) in got and len(got) == len(SAMPLE) + 2
    assert {r.value: r.reason for r in rating_rejects(lines).collect()} == BAD


def test_movie_average_and_report(spark):
    lines = _lines(spark, SAMPLE + ["9,1,3"] * 7 + ["9,2,4"] + ["8,1,1"] * 199 + ["8,2,2"])
    r = read_ratings(lines)
    report = [row.line for row in ratings.movie_average_report(r).orderBy("line_no").collect()]
    assert report == ["1 4.50", "2 4.00", "9 3.13", "3 2.00", "8 1.01"]
    averages = [row.movie_id for row in ratings.movie_average(r).collect()]
    assert averages == ["1", "2", "9", "3", "8"]


def test_co_rating_graph_counts_rows_and_self_loops(spark):
    got = [tuple(r) for r in ratings.co_rating_graph(accepted_ratings(_lines(spark, SAMPLE))).collect()]
    assert got == [(10, 30, 3), (10, 20, 2), (10, 10, 1), (20, 30, 1)]


def test_written_rating_text_separates_groups(spark):
    got = rows(ratings.co_rating_graph(accepted_ratings(_lines(spark, ["1,1,5", "1,2,05", "1,3, 5"]))))
    assert got == [(1, 3, 1)]


def test_pairs_are_summed_where_they_are_made(spark, data_dir):
    accepted = accepted_ratings(spark.read.parquet(f"{data_dir}/sf0.001/rating_lines.parquet"))
    plan = ratings.co_rating_edges(accepted)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(_rights") < plan.index("Exchange") and "Join" not in plan


def test_total_weight_law(spark, data_dir):
    accepted = accepted_ratings(spark.read.parquet(f"{data_dir}/sf0.01/rating_lines.parquet"))
    sizes = accepted.groupBy("movie_id", "rating_text").count()
    expected = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert ratings.co_rating_edges(accepted).agg(F.sum("weight")).first()[0] == expected


def test_components_match_union_find(spark, data_dir):
    accepted = accepted_ratings(spark.read.parquet(f"{data_dir}/odd/rating_lines.parquet"))
    got = dict(rows(ratings.customer_components(accepted)))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in ratings.co_rating_edges(accepted).filter("customer_a <> customer_b").collect():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in {r.customer_id for r in accepted.select("customer_id").distinct().collect()}:
        members[find(c)].append(c)
    expected = {c: min(group) for group in members.values() for c in group}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path 0-1-...-199 in scrambled id order needs many label-propagation rounds.
    order = [(i * 37) % 200 for i in range(200)]
    links = spark.createDataFrame([(order[i], order[i + 1]) for i in range(199)], "u long, v long")
    vertices = spark.createDataFrame([(i,) for i in range(205)], "id long")
    got = dict(rows(connected_components(vertices, links)))
    assert all(got[i] == 0 for i in range(200)) and all(got[i] == i for i in range(200, 205))


def test_pagerank_matches_linear_solve(spark, data_dir):
    accepted = accepted_ratings(spark.read.parquet(f"{data_dir}/sf0.001/rating_lines.parquet"))
    edges = ratings.co_rating_edges(accepted).cache()
    links = [(a, b, w) for a, b, w in edges.collect() if a != b]
    ids = sorted({a for a, _, _ in links} | {b for _, b, _ in links})
    index = {c: i for i, c in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, x in links:
        w[index[a], index[b]] += x
        w[index[b], index[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = dict(rows(group_pagerank(accepted, ratings.GROUP, "customer_id"), ndigits=15))
    assert len(got) == n
    assert abs(sum(got.values()) - 1) < 1e-9
    for c, s in got.items():
        e = exact[index[c]]
        assert abs(s - e) <= 1e-6 * e or abs(s - e) <= 1e-12


def test_pagerank_of_one_large_group(spark):
    # All pairs of this group would be five billion links.
    members = spark.range(100_000).select(F.lit(1).alias("g"), F.col("id").alias("customer_id"))
    scores = group_pagerank(members, ["g"], "customer_id")
    low, high, n = scores.agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert n == 100_000 and abs(low * n - 1) < 1e-6 and abs(high * n - 1) < 1e-6


def test_pagerank_of_a_star_takes_few_steps(spark):
    # A walk on a star swings between hub and leaves and settles only after more than a hundred steps.
    links = spark.range(1, 41).select(F.col("id").alias("g"), F.explode(F.array(F.lit(0), "id")).alias("customer_id"))
    scores = dict(rows(group_pagerank(links, ["g"], "customer_id", max_iter=6), ndigits=15))
    hub = (0.15 / 41 + 0.85) / 1.85
    assert len(scores) == 41 and abs(scores[0] - hub) < 1e-9 and abs(scores[7] - (1 - hub) / 40) < 1e-9


def test_pagerank_without_links(spark):
    lonely = spark.createDataFrame([(1, 7), (1, 7), (2, 8)], "g int, customer_id bigint")
    assert group_pagerank(lonely, ["g"], "customer_id").count() == 0


def test_degree_laws(spark, data_dir):
    accepted = accepted_ratings(spark.read.parquet(f"{data_dir}/sf0.01/rating_lines.parquet"))
    edges = ratings.co_rating_edges(accepted)
    links = edges.filter("customer_a <> customer_b").agg(F.count("*"), F.sum("weight")).first()
    deg = ratings.degree(edges).agg(F.sum("degree"), F.sum("strength")).first()
    assert (deg[0], deg[1]) == (2 * links[0], 2 * links[1])


def test_approx_distinct_bounds(spark, data_dir):
    r = read_ratings(spark.read.parquet(f"{data_dir}/sf0.01/rating_lines.parquet"))
    exact = Counter()
    for movie, customers in r.groupBy("movie_id").agg(F.collect_set("customer_id")).collect():
        exact[movie] = len(customers)
    got = dict(rows(approx_distinct(r, ["movie_id"], "customer_id")))
    assert got.keys() == exact.keys()
    assert all(got[m] == d for m, d in exact.items() if d <= 100)
    assert all(abs(got[m] - d) <= 0.1 * d for m, d in exact.items())
    many = spark.range(200_000).select(F.lit("m").alias("movie_id"), F.col("id").alias("customer_id"))
    assert abs(approx_distinct(many, ["movie_id"], "customer_id").first()["est"] - 200_000) <= 10_000


def test_trailing_return_and_inner_line_end_stay_in_fields(spark):
    lines = spark.createDataFrame([("391,25,\r",), ("391 \u0085,25,4",), ("391,25,,",)], "value string")
    assert dict(rows(rating_rejects(lines))) == {"391,25,\r": "number", "391,25,,": "fields"}
    assert [r.movie_id for r in read_ratings(lines).collect()] == ["391 \u0085"]


def test_labels_are_saved_before_they_are_fitted(spark):
    for part in ratings.rating_prediction_split(accepted_ratings(_lines(spark, SAMPLE))):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "ExistingRDD" in plan and "Aggregate" not in plan and "Exchange" not in plan


def test_prediction_beats_movie_mean(spark, data_dir):
    accepted = accepted_ratings(spark.read.parquet(f"{data_dir}/sf0.01/rating_lines.parquet"))
    train, test = ratings.rating_prediction_split(accepted)
    predicted = ratings.predict_ratings(train, test)
    assert predicted.count() == test.count()
    movie_mean = train.groupBy("movie_id").agg(F.avg("label").alias("m"))
    mu = train.agg(F.avg("label")).first()[0]
    scored = test.join(predicted, ["movie_id", "customer_id"]).join(movie_mean, "movie_id", "left")
    errs = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("label"), 2))),
        F.sqrt(F.avg(F.pow(F.coalesce("m", F.lit(mu)) - F.col("label"), 2))),
    ).first()
    assert errs[0] <= 0.97 * errs[1]
    assert predicted.filter("predicted < 1 or predicted > 5").count() == 0
