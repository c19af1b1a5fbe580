"""Movie ratings: means per movie, rating histograms and the co-rating customer graph.

Ratings come from headerless ``movie_id,customer_id,rating`` lines.  Two customers
are linked when they gave the same movie the same written rating; the weight of
the link counts such agreements over pairs of rating rows, self-loops included
when one customer rated a movie the same way twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.aggregate import join_totals, members_by, totals_and_rejects
from tallyframe.operators.graph import connected_components, degree, group_pagerank, heaviest_links
from tallyframe.operators.ordering import order_by_value, with_position
from tallyframe.operators.pairs import best_partners, pair_totals, ranked_pair_totals
from tallyframe.operators.recommend import predict_ratings
from tallyframe.operators.sketches import approx_distinct
from tallyframe.plans.outputs import JobOutput, written_report
from tallyframe.sources.ratings import accepted_ratings, parse_ratings, rating_rejects, read_ratings
from tallyframe.sources.tables import read_table
from tallyframe.workspace import materialize

GROUP = ["movie_id", "rating_text"]


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """``(movie_id, rating_sum, rating_count)`` from two per-movie aggregates joined on the movie."""
    sums = ratings.groupBy("movie_id").agg(F.sum(F.col("rating").cast("bigint")).alias("rating_sum"))
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return join_totals(sums, counts, "movie_id")


def movie_average(ratings: DataFrame) -> DataFrame:
    """``(movie_id, avg_rating)``: exact sum / count, highest first, ties by movie_id."""
    means = ratings.groupBy("movie_id").agg(
        (F.sum(F.col("rating").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("avg_rating")
    )
    return order_by_value(means, "avg_rating", ["movie_id"])


def _two_decimals_half_up(total: str, count: str):
    """Text of total/count rounded half up (away from zero) to two decimals, from exact integers."""
    hundredths = F.expr(f"(abs({total}) * 200 + {count}) div ({count} * 2)")
    whole = F.expr(f"((abs({total}) * 200 + {count}) div ({count} * 2)) div 100")
    sign = F.when(F.col(total) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.format_string("%d.%02d", whole, hundredths % 100))


def movie_average_report(ratings: DataFrame) -> DataFrame:
    """``(line_no, line)``: ``"<movie_id> <mean>"`` with the mean rounded half up to two decimals.

    Rounding works on the exact integers (sum, count), so 25/8 prints 3.13 and 201/200
    prints 1.01, which rounding the double mean can get wrong.
    """
    totals = ratings.groupBy("movie_id").agg(F.sum(F.col("rating").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c"))
    return _average_lines(_numbered_averages(totals))


def _numbered_averages(totals: DataFrame) -> DataFrame:
    """``(movie_id, s, c, avg_rating, line_no)`` in report order, saved once, from sums ``s`` and counts ``c``."""
    totals = totals.withColumn("avg_rating", F.col("s").cast("double") / F.col("c"))
    return with_position(totals, [F.col("avg_rating").desc(), F.col("movie_id").asc()], "line_no")


def _average_lines(numbered: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", "movie_id", _two_decimals_half_up("s", "c"))
    return numbered.select("line_no", text.alias("line"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(movie_id, rating, n)`` for every rating value a movie received."""
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def movie_rating_report(histogram: DataFrame) -> DataFrame:
    """``(line_no, line)``: ``"(<movie>,<rating>) <n>"`` by movie, then rating."""
    numbered = with_position(histogram, [F.col("movie_id").asc(), F.col("rating").asc()], "line_no")
    line = F.concat(F.lit("("), "movie_id", F.lit(","), F.col("rating").cast("string"), F.lit(") "), F.col("n").cast("string"))
    return numbered.select("line_no", line.alias("line"))


def movie_rating_members(accepted: DataFrame) -> DataFrame:
    """``(movie_id, rating, customers, size)``: who gave each written rating to each movie."""
    members = members_by(accepted, GROUP, "customer_id", "customers", "size")
    return members.select("movie_id", F.col("rating_text").alias("rating"), "customers", "size")


def co_rating_edges(accepted: DataFrame, buckets: int | None = None) -> DataFrame:
    """``(customer_a, customer_b, weight)`` unordered, customer_a <= customer_b, weight > 0."""
    return pair_totals(accepted, GROUP, "customer_id", buckets).toDF("customer_a", "customer_b", "weight")


def _numbered_edges(accepted: DataFrame) -> DataFrame:
    """``(line_no, customer_a, customer_b, weight)`` in report order, saved once."""
    ranked = ranked_pair_totals(accepted, GROUP, "customer_id")
    return ranked.toDF("line_no", "customer_a", "customer_b", "weight")


def co_rating_graph(accepted: DataFrame) -> DataFrame:
    """The co-rating graph, heaviest edge first, then by customer_a, customer_b."""
    return _numbered_edges(accepted).drop("line_no")


def _graph_lines(numbered: DataFrame) -> DataFrame:
    text = {c: F.col(c).cast("string") for c in ("customer_a", "customer_b", "weight")}
    line = F.concat(F.lit("("), text["customer_a"], F.lit(","), text["customer_b"], F.lit(") "), text["weight"])
    return numbered.select("line_no", line.alias("line"))


def co_rating_graph_report(accepted: DataFrame) -> DataFrame:
    """``(line_no, line)``: ``"(<a>,<b>) <weight>"`` heaviest first."""
    return _graph_lines(_numbered_edges(accepted))


def customer_top_neighbours(accepted: DataFrame, k: int = 10) -> DataFrame:
    """``(customer_id, rank, neighbour_id, weight)``: the k heaviest neighbours in the co-rating graph."""
    return heaviest_links(best_partners(accepted, GROUP, "customer_id", k).toDF("src", "dst", "weight"), k)


def customer_components(accepted: DataFrame) -> DataFrame:
    """``(customer_id, component_id)``: connected groups of the co-rating graph.

    Every (movie, rating) group with two or more customers is a clique in the
    graph, so linking each member to the group's smallest customer preserves
    connectivity with one link per member instead of one per pair.
    """
    members = accepted.select(*GROUP, "customer_id").distinct()
    heads = members.groupBy(*GROUP).agg(F.min("customer_id").alias("head"))
    links = members.join(heads, GROUP).filter(F.col("customer_id") != F.col("head")).select(
        F.col("customer_id").alias("u"), F.col("head").alias("v")
    )
    vertices = accepted.select(F.col("customer_id").alias("id"))
    comps = connected_components(vertices, links)
    return comps.select(F.col("id").alias("customer_id"), "component_id")


def rating_prediction_split(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels per (movie, customer) pair (mean of its ratings), split into train and held-out pairs.

    Held out: customer_id divisible by 10 and a movie_id ending in an odd digit.  The labels
    are saved, as fitting reads them many times.
    """
    labels = materialize(accepted.groupBy("movie_id", "customer_id").agg(F.avg("rating").alias("label")))
    held = (F.pmod(F.col("customer_id"), F.lit(10)) == 0) & F.substring("movie_id", -1, 1).isin("1", "3", "5", "7", "9")
    return labels.filter(~held), labels.filter(held)


# ---- jobs over a folder of tables -------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def read_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return run_read_ratings(spark, folder)


def rating_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rejects(_lines(spark, folder))


def run_read_ratings(
    spark: SparkSession, folder: str, out: JobOutput | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Parse rating lines: write typed ratings and the quarantine; return the ratings."""
    out = out or JobOutput(spark, name="read-ratings")
    lines = lines or _lines(spark, folder)
    out.table("rating_rejects", rating_rejects(lines))
    return out.table("ratings", read_ratings(lines))


def run_movie_average(
    spark: SparkSession, folder: str, out: JobOutput | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Movie average job: quarantine, result table and two-decimal report; returns the table."""
    out = out or JobOutput(spark, name="movie-average")
    parsed = parse_ratings(lines or _lines(spark, folder))
    sums = {"s": F.col("rating").cast("bigint"), "c": F.lit(1).cast("bigint")}
    totals, rejects = totals_and_rejects(parsed, {"movie_id": F.col("movie_id")}, sums)
    out.table("rating_rejects", rejects)
    # One saved, numbered ordering feeds both the table and the report.
    numbered = _numbered_averages(totals)
    result = out.table("movie_average", numbered.select("movie_id", "avg_rating"))
    out.report("movie_average_report", _average_lines(numbered))
    return result


def run_co_rating_graph(
    spark: SparkSession, folder: str, out: JobOutput | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Co-rating graph job: quarantine, edge table and text report; returns the edges, heaviest first."""
    out = out or JobOutput(spark, name="co-rating-graph")
    lines = lines or _lines(spark, folder)
    out.table("rating_rejects", rating_rejects(lines))
    # One saved, numbered ordering feeds both the table and the report.
    numbered = _numbered_edges(accepted_ratings(lines))
    edges = numbered.drop("line_no")
    out.table("co_rating_graph", edges)
    out.report("co_rating_graph_report", _graph_lines(numbered))
    # A table read back has lost its order; the saved ordering has not.
    return edges


def movie_average_query(spark: SparkSession, folder: str) -> DataFrame:
    return run_movie_average(spark, folder).orderBy(F.col("avg_rating").desc(), "movie_id")


def movie_average_report_query(spark: SparkSession, folder: str) -> DataFrame:
    report = movie_average_report(read_ratings(_lines(spark, folder)))
    return written_report(spark, "movie_average_report", report)


def movie_rating_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_totals(read_ratings(_lines(spark, folder)))


def movie_rating_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_histogram(read_ratings(_lines(spark, folder)))


def movie_rating_report_query(spark: SparkSession, folder: str) -> DataFrame:
    report = movie_rating_report(movie_rating_histogram(read_ratings(_lines(spark, folder))))
    return written_report(spark, "movie_rating_report", report)


def movie_rating_members_query(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_members(accepted_ratings(_lines(spark, folder)))


def co_rating_graph_query(spark: SparkSession, folder: str) -> DataFrame:
    return run_co_rating_graph(spark, folder)


def co_rating_graph_report_query(spark: SparkSession, folder: str) -> DataFrame:
    report = co_rating_graph_report(accepted_ratings(_lines(spark, folder)))
    return written_report(spark, "co_rating_graph_report", report)


def customer_degree_query(spark: SparkSession, folder: str) -> DataFrame:
    return degree(co_rating_edges(accepted_ratings(_lines(spark, folder))))


def customer_top_neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_top_neighbours(accepted_ratings(_lines(spark, folder)))


def customer_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_components(accepted_ratings(_lines(spark, folder)))


def customer_pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    return group_pagerank(accepted_ratings(_lines(spark, folder)), GROUP, "customer_id")


def approx_distinct_raters_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct(read_ratings(_lines(spark, folder)), ["movie_id"], "customer_id")


def rating_prediction_query(spark: SparkSession, folder: str) -> DataFrame:
    train, test = rating_prediction_split(accepted_ratings(_lines(spark, folder)))
    return predict_ratings(train, test)
