"""Graph measures over weighted undirected edge lists ``(customer_a, customer_b, weight)``.

Iterative algorithms run one DataFrame job per round and cut the lineage every
round with a reliable checkpoint, so a lost executor only replays one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.skew import salt
from tallyframe.workspace import checkpoint_root

#: Members of one group that a task of :func:`group_pagerank` reads, about.
SALTED_MEMBERS = 100_000


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge: ``(src, dst, weight)``."""
    links = edges.filter(F.col("customer_a") != F.col("customer_b"))
    return links.select(
        F.explode(
            F.array(
                F.struct(F.col("customer_a").alias("src"), F.col("customer_b").alias("dst")),
                F.struct(F.col("customer_b").alias("src"), F.col("customer_a").alias("dst")),
            )
        ).alias("e"),
        "weight",
    ).select("e.src", "e.dst", "weight")


def degree(edges: DataFrame) -> DataFrame:
    """``(customer_id, degree, strength, self_weight)`` for every customer on an edge.

    Each edge contributes to both ends in one pass; a single aggregation follows.
    """
    loop = F.col("customer_a") == F.col("customer_b")
    ends = F.when(loop, F.array("customer_a")).otherwise(F.array("customer_a", "customer_b"))
    return edges.select(F.explode(ends).alias("customer_id"), loop.alias("loop"), "weight").groupBy("customer_id").agg(
        F.count(F.when(~F.col("loop"), 1)).alias("degree"),
        F.sum(F.when(F.col("loop"), 0).otherwise(F.col("weight"))).alias("strength"),
        F.sum(F.when(F.col("loop"), F.col("weight")).otherwise(0)).alias("self_weight"),
    )


def top_neighbours(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(customer_id, rank, neighbour_id, weight)``: the k heaviest neighbours of each customer.

    Spark applies the ``rank <= k`` limit before the shuffle (window group limit),
    so a customer with many neighbours ships at most k rows per map task.
    """
    return heaviest_links(directed(edges), k)


def heaviest_links(links: DataFrame, k: int) -> DataFrame:
    """What :func:`top_neighbours` returns, from links ``(src, dst, weight)`` that hold each customer's k heaviest."""
    w = Window.partitionBy("src").orderBy(F.col("weight").desc(), F.col("dst").asc())
    ranked = links.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        F.col("src").alias("customer_id"),
        F.col("rank").cast("int"),
        F.col("dst").alias("neighbour_id"),
        "weight",
    )


def _edge_fingerprint(e: DataFrame) -> tuple[int, int, int]:
    """Order-independent fingerprint of a set of distinct edges."""
    h = F.xxhash64("u", "v")
    row = e.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(2147483647))).alias("s"),
    ).first()
    return int(row["n"]), int(row["x"] or 0), int(row["s"] or 0)


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two sets of distinct edges of equal size are equal: nothing of ``a`` is missing from ``b``."""
    return a.select("u", "v").hint("merge").join(b.select("u", "v"), ["u", "v"], "left_anti").isEmpty()


def connected_components(vertices: DataFrame, links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component_id)``: the smallest id in each vertex's connected component.

    ``links`` is ``(u, v)`` with u != v, undirected.  Alternates large-star and
    small-star rounds (Kiveris et al., 2014), which converge in O(log^2 n) rounds
    and never move more than the edge list; at the end every edge points at its
    component's minimum.  Vertices without links are their own component.
    All joins are merge joins, so no part of the graph is sent through Spark's driver.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    e = links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    e = e.checkpoint(eager=True)
    last, previous = _edge_fingerprint(e), e
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        now = _edge_fingerprint(e)
        # The fingerprint only proposes that a round changed nothing; the sets are
        # then compared exactly, so a hash coincidence cannot stop the rounds early.
        if now == last and _same_edges(e, previous):
            break
        last, previous = now, e
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("m")).select(
        "id", F.least("id", "m").alias("component_id")
    )
    # Every edge now joins a vertex to its component minimum (the smaller end).
    members = e.select(F.col("v").alias("id"), F.col("u").alias("component_id"))
    roots = e.select(F.col("u").alias("id"), F.col("u").alias("component_id"))
    resolved = members.unionByName(roots).unionByName(labels).groupBy("id").agg(
        F.min("component_id").alias("component_id")
    )
    return vertices.select("id").distinct().hint("merge").join(resolved, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id")
    )


def _neighbourhood(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the minimum of u's closed neighbourhood."""
    # A hub's neighbours are spread over salts; its minimum is sent to those that they use.
    both = _neighbourhood(e).withColumn("_salt", salt("v"))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.collect_set("_salt").alias("_salt"))
    out = both.hint("merge").join(mins.withColumn("_salt", F.explode("_salt")), ["u", "_salt"]).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and every neighbour not larger than u to the minimum of those."""
    both = _neighbourhood(e).filter(F.col("v") <= F.col("u")).withColumn("_salt", salt("v"))
    mins = both.groupBy("u").agg(F.min("v").alias("m"), F.collect_set("_salt").alias("_salt"))
    linked = both.hint("merge").join(mins.withColumn("_salt", F.explode("_salt")), ["u", "_salt"]).select(F.col("v").alias("x"), "m")
    selfs = mins.select(F.col("u").alias("x"), "m")
    out = linked.unionByName(selfs).filter(F.col("x") != F.col("m"))
    return out.select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")).distinct()


def group_pagerank(
    rows: DataFrame,
    group: list[str],
    member: str,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 500,
) -> DataFrame:
    """``(<member>, score)``: PageRank of the graph that links the members of each group.

    A link weighs the number of row pairs that two members share in their groups:
    score(v) = (1-d)/N + d * sum_u score(u) w(u,v)/strength(u).  No pair is ever built.
    With m rows of v in a group of n rows, its strength is the sum of m * (n - m).  With
    x = score/strength and T the group's sum of m * x, what flows into v is the sum of
    m * (T - m * x).  A step thus costs one pass over the members, also in large groups.

    As links have no direction, x solves a symmetric positive system, which conjugate gradients
    solve in far fewer steps than a walk takes to settle.  The members stay dealt by id and by
    group between steps, so only sums are shuffled.  Stops when no score can be off by more than
    ``tol`` relative to itself.  Members without links are left out.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    members = rows.groupBy(*group, F.col(member).alias("id")).agg(F.count(F.lit(1)).alias("m"))
    sizes = members.groupBy(*group).agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("_members")).filter("_members > 1")
    # A hot group's members are spread over salts; each gets the group's sum.
    salts = F.ceil(F.col("_members") / SALTED_MEMBERS).cast("int").alias("salts")
    sizes = sizes.select(*group, "n", salts, F.monotonically_increasing_id().alias("_g")).checkpoint(eager=True)
    members = members.join(sizes, group).select(
        "id", "_g", "m", "n", "salts", F.pmod(F.xxhash64("id"), F.col("salts")).cast("int").alias("_salt")
    ).checkpoint(eager=True)
    state = members.groupBy("id").agg(
        F.sum(F.col("m") * (F.col("n") - F.col("m"))).alias("strength"), F.sum(F.col("m") * F.col("m")).alias("own")
    ).checkpoint(eager=True)
    n = state.count()
    if not n:
        return state.select(F.col("id").alias(member), F.lit(0.0).alias("score"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_id = members.select("id", "_g", "m", "salts").repartition(parts, "id").persist(StorageLevel.DISK_ONLY)
    by_group = members.select("id", "_g", "m", "_salt").repartition(parts, "_g", "_salt").persist(StorageLevel.DISK_ONLY)
    base = (1.0 - damping) / n
    # ``left`` is what the equations still lack, ``way`` the direction of the next step.
    state = state.select("id", "strength", "own", F.lit(0.0).alias("x"), F.lit(base).alias("left"), (base / F.col("strength")).alias("way"))
    size = state.agg(F.sum(base * F.col("way"))).first()[0]
    for _ in range(max_iter):
        totals = by_id.join(state.select("id", "way"), "id").groupBy("_g").agg(
            F.sum(F.col("m") * F.col("way")).alias("total"), F.max("salts").alias("salts")
        ).select("_g", "total", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("_salt"))
        flow = by_group.join(totals, ["_g", "_salt"]).groupBy("id").agg(F.sum(F.col("m") * F.col("total")).alias("_in"))
        effect = F.col("strength") * F.col("way") - damping * (F.col("_in") - F.col("own") * F.col("way"))
        state = state.join(flow, "id").select(*state.columns, effect.alias("effect")).checkpoint(eager=True)
        step = size / state.agg(F.sum(F.col("way") * F.col("effect"))).first()[0]
        left = F.col("left") - step * F.col("effect")
        before, (size, most) = size, state.agg(F.sum(left * left / F.col("strength")), F.max(F.abs(left))).first()
        state = state.select(
            "id", "strength", "own", (F.col("x") + step * F.col("way")).alias("x"), left.alias("left"),
            (left / F.col("strength") + size / before * F.col("way")).alias("way"),
        )
        # No inverse entry is negative, so scores are off by no larger a share than their equations.
        if most <= tol * base:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    by_id.unpersist()
    by_group.unpersist()
    return state.select(F.col("id").alias(member), (F.col("strength") * F.col("x")).alias("score"))
