"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and ``most`` copies.  Among all rates that give every
source its target of words, entropy balancing picks those nearest to even taking (least
relative entropy).  The solution is an exponential tilt: the odds of a rate are
exp(tilt * size), with one tilt for each source.  The tilts minimise a convex dual, which
Newton steps solve from a table of how many documents have each size.  Rates become whole
copies by carrying the rounded part along documents in order of size; what a source still
misses is made up in its shorter documents.

Defined cases: a null text has size 0 and a document of size 0 takes nothing; null is a
source like any other; repeated rows are mixed one by one; an empty table gives an empty
result; other columns are carried along, but for ones that bear the name of a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import WORD, pack, read, save, unpack
from tallyframe.operators.ordering import with_position

#: Documents of one source and size are numbered in so many pieces.
PIECES = 64
RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(cells: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words dealt by weight.

    Sources take the weights in turn, in order of their names with null last.  A target
    above ``most`` times its source's size is cut there and the excess dealt again.
    """
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    named = with_position(sources, [F.col("source.name").asc_nulls_last()], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1
    table = save(
        named.select(
            "source", "source_size",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
            (F.col("source_size") * float(most)).alias("limit"),
        ),
        "mix-sources",
    )
    whole = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        cut = F.col("weight") * level >= F.col("limit")
        row = table.agg(
            F.count_if(cut).alias("full"),
            F.sum(F.when(cut, F.col("limit")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(cut, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full = row["full"]
        level = max(level, (share * whole - row["taken"]) / row["weight"])
    return table.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def tilted_rate(most: float) -> Column:
    """Copies per document at a source's tilt; a source that must give all it has is at the limit."""
    rate = float(most) / (F.lit(1.0) + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))
    return F.when(F.col("target") >= F.col("source_size") * float(most), float(most)).otherwise(rate)


def solve_tilts(cells: DataFrame, targets: DataFrame, most: float, rounds: int = 40) -> DataFrame:
    """``targets`` with the ``tilt`` and ``scale`` of each source, by Newton steps on the dual.

    A step reads only the counts per source and size.  It stays inside the bracket that
    earlier steps have shown to hold the solution, which keeps Newton's method from
    running away where the rates are flat.
    """
    scale = F.sum(F.col("size") * F.col("size") * F.col("n")) / F.sum(F.col("size") * F.col("n"))
    scales = cells.filter("size > 0").groupBy("source").agg(scale.alias("scale"))
    state = targets.join(scales, "source", "left").select(
        "source", "source_size", "target", F.coalesce("scale", F.lit(1.0)).alias("scale"),
        F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"),
    )
    for _ in range(rounds):
        # Three steps in one job, as each reads but a small table.
        for _ in range(3):
            state = _newton_step(cells, state, most)
        state = save(state, "mix-tilts")
        if state.filter(~F.col("done")).isEmpty():
            return state.drop("low", "high", "done")
    raise RuntimeError("the tilts did not converge")


def _newton_step(cells: DataFrame, state: DataFrame, most: float) -> DataFrame:
    rate, size, n = tilted_rate(most), F.col("size"), F.col("n")
    sums = (
        cells.join(state, "source")
        .groupBy("source", "source_size", "target", "scale", "tilt", "low", "high")
        .agg(F.sum(rate * size * n).alias("got"),
             F.sum(rate * (1 - rate / float(most)) * size * size / F.col("scale") * n).alias("slope"))
    )
    miss = F.col("got") - F.col("target")
    low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
    reach = 2 + 2 * F.abs("tilt")
    step = F.coalesce(F.try_divide(-miss, F.col("slope")), -F.signum(miss) * reach)
    newton = F.col("tilt") + F.greatest(-reach, F.least(reach, step))
    inside = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
    full = F.col("target") >= F.col("source_size") * float(most)
    done = full | (F.abs(miss) <= F.greatest(F.lit(0.5), F.col("target") * 1e-6))
    return sums.select(
        "source", "source_size", "target", "scale", F.when(done, F.col("tilt")).otherwise(inside).alias("tilt"),
        low.alias("low"), high.alias("high"), done.alias("done"),
    )


def whole_copies(rated: DataFrame, most: int, corrections: int = 3) -> DataFrame:
    """``rated`` cells (source, size, piece, n, rate, target) with whole ``copies`` for their n documents together.

    Rounding carries over from each cell to the next one in order of size.  What a source
    then still misses is made up in documents no longer than that, the longest first.
    """
    source = Window.partitionBy("source")
    upto = F.sum(F.col("n") * F.col("rate")).over(source.orderBy("size", "piece").rowsBetween(Window.unboundedPreceding, 0))
    whole = F.floor(upto + 0.5) - F.floor(upto - F.col("n") * F.col("rate") + 0.5)
    cells = rated.withColumn("copies", F.greatest(F.lit(0), F.least(F.col("n") * most, whole)))
    before = source.orderBy(F.col("size").desc(), "piece").rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(corrections):
        cells = cells.withColumn("miss", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("miss") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("miss"))
        cells = cells.withColumn("room", F.when(fits, room).otherwise(0))
        left = F.abs("miss") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0))
        more = F.greatest(F.lit(0), F.least(F.col("room"), F.floor(F.try_divide(left, F.col("size")))))
        cells = cells.withColumn("copies", F.col("copies") + F.coalesce(more, F.lit(0)) * F.signum("miss").cast("int"))
    return cells.drop("miss", "room")


def mix(
    docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: int = 2,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (of its source) and ``copies`` (0 to ``most``)."""
    rows = docs.select(
        pack(docs).alias("row"), F.col(key).alias("key"), size.alias("size"),
        # A struct joins and groups like a value even where the name in it is null.
        F.struct(F.col(source).alias("name")).alias("source"),
        F.pmod(F.xxhash64(key), F.lit(PIECES)).cast("int").alias("piece"),
    )
    cells = save(rows.groupBy("source", "size", "piece").agg(F.count(F.lit(1)).alias("n")), "mix-cells")
    sizes = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    tilts = solve_tilts(sizes, source_targets(sizes, weights, share, most), most)
    rated = cells.join(tilts, "source").withColumn("rate", tilted_rate(most))
    whole = whole_copies(rated, most).select("source", "size", "piece", "source_size", "target", "n", F.col("copies").alias("all"))
    place = F.row_number().over(Window.partitionBy("source", "size", "piece").orderBy("key"))
    # The copies of a cell, spread evenly over its documents.
    copies = F.expr("all * place DIV n - all * (place - 1) DIV n").cast("int")
    return rows.withColumn("place", place).join(whole, ["source", "size", "piece"]).select(
        *unpack(docs.columns, RESULTS), "size", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say, without the columns of :func:`mix`."""
    rest = [c for c in mixed.columns if c not in RESULTS]
    often = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select(*rest, often.alias("__copy")).select(*rest)


def mix_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document; no document counts over twice."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(save(docs, "mix-sizes"), F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
