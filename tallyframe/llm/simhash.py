"""Near duplicates by SimHash, paired through vantage-point trees.

A fingerprint has one bit for each of 64 positions: set when over half of the text's
shingles hash to a number with that bit.  Fingerprints that differ in few bits link
their documents, and linked documents form groups.

Of two fingerprints that differ in few bits, one half differs in at most half as many.  So there
are two vantage-point trees, one for each half, which deal all distinct fingerprints to shards:
each node splits them by the distance of their halves to one half.  By the triangle inequality,
only those as close to the split as halves may differ can have a partner on the other side, so only
they visit it; for a half they are far fewer than for a whole fingerprint.  Each shard then splits
its part further the same way and compares what is left bit by bit, which finds every pair exactly.

Defined cases: a null text counts as empty; a text without words has fingerprint 0 and
links like any other; a text shorter than a shingle is one shingle; repeated rows are returned one
by one and share a group; other columns are left alone, whatever their names.  Rows without a key get
the smallest key of the group of their fingerprint, or null if only such rows have it; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import binary, pack, read, save, share_below, unpack
from tallyframe.operators.graph import connected_components

SEED = 42
#: The bits of each half of a fingerprint.
HALVES = np.array([0xFFFFFFFF << 32, 0xFFFFFFFF], np.uint64)
#: Fingerprints from which the driver builds the trees that deal all of them to shards: for each shard, and at least.
SHARD_SAMPLE, SAMPLE = 64, 20_000
#: Fingerprints that a shard is meant to hold.
SHARD = 32_768
#: Fingerprints that are compared directly.
LEAF = 128


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's ``shingle``-word sequences, letters A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, print)`` for every row of ``docs``; ``print`` holds the 64 bits as a signed number."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in binary(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("key"), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["key", "print"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(work, f"key {rows.schema['key'].dataType.simpleString()}, print bigint")


def _split(prints: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """A vantage point and radius: of a few candidates, the one whose distances spread most."""
    some = prints[rng.integers(0, len(prints), min(len(prints), 512))]
    spread = [(np.bitwise_count(some ^ p).var(), p) for p in some[:8]]
    best = max(spread, key=lambda x: x[0])[1]
    return best, int(np.median(np.bitwise_count(some ^ best)))


def _sides(prints, home, point, radius, reach):
    """Who goes inside and outside: masks, and whether each row is at home there.

    A row at home outside also visits inside if near the border; one inside need not
    visit outside, as one of two visits is enough.  Visitors go wherever a partner can be.
    """
    far = np.bitwise_count(prints ^ point).astype(np.int64)
    within = far <= radius
    inside, outside = far <= radius + reach, np.where(home, ~within, far > radius - reach)
    return (inside, (home & within)[inside]), (outside, home[outside])


class ShardTree:
    """The upper part of a vantage-point tree, built from a sample, whose leaves are shards."""

    def __init__(self, sample: np.ndarray, depth: int, reach: int):
        self.reach, self.shards = reach, 0
        self.root = self._build(sample, depth, np.random.default_rng(7))

    def _build(self, prints, depth, rng):
        if depth > 0 and len(prints) > 1:
            point, radius = _split(prints, rng)
            within = np.bitwise_count(prints ^ point) <= radius
            if within.any() and not within.all():
                return point, radius, self._build(prints[within], depth - 1, rng), self._build(prints[~within], depth - 1, rng)
        self.shards += 1
        return self.shards - 1

    def deal(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, shard, home)`` for every shard that each fingerprint belongs to or visits."""
        found, todo = [], [(self.root, np.arange(len(prints)), np.ones(len(prints), bool))]
        while todo:
            node, rows, home = todo.pop()
            if isinstance(node, int):
                found.append((rows, np.full(len(rows), node), home))
                continue
            point, radius, inner, outer = node
            for child, (mask, stay) in zip((inner, outer), _sides(prints[rows], home, point, radius, self.reach)):
                todo.append((child, rows[mask], stay))
        return tuple(np.concatenate(x) for x in zip(*found))


def near_links(
    keys: np.ndarray, prints: np.ndarray, home: np.ndarray, reach: int, half: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what lies within ``reach`` bits of each other, and within ``reach // 2`` of them in ``half``.

    There is at most one link for each row of a leaf.
    """
    rng = np.random.default_rng(7)
    halves = prints & half
    todo = [(np.arange(len(keys)), home)]
    while todo:
        rows, at_home = todo.pop()
        if not at_home.any() or len(rows) < 2:
            continue
        if at_home.sum() > LEAF:
            # Many fingerprints may share a half; whole ones tell them apart.
            for bits, width in ((halves, reach // 2),) * 4 + ((prints, reach),) * 4:
                point, radius = _split(bits[rows[at_home]], rng)
                sides = _sides(bits[rows], at_home, point, radius, width)
                if max(stay.sum() for _, stay in sides) < at_home.sum():
                    break
            else:
                sides = ()
            if sides:
                todo += [(rows[mask], stay) for mask, stay in sides]
                continue
        stays = rows[at_home]
        for part in np.array_split(rows, len(rows) // 8192 + 1):
            a, b = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[stays][None, :]) <= reach)
            a, b = part[a], stays[b]
            differ = a != b
            yield from _forest(a[differ], b[differ], keys)


def _forest(a: np.ndarray, b: np.ndarray, keys: np.ndarray):
    """The same groups with one link for each member: to the group's smallest row."""
    if not len(a):
        return
    rows, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(rows))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(rows))
    yield keys[rows[linked]], keys[rows[label[linked]]]


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``(key, print, component_id)`` for every row: the smallest key that links of up to ``max_bits`` bits reach."""
    spark = docs.sparkSession
    every = save(with_fingerprints(docs, shingle, text, key), "prints")
    distinct = save(every.groupBy("print").agg(F.min("key").alias("key")), "distinct-prints")
    count = distinct.count()
    depth = int(np.ceil(np.log2(max(1, count / SHARD))))
    share = max(SAMPLE, SHARD_SAMPLE << depth) / max(count, 1)
    sample = distinct.filter(share_below(F.col("print"), share)).select("print").toPandas()
    sample = np.sort(sample["print"].to_numpy(np.int64)).view(np.uint64)
    trees = spark.sparkContext.broadcast([ShardTree(sample & half, depth, max_bits // 2) for half in HALVES])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for side, tree in enumerate(trees.value):
                rows, shard, home = tree.deal(f["print"].to_numpy(np.int64).view(np.uint64) & HALVES[side])
                yield pd.DataFrame({"side": side, "shard": shard, "home": home, "key": f["key"].to_numpy()[rows],
                                    "print": f["print"].to_numpy()[rows]})

    def pair(f: pd.DataFrame) -> pd.DataFrame:
        prints = f["print"].to_numpy(np.int64).view(np.uint64)
        links = near_links(f["key"].to_numpy(), prints, f["home"].to_numpy(), max_bits, HALVES[f["side"].iloc[0]])
        found = [pd.DataFrame({"u": u, "v": v}) for u, v in links]
        return pd.concat(found).drop_duplicates() if found else pd.DataFrame({"u": [], "v": []}, dtype="int64")

    dealt = distinct.filter("key IS NOT NULL").mapInPandas(deal, "side int, shard bigint, home boolean, key bigint, print bigint")
    links = save(dealt.groupBy("side", "shard").applyInPandas(pair, "u bigint, v bigint"), "links")
    groups = connected_components(distinct.select(F.col("key").alias("id")), links)
    return every.join(
        distinct.join(groups, F.col("key") == F.col("id"), "left").select("print", "component_id"), "print"
    ).select("key", "print", "component_id")


def first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest key."""
    groups = near_duplicate_groups(docs, shingle, max_bits, text, key)
    stay = groups.filter(F.col("key").eqNullSafe(F.col("component_id"))).select("key").distinct()
    rows = docs.select(F.struct(F.col(key).alias("k")).alias("key"), pack(docs).alias("row"))
    return rows.join(stay.select(F.struct(F.col("key").alias("k")).alias("key")), "key", "left_semi").select(
        *unpack(docs.columns)
    )


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
