"""Removal of long repeated strings, by sorting suffixes sampled through a difference cover.

A string of ``length`` bytes that also starts elsewhere is removed, wherever it stands.  Only
the first ``length`` bytes of a suffix matter, so suffixes need not be ordered further:

1.  Positions whose remainder modulo 133 lies in a difference cover are sampled.  Any two
    equal strings have a sampled position at the same distance from their starts, so a
    short window behind it shows which strings can repeat at all.
2.  Where it repeats, the names of longer windows are sorted.  A longer window that repeats
    settles all strings that start in its first part, and one of its copies stands for all.
3.  The suffixes that are left are merged: their prefixes of ``length`` bytes are sorted, and
    equal neighbours are repeats.

Windows are named by 64-bit hashes.  Texts are packed into compressed chunks of a few
megabytes.  In each round the chunks send their sorted names to hashed buckets and get back
one bit for each name, so neither texts nor frequent strings meet in one task.

Defined cases: a null text counts as empty; a text shorter than ``length`` stays whole;
matches never span two texts; repeated rows are repeats of each other; an empty table gives
an empty result; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.chunked import bucket_count, bucket_cuts, from_planes, pack, to_planes, unpack
from tallyframe.llm.common import prefix_hash, read, save, span_hash

#: Every remainder modulo 133 is a difference of two of these.
MODULUS = 133
COVER = (0, 1, 6, 22, 33, 40, 50, 59, 63, 88, 119, 131)
CHUNK_BYTES = 1 << 20


class Chunk:
    """Texts laid end to end, and what is known of the strings that start at each byte."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self.data, self.ends, self.length = data, ends, length
        self.sums = prefix_hash(data)
        #: Bytes from each position to the end of its text.
        self.left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(data))
        self.short = length - MODULUS + 1
        self.long = length + MODULUS - 1

    def questions(self, answers: list[tuple[np.ndarray, np.ndarray]]):
        """The names to look up next, given the answers so far: (positions, names)."""
        place = np.arange(len(self.data)) - np.repeat(self.ends[:-1], np.diff(self.ends))
        sampled = np.nonzero(np.isin(np.arange(MODULUS), COVER)[place % MODULUS] & (self.left >= self.short))[0]
        if not answers:
            # A chance match of shortened names only adds a string to look at.
            return sampled, span_hash(self.sums, sampled, sampled + self.short) & np.uint64(0xFFFFFFFFFFFF0000)
        twice = sampled[answers[0][0]]
        inner = twice[self.left[twice] >= self.long]
        if len(answers) == 1:
            return inner, span_hash(self.sums, inner, inner + self.long)
        again, first = answers[1]
        self.settled = self._spread(inner[again], 0, MODULUS)
        spoken_for = self._spread(inner[again & ~first], 0, MODULUS)
        open_ = self._spread(twice, 1 - MODULUS, 1) & (self.left >= self.length) & ~spoken_for
        rest = np.nonzero(open_)[0]
        return rest, span_hash(self.sums, rest, rest + self.length)

    def _spread(self, positions: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Mask of all bytes from ``start`` to ``stop`` around each position."""
        n = len(self.data)
        edge = np.bincount(np.clip(positions + start, 0, n), minlength=n + 1) - np.bincount(
            np.clip(positions + stop, 0, n), minlength=n + 1)
        return np.cumsum(edge)[:n] > 0

    def removed(self, answers: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Mask of the bytes that a repeated string covers."""
        rest, _ = self.questions(answers[:2])
        starts = self.settled
        starts[rest[answers[2][0]]] = True
        return self._spread(np.nonzero(starts)[0], 0, self.length)


def _answer(f: pd.DataFrame) -> pd.DataFrame:
    """Which names of a bucket more than one string has, and whether a chunk is the first to hold them."""
    f = f.sort_values("chunk", kind="stable")
    each = [from_planes(p) for p in f["names"]]
    sizes = [len(x) for x in each]
    names = np.concatenate(each)
    order = np.argsort(names, kind="stable")
    fresh = np.append(True, names[order][1:] != names[order][:-1])
    group = np.cumsum(fresh) - 1
    twice = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(f["twice"], sizes)])
    many = np.bincount(group, weights=1 + twice[order]) > 1
    again, first = np.zeros(len(names), bool), np.zeros(len(names), bool)
    again[order], first[order] = many[group], fresh
    cuts = np.cumsum(sizes)[:-1]
    packed = lambda bits: [np.packbits(x).tobytes() for x in np.split(bits, cuts)]
    return pd.DataFrame({"chunk": f["chunk"], "bucket": f["bucket"], "again": packed(again), "first": packed(first)})


def _known(chunk: Chunk, rounds: list[dict[int, tuple[bytes, bytes]]], buckets: int):
    """The answers of all rounds in terms of the chunk's positions."""
    answers: list[tuple[np.ndarray, np.ndarray]] = []
    for found in rounds:
        _, names = chunk.questions(answers)
        unique, at, kind = np.unique(names, return_index=True, return_inverse=True)
        again, first = np.zeros(len(unique), bool), np.zeros(len(unique), bool)
        cuts = [0, *bucket_cuts(unique, buckets), len(unique)]
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                for bits, packed in zip((again, first), found[bucket]):
                    bits[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a)
        leads = np.zeros(len(names), bool)
        leads[at] = True
        answers.append((again[kind], first[kind] & leads))
    return answers


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_bytes, spans, kept)``: the removed spans [start, stop) of each text and the bytes that stay.

    ``docs`` is read once for each round and must give the same rows in the same order each
    time, as files do (see :func:`tallyframe.llm.chunked.pack`).
    """
    if length < MODULUS + 15:
        raise ValueError(f"strings of {MODULUS + 15} bytes or more are needed")
    buckets = bucket_count(docs, text)
    kind = docs.select(key).schema[0].dataType.simpleString()

    def chunk_of(payload: bytes) -> tuple[list, Chunk]:
        (keys,), data, ends = unpack(payload)
        return keys, Chunk(data, ends, length)

    def known(chunk: Chunk, found, rounds: int):
        given = [{} for _ in range(rounds)]
        for x in found if found is not None else ():
            given[x["round"]][x["bucket"]] = (x["again"], x["first"])
        return _known(chunk, given, buckets)

    def joined(answers: list[DataFrame]) -> DataFrame:
        packed = pack(docs, text, [F.col(key)], CHUNK_BYTES)
        if not answers:
            return packed.withColumn("found", F.lit(None).cast("array<struct<round:int,bucket:int,again:binary,first:binary>>"))
        every = reduce(DataFrame.unionByName, [a.withColumn("round", F.lit(i)) for i, a in enumerate(answers)])
        # A chunk has at most one row for each round and bucket.
        rows = every.groupBy("chunk").agg(F.collect_list(F.struct("round", "bucket", "again", "first")).alias("found"))
        return packed.join(rows, "chunk", "left")

    def ask(rounds: int):
        def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                for name, payload, found in zip(f["chunk"], f["payload"], f["found"]):
                    _, chunk = chunk_of(payload)
                    _, names = chunk.questions(known(chunk, found, rounds))
                    unique, counts = np.unique(names, return_counts=True)
                    cuts = bucket_cuts(unique, buckets)
                    rows = [(name, b, to_planes(part), np.packbits(n > 1).tobytes())
                            for b, (part, n) in enumerate(zip(np.split(unique, cuts), np.split(counts, cuts))) if len(part)]
                    yield pd.DataFrame(rows, columns=["chunk", "bucket", "names", "twice"])

        return work

    answers: list[DataFrame] = []
    for rounds, name in enumerate(("sampled", "longer", "merged")):
        asked = joined(answers).mapInPandas(ask(rounds), "chunk bigint, bucket int, names binary, twice binary")
        answers.append(save(
            asked.groupBy("bucket").applyInPandas(_answer, "chunk bigint, bucket int, again binary, first binary"),
            f"repeats-{name}"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for payload, found in zip(f["payload"], f["found"]):
                keys, chunk = chunk_of(payload)
                gone = chunk.removed(known(chunk, found, 3))
                rows = []
                for k, a, b in zip(keys, chunk.ends, chunk.ends[1:]):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                    spans = [{"start": int(s), "stop": int(e)} for s, e in edges.reshape(-1, 2)]
                    rows.append((k, int(b - a), spans, chunk.data[a:b][~gone[a:b]].tobytes()))
                yield pd.DataFrame(rows, columns=["key", "n_bytes", "spans", "kept"])

    return joined(answers).mapInPandas(
        cut, f"key {kind}, n_bytes bigint, spans array<struct<start:bigint,stop:bigint>>, kept binary"
    ).withColumnRenamed("key", key)


def remove_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 200-byte strings that occur twice in the corpus are removed."""
    cut = without_repeats(read(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
