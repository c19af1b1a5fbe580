"""Helpers shared by the corpus operators: held-out folds, saved tables and byte-level chunks of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import table_path
from tallyframe.workspace import fresh_folder

#: A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, read through Spark so that any store it knows will do."""
    return spark.read.parquet(table_path(folder, name))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of ``key`` written as text leaves remainder ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint storage and read it back.

    This cuts the lineage: an executor lost later costs only the tasks it ran.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that an operator's own names can't clash with them."""
    return F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)])


def unpack(columns: list[str], without: tuple[str, ...] = (), row: str = "row") -> list[Column]:
    """The columns that :func:`pack` put away, but for those that the operator returns itself."""
    return [F.col(f"{row}.c{i}").alias(c) for i, c in enumerate(columns) if c not in without]


def share_below(key: Column, share: float) -> Column:
    """A repeatable pseudo-random choice of about ``share`` of all keys."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))


def binary(column: pa.Array) -> pa.Array:
    """Text or binary values as binary, null as empty."""
    return column.cast(pa.binary()).fill_null(b"")


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and the n + 1 offsets of its values."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[ends[0] : ends[-1]], ends - ends[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each, or one longer value.

    Memory then follows the longest text, not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = byte_view(binary(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


_BASE = 6364136223846793005
_UNBASE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}
#: One random odd 64-bit number per byte value.
_BYTES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``data`` modulo 2**64, from which :func:`span_hash` hashes any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end), equal for equal bytes wherever they stand.

    Spans of a thousand bytes or more can be made that differ but share a hash.
    """
    h = (sums[ends] - sums[starts]) * _powers(_UNBASE, len(sums))[starts]
    h ^= h >> np.uint64(32)
    return h * np.uint64(0x9E3779B97F4A7C15)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class DistinctWords:
    """The distinct ones of words laid end to end; words are told apart by all their bytes.

    ``names`` are 64-bit hashes, in order, by which other tasks know the words, and ``kind`` is
    the place in ``names`` of each word.  ``ends`` are the n + 1 offsets of the words' bytes.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        laid = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = laid.dictionary_encode()
        names = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        self._order = np.argsort(names)
        place = np.empty(len(names), np.int64)
        place[self._order] = np.arange(len(names))
        self.names, self.kind = names[self._order], place[coded.indices.to_numpy()]
        self._data, self._ends = byte_view(coded.dictionary)

    def bytes_of(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of some of the distinct words, end to end, and the size of each."""
        start = self._ends[self._order[some]]
        size = self._ends[self._order[some] + 1] - start
        return self._data[ranges(start, size)], size
