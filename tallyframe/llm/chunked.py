"""Texts packed in compressed chunks that look up names in hashed buckets.

A chunk sends each distinct 64-bit name it holds to the bucket that the name falls in, and
gets the answers back in the same order.  So tables over all names of a corpus (words,
windows) are neither sent to every task nor joined row by row.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import binary, byte_view, chunks

#: Bytes of text for each bucket of names.
BUCKET_BYTES = 16 << 20


def pack(docs: DataFrame, text: str, others: list[Column], size: int) -> DataFrame:
    """``(chunk, payload)``: about ``size`` bytes of texts and the columns ``others`` of their rows.

    The chunk's number is drawn from its place and from what it holds, so that equal chunks
    differ.  It must stay the same in every round of questions, so ``docs`` must give the same
    rows in the same order each time, as files do; otherwise answers go missing and the job
    fails rather than mix texts up.
    """

    width = len(others)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for place, batch in enumerate(chunks(batches, "text", size)):
            data, ends = byte_view(binary(batch.column("text")))
            rest = [batch.column(i).to_pylist() for i in range(width)]
            content = pickle.dumps((rest, data.tobytes(), ends), 5)
            name = int.from_bytes(hashlib.sha256(b"%d %d " % (partition, place) + content).digest()[:8], "big", signed=True)
            yield pa.record_batch([pa.array([name]), pa.array([zstandard.compress(content, 3)])], names=["chunk", "payload"])

    rows = docs.select(*[c.alias(f"c{i}") for i, c in enumerate(others)], F.col(text).alias("text"))
    return rows.mapInArrow(work, "chunk bigint, payload binary")


def unpack(payload: bytes) -> tuple[list[list], np.ndarray, np.ndarray]:
    """The other columns, the bytes of all texts and the n + 1 offsets of their ends."""
    rest, data, ends = pickle.loads(zstandard.decompress(payload))
    return rest, np.frombuffer(data, np.uint8), ends


def bucket_count(docs: DataFrame, text: str) -> int:
    return 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BUCKET_BYTES


def to_planes(names: np.ndarray) -> bytes:
    """Sorted names with their first bytes together, which compress well, then the second ones, ..."""
    return np.ascontiguousarray(names.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def bucket_cuts(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted ``names`` pass from one bucket to the next."""
    return np.searchsorted(names, np.array([i * (1 << 64) // buckets for i in range(1, buckets)], np.uint64))
