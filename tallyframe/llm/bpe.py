"""Byte-level BPE encoding by replaying merges over the words of many texts at once.

The distinct words of a batch of texts are laid end to end as single bytes.  An inverted
index lists, for each merge, the positions whose neighbours it joins.  The merges are then
applied in the order of their ranks, each to all its positions together; only the pairs
beside a joined one are looked up anew and entered in the index.  Every text gets its ids
from its words.  Ranks come from a file of lines "base64 token, rank".

Defined cases: a null text counts as empty and has no ids; strings that look like special
tokens are ordinary text; repeated rows get equal ids; an empty table gives an empty
result; a column that bears the name of a result is replaced.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from tallyframe.llm.common import DistinctWords, binary, byte_view, chunks, ranges, read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text that are encoded together.
CHUNK_BYTES = 1 << 20
SPACE, LETTER, NUMBER, SIGN = range(4)
NO_MERGE = np.iinfo(np.int32).max


@dataclass
class Merges:
    """Token bytes by id, the id of each single byte, and the merge of each pair of tokens."""

    tokens: list[bytes]
    of_byte: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    #: Merges after which a neighbouring pair may have to be joined before the next equal one.
    overtaken: frozenset[int]

    @classmethod
    def from_lines(cls, lines: list[str]) -> Merges:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        splits = sorted(
            (ranks[t[:i]] * len(tokens) + ranks[t[i:]], rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        )
        pairs, merged = np.array(splits, np.int64).reshape(-1, 2).T
        left, right = np.divmod(pairs, len(tokens))
        overtaken = frozenset(np.concatenate([left[merged < left], right[merged < right]]).tolist())
        return cls(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), pairs.copy(),
                   merged.astype(np.int32), overtaken)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes; NO_MERGE if none, or if either side is missing (negative)."""
        if not len(self.pairs):
            return np.full(len(left), NO_MERGE, np.int32)
        pair = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], NO_MERGE)


def read_merges(spark: SparkSession, path: str) -> Merges:
    """Merges from a rank file in any store that the driver or Spark can read."""
    if os.path.exists(path):
        with open(path) as lines:
            return Merges.from_lines(lines.readlines())
    return Merges.from_lines([r[0] for r in spark.read.text(path).toLocalIterator()])


@cache
def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other sign."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    for point in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(point))
        if category[0] == "L":
            kinds[point] = LETTER
        elif category[0] == "N":
            kinds[point] = NUMBER
        elif category[0] == "Z" or point in (9, 10, 11, 12, 13, 0x85):
            kinds[point] = SPACE
    return kinds


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where each word begins, as a mask over the code points of texts laid end to end.

    A word is a run of letters, of numbers or of signs with one blank before it if there
    is one, a run of white space, or one of 's 't 're 've 'm 'll 'd where an apostrophe
    stands alone before letters.
    """
    n = len(points)
    kind = _classes()[points]
    start = np.ones(n + 1, bool)
    start[1:n] = kind[1:] != kind[:-1]
    start[text_starts] = True
    run_start = start.copy()
    space = kind == SPACE
    # The last white space of a run stands apart from the others, as a blank goes with what follows.
    last = np.nonzero(space & start[1:])[0]
    last = last[(last + 1 < n)]
    last = last[~_marks(text_starts, n)[last + 1]]
    start[last] = True
    blank = last[points[last] == 32]
    start[blank + 1] = False
    # Short endings after an apostrophe that is a sign run of its own, with no blank before it.
    mark = np.nonzero((points == 39) & run_start[:n] & run_start[1:])[0]
    mark = mark[start[mark]]
    ends = _marks(text_starts, n)
    mark = mark[~ends[mark + 1]]
    after = np.concatenate([points, np.zeros(3, points.dtype)])
    one, two = after[mark + 1], after[mark + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(mark), bool)
    for ending in ("re", "ve", "ll"):
        long |= (one == ord(ending[0])) & (two == ord(ending[1]))
    long &= ~ends[np.minimum(mark + 2, n)]
    for found, size in ((mark[short], 1), (mark[long], 2)):
        start[found + 1] = False
        start[found + 1 + size] = True
    return start[:n]


def _marks(positions: np.ndarray, n: int) -> np.ndarray:
    found = np.zeros(n + 1, bool)
    found[positions] = True
    found[n] = True
    return found


def replay(merges: Merges, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words laid end to end, and how many each word has.

    ``starts`` are the first positions of the words, none of which is empty.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    # One place more than there are bytes stands for "no neighbour".
    token = np.append(merges.of_byte[data], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    before[starts] = n
    after[np.append(starts[1:], n) - 1] = n
    after[n] = n
    before = np.append(before[:n], n)
    word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    joins = np.append(merges.merge_of(token[:n], token[after[:n]]), NO_MERGE)
    alive = np.ones(n, bool)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(places: np.ndarray) -> None:
        places = places[joins[places] != NO_MERGE]
        if not len(places):
            return
        places = places[np.argsort(joins[places], kind="stable")]
        ranks = joins[places]
        cuts = np.nonzero(ranks[1:] != ranks[:-1])[0] + 1
        for rank, part in zip(ranks[np.append(0, cuts)].tolist(), np.split(places, cuts) if len(cuts) else [places]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(part)

    enter(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        places = index.pop(rank)
        places = np.unique(np.concatenate(places))
        places = places[joins[places] == rank]
        if not len(places):
            continue
        if rank in merges.overtaken:
            first = np.append(True, word[places[1:]] != word[places[:-1]])
            places, later = places[first], places[~first]
        else:
            # Of overlapping pairs, as in "aaa", every second one counts from the left.
            later = places[:0]
            chained = np.append(False, after[places[:-1]] == places[1:])
            if chained.any():
                at = np.arange(len(places))
                places = places[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        gone = after[places]
        token[places] = rank
        token[gone], joins[gone], alive[gone] = -1, NO_MERGE, False
        beyond = after[gone]
        after[places] = beyond
        before[beyond] = places
        before[n] = n
        left = before[places]
        touched = np.concatenate([places, left[left != n]])
        joins[touched] = merges.merge_of(token[touched], token[after[touched]])
        enter(np.concatenate([touched, later]))
    return token[:n][alive], np.add.reduceat(alive.astype(np.int64), starts)


class WordIds:
    """Ids of the words met before, found by the words' 64-bit hashes."""

    #: Words kept before all are forgotten, which bounds the memory of a task.
    MOST = 1_000_000

    def __init__(self):
        self._names, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def find(self, names: np.ndarray, encode) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``ids`` and number of ids of each word; ``encode`` gives the ids and sizes of chosen new ones."""
        if len(self._names) > self.MOST:
            self.__init__()
        at = np.searchsorted(self._names, names)
        new = np.append(self._names, np.uint64(0))[at] != names
        new |= at == len(self._names)
        if new.any():
            ids, sizes = encode(np.flatnonzero(new))
            known = np.concatenate([self._names, names[new]])
            order = np.argsort(known, kind="stable")
            self._names = known[order]
            self._starts = np.concatenate([self._starts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self._sizes = np.concatenate([self._sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self._names, names)
        return self._starts[at], self._sizes[at]


def encode_texts(merges: Merges, texts: pa.Array, met: WordIds | None = None) -> pa.Array:
    """The ids of every text of a binary array without nulls, as an array of lists."""
    met = met or WordIds()
    data, ends = byte_view(texts)
    # Code points start at every byte that does not continue one.
    heads = np.nonzero((data & 0xC0) != 0x80)[0]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    firsts = np.searchsorted(heads, ends[:-1])
    starts = heads[word_starts(points, firsts)] if len(points) else heads
    words = DistinctWords(data, np.append(starts, len(data)))

    def encode(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters, sizes = words.bytes_of(some)
        return replay(merges, letters, np.cumsum(sizes) - sizes)

    at, counts = met.find(words.names, encode)
    kind = words.kind
    every = met.ids[ranges(at[kind], counts[kind])]
    offsets = np.append(0, np.cumsum(counts[kind]))[np.searchsorted(starts, ends)]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(every.astype(np.int32)))


def decode_ids(tokens: list[bytes], lists: pa.Array) -> pa.Array:
    """The bytes that each list of token ids stands for; none for a null list."""
    every = lists.values.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]) + lists.offsets[0].as_py()
    return pa.array([b"".join(map(tokens.__getitem__, every[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())


def _with_columns(docs: DataFrame, new: dict[str, DataType], size_of: str | None, start) -> DataFrame:
    """``docs`` with ``new`` columns; each task calls ``start`` for the function that computes them from a batch."""
    fields = [f for f in docs.schema.fields if f.name not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in chunks(batches, size_of, CHUNK_BYTES) if size_of else batches:
            kept = [batch.column(batch.schema.get_field_index(f.name)) for f in fields]
            yield pa.record_batch([*kept, *work(batch)], names=[*(f.name for f in fields), *new])

    return docs.mapInArrow(run, StructType([*fields, *(StructField(name, kind) for name, kind in new.items())]))


def encode(docs: DataFrame, merges: Merges, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``, and what they decode to in ``decoded`` if named."""
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def start():
        met, merges = WordIds(), shared.value

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            found = encode_texts(merges, binary(batch.column(text)), met)
            return [found, decode_ids(merges.tokens, found)] if decoded else [found]

        return work

    return _with_columns(docs, {ids: ArrayType(IntegerType())} | ({decoded: BinaryType()} if decoded else {}), text, start)


def decode(docs: DataFrame, merges: Merges, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each list of token ids stands for in ``decoded``."""
    shared = docs.sparkSession.sparkContext.broadcast(merges.tokens)
    return _with_columns(docs, {decoded: BinaryType()}, None, lambda: lambda batch: [decode_ids(shared.value, batch.column(ids))])


def tokens_and_digests(docs: DataFrame, merges: Merges) -> DataFrame:
    """``(doc_id, ids, n_tokens, ids_sha256, decoded_sha256)`` of texts encoded and decoded again."""
    return encode(docs.select("doc_id", "text"), merges, decoded="decoded").select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents_query(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return tokens_and_digests(read(spark, folder, "documents"), read_merges(spark, ranks)).drop("ids")
