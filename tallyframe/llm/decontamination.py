"""Benchmark decontamination: finding the passages of test items in a corpus, through FM-indexes.

An item gives all its runs of ten words as phrases; a shorter item is one phrase.  Each task
packs its documents into shards of words and builds an FM-index of every shard: the sorted
suffixes, the word before each of them in a wavelet matrix, and the positions of some
suffixes.  All phrases are searched backwards at once, and what is found is located by walking
to a sampled position.  Overlapping finds are merged into spans.

The corpus is never shuffled.  Phrases go to the tasks in blocks of bounded size, one after
another, so a set of items may be of any size.  Words that no phrase has, and stretches too
short for any phrase, are left out of the index.

Words are runs of letters and digits; only A-Z are lower-cased, and every character beyond
ASCII counts as a letter.

Defined cases: a null text has no words; repeated rows are answered each; items with the same
id count as one, and an item without an id marks words but isn't listed; items without words
and empty tables find nothing.  A text longer than a shard is indexed in overlapping parts, so
it takes about 40 bytes of memory a byte for its words, but no more for its index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import binary, byte_view, chunks, pack, ranges, read, save, unpack

#: Words of a phrase.
PHRASE_WORDS = 10
#: Bytes of phrases that are sent to every task at a time.
BLOCK_BYTES = 32 << 20
#: Words of one index, and every how many of them one position is kept.
SHARD_WORDS, SAMPLED = 1 << 18, 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

SPANS = "array<struct<first:bigint,last:bigint,start:bigint,stop:bigint>>"


@dataclass
class Words:
    """The words of several texts: their bytes, places in the texts' bytes, and first word of each text."""

    names: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, ends = byte_view(binary(column))
        low = _LOWER[data]
        inside = _IN_WORD[low]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        # A word ends with its text.
        first = ends[:-1][np.diff(ends) > 0]
        begins[first] = inside[first]
        finishes[first[1:] - 1] = inside[first[1:] - 1]
        starts, stops = np.nonzero(begins)[0], np.nonzero(finishes)[0] + 1
        offsets = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(stops - starts, out=offsets[1:])
        names = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(low[inside]))])
        return cls(names, starts, stops, np.searchsorted(starts, ends))


@dataclass
class Phrases:
    """Distinct phrases as numbered words (from 1), grouped by length, and the items that hold each."""

    vocabulary: pa.Array
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    items: list[list[str]]
    longest: int = field(init=False)
    shortest: int = field(init=False)

    def __post_init__(self):
        self.longest, self.shortest = max(self.by_length), min(self.by_length)

    @classmethod
    def of(cls, rows: Iterable[tuple[bytes, str | None]]) -> Phrases:
        items: dict[bytes, list[str]] = {}
        for phrase, item in rows:
            items.setdefault(bytes(phrase), []).extend([] if item is None else [item])
        split = [phrase.split(b" ") for phrase in items]
        number = {word: i + 1 for i, word in enumerate(sorted({w for words in split for w in words}))}
        by_length: dict[int, tuple[list, list]] = {}
        for i, words in enumerate(split):
            numbered, places = by_length.setdefault(len(words), ([], []))
            numbered.append([number[w] for w in words])
            places.append(i)
        return cls(pa.array(list(number), pa.large_binary()),
                   {n: (np.array(a, np.int64), np.array(b, np.int64)) for n, (a, b) in by_length.items()}, list(items.values()))


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``symbols`` start, in order; every 0 ends the text before it and differs from the others.

    Ranks by the first words are doubled in reach until all differ; only ties are sorted again.
    """
    n, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    order = np.argsort(rank, kind="stable")
    found = rank[order]
    new = np.append(True, found[1:] != found[:-1])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    reach = 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        key = (rank[tied] << 32) | rank[tied + reach]
        by = np.argsort(key)
        tied, key = tied[by], key[by]
        group = key >> 32
        new_group = np.append(True, group[1:] != group[:-1])
        at = np.arange(len(tied))
        place = group + at - np.maximum.accumulate(np.where(new_group, at, 0))
        order[place] = tied
        new = np.append(True, key[1:] != key[:-1])
        rank[tied] = place[np.maximum.accumulate(np.where(new, at, 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        reach *= 2
    return order


class FMIndex:
    """Counts and locates phrases in a row of numbered words, of which 0 separates texts and comes last."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        order = sorted_suffixes(symbols)
        self.before = np.where(order > 0, symbols[order - 1], 0)
        self.first = np.zeros(kinds + 2, np.int64)
        np.cumsum(np.bincount(symbols, minlength=kinds + 1), out=self.first[1:])
        # Walks to a sampled position never pass the start of a text.
        self.sampled = (order % SAMPLED == 0) | (self.before == 0)
        self.positions = order[self.sampled]
        self.sample_of = np.cumsum(self.sampled) - 1
        self.levels, row = [], self.before
        for bit in reversed(range(int(kinds).bit_length())):
            ones = (row >> bit) & 1 == 1
            zeros = np.zeros(len(row) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            row = np.concatenate([row[~ones], row[ones]])
        self.base = self._descend(np.arange(kinds + 1), np.zeros(kinds + 1, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            left = zeros[place]
            place = np.where((symbol >> bit) & 1 == 1, zeros[-1] + place - left, left)
        return place

    def step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The place among suffixes that start with ``symbol`` and go on like those before ``place``."""
        return self.first[symbol] + self._descend(symbol, place) - self.base[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``phrases`` that occur, and the range of suffixes that start with each."""
        found = np.arange(len(phrases))
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in reversed(range(phrases.shape[1])):
            if column < phrases.shape[1] - 1:
                symbol = phrases[found, column]
                low, high = self.step(symbol, low), self.step(symbol, high)
            alive = high > low
            found, low, high = found[alive], low[alive], high[alive]
        return found, low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Where in the text each suffix starts."""
        found, todo, walked = np.zeros(len(suffix), np.int64), np.arange(len(suffix)), 0
        while len(todo):
            known = self.sampled[suffix]
            found[todo[known]] = self.positions[self.sample_of[suffix[known]]] + walked
            todo, suffix, walked = todo[~known], suffix[~known], walked + 1
            suffix = self.step(self.before[suffix], suffix)
        return found


def occurrences(words: Words, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """First words and numbers of the phrases that occur, with their length in words."""
    known = pc.index_in(words.names, value_set=phrases.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False) + 1
    # A separator goes before each text and after the last one.
    place = np.arange(len(known)) + np.repeat(np.arange(1, len(words.texts)), np.diff(words.texts))
    symbols = np.zeros(len(known) + len(words.texts), np.int64)
    symbols[place] = known
    back = np.zeros(len(symbols), np.int64)
    back[place] = np.arange(len(known))
    edge = np.diff((symbols > 0).astype(np.int8))
    starts, stops = np.nonzero(edge == 1)[0] + 1, np.nonzero(edge == -1)[0] + 1
    long = stops - starts >= phrases.shortest
    starts, stops = starts[long], stops[long]
    if not len(starts):
        return
    # Long stretches are cut into overlapping parts, so that an index is never much larger than a shard.
    parts = np.maximum(1, -(-(stops - starts) // SHARD_WORDS))
    starts = ranges(np.zeros(len(parts), np.int64), parts) * SHARD_WORDS + np.repeat(starts, parts)
    stops = np.minimum(starts + SHARD_WORDS + phrases.longest - 1, np.repeat(stops, parts))
    sizes = stops - starts + 1
    shard = (np.cumsum(sizes) - sizes) // SHARD_WORDS
    for some in np.split(np.arange(len(starts)), np.nonzero(np.diff(shard))[0] + 1):
        at = ranges(starts[some], sizes[some])
        held = symbols[at]
        held[np.cumsum(sizes[some]) - 1] = 0
        index = FMIndex(held, len(phrases.vocabulary))
        for length, (numbered, places) in phrases.by_length.items():
            found, low, high = index.search(numbered)
            first = index.locate(ranges(low, high - low))
            yield back[at[first]], places[np.repeat(found, high - low)], length


def merge_spans(covered: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (not included) words of the runs of ``covered`` words; a run ends with its text."""
    begins, finishes = covered.copy(), covered.copy()
    begins[1:] &= ~covered[:-1]
    finishes[:-1] &= ~covered[1:]
    inner = texts[(texts > 0) & (texts < len(covered))]
    begins[inner] = covered[inner]
    finishes[inner - 1] = covered[inner - 1]
    return np.nonzero(begins)[0], np.nonzero(finishes)[0] + 1


def _mark(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    """The batch with the spans and items of ``phrases`` added to those it has."""
    words = Words.of(batch.column("text"))
    change = np.zeros(len(words.starts) + 1, np.int64)
    old = batch.column("spans").flatten()
    of_row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("spans")).to_numpy(zero_copy_only=False))
    for name, sign in (("first", 1), ("last", -1)):
        np.add.at(change, words.texts[of_row] + pc.struct_field(old, name).to_numpy(zero_copy_only=False), sign)
    pairs = [np.zeros(0, np.int64)]
    for first, phrase, length in occurrences(words, phrases):
        np.add.at(change, first, 1)
        np.add.at(change, first + length, -1)
        row = np.searchsorted(words.texts, first, "right") - 1
        pairs.append(np.unique(row * len(phrases.items) + phrase))
    items = [set(have) for have in batch.column("items").to_pylist()]
    for pair in np.concatenate(pairs).tolist():
        row, phrase = divmod(pair, len(phrases.items))
        items[row].update(phrases.items[phrase])
    first, last = merge_spans(np.cumsum(change[:-1]) > 0, words.texts)
    row = np.searchsorted(words.texts, first, "right") - 1
    # Bytes are counted from the start of each text.
    _, ends = byte_view(binary(batch.column("text")))
    columns = [first - words.texts[row], last - words.texts[row], words.starts[first] - ends[row], words.stops[last - 1] - ends[row]]
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["first", "last", "start", "stop"]))
    return pa.record_batch(
        [batch.column("row"), pa.array(np.diff(words.texts), pa.int64()), spans,
         pa.array([sorted(found) for found in items], pa.list_(pa.string()))],
        names=["row", "n_words", "spans", "items"])


def item_phrases(items: DataFrame, text: str = "text", key: str = "item_id", size: int = PHRASE_WORDS) -> DataFrame:
    """``(phrase, item)``: the distinct phrases of every item, words joined by spaces."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks([batch], "text", 1 << 18):
                words = Words.of(part.column("text"))
                names, keys = words.names.to_pylist(), part.column("item").to_pylist()
                found = [(b" ".join(names[i : min(i + size, stop)]), keys[row])
                         for row, (start, stop) in enumerate(zip(words.texts.tolist(), words.texts[1:].tolist()))
                         for i in range(start, max(start + 1, stop - size + 1)) if stop > start]
                yield pa.record_batch([pa.array([p for p, _ in found], pa.binary()), pa.array([k for _, k in found], pa.string())],
                                      names=["phrase", "item"])

    rows = items.select(F.col(text).alias("text"), F.col(key).cast("string").alias("item"))
    return rows.mapInArrow(work, "phrase binary, item string").distinct()


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_key: str = "item_id",
    phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, the ``spans`` that items cover and the ``items`` found, in order.

    A span gives its first and last (not included) word, and the same in bytes.
    """
    spark = docs.sparkSession
    phrases = save(item_phrases(items, item_text, item_key, phrase_words), "phrases")
    size = phrases.agg(F.sum(F.octet_length("phrase") + 64)).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("phrase", "item"), F.lit(blocks))
    kind = f"row {docs.select(pack(docs).alias('row')).schema['row'].dataType.simpleString()}, n_words bigint, spans {SPANS}, items array<string>"
    found = docs.select(pack(docs).alias("row"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        rows = phrases.filter(block == number).collect()
        if rows or number == 0:
            shared = spark.sparkContext.broadcast(Phrases.of(rows or [(b"\0", None)]))
            found = _marked(found if number == 0 else save(found, "marked"), shared, docs.columns.index(text), kind)
    own = ("n_words", "spans", "items")
    return found.select(*unpack(docs.columns, own), *own)


def _marked(docs: DataFrame, shared: Broadcast, place: int, kind: str) -> DataFrame:
    """Marks what the phrases of ``shared`` cover; the text is column ``place`` of the packed row."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = (batch.append_column("text", batch.column("row").field(place)) for batch in batches)
        for batch in chunks(whole, "text", 2 << 20):
            yield _mark(batch, shared.value)

    return docs.mapInArrow(work, kind)


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside ``spans``, as text again."""
    raw = text.cast("binary")
    stops = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["stop"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text).cast("bigint")))
    parts = F.zip_with(stops, starts, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")))
    return F.aggregate(parts, F.lit(b""), lambda kept, part: F.concat(kept, part)).cast("string")


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the words that items cover, and with what :func:`find_items` tells of them."""
    found = find_items(docs, items, text, **options)
    return found.withColumn(text, F.when(F.size("spans") > 0, without_spans(F.col(text), F.col("spans"))).otherwise(F.col(text)))


def contaminated_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is made of benchmark items, and of which."""
    found = find_items(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
