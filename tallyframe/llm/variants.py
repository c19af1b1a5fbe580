"""Grouping of spelling variants: words one typing error apart, and the common form of each.

Two words are near if one inserted, deleted or replaced character turns one into the other.  A
word's form is its most frequent near word, if that is ten times as frequent or more; following
forms to the last one gives the root.

Near words are found in a bit-sliced index: for every position and letter, a bitset tells which
words of a block have that letter there.  A query word is read letter by letter, while one
set holds the words that agree so far and three more hold those with one letter replaced, added
or missing, each through the bitsets of the same or a neighbouring position.  Many query words
are read at once, and 64 indexed words in every machine word.

Which words meet in a block: an error lies in one half of a word, so near words agree in the
other half.  Words are first grouped by length alone.  Groups too large for a block are split
by one half and by the other, again and again, until few enough words are left or a single
position is open.  So no group grows with the vocabulary, and no near word is lost.

Defined cases: null texts have no words; repeated rows count each; ties go to the smallest word
in code-point order; words without a near one have themselves as root; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import save

#: Letters of a word; runs of them are words.
LETTERS = "A-Za-zÀ-ÿ"
#: Words that a group may have before it is split, and letters, so that long words come in smaller groups.
GROUP_WORDS, GROUP_LETTERS = 2_048, 1 << 20
#: Words of a block of the index, and words that are looked up in it at a time.
BLOCK_WORDS, QUERIES = 2_048, 256

_WORD = "word string, n bigint, length int"
_GROUP = ["least", "front", "back", "same"]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: the words of at least ``least_length`` letters and how often they occur in all texts."""
    # A run that is too short never matches, and a long one matches from its first letter to its last.
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    words = docs.select(F.explode(found).alias("word")).select(lower_ascii(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _halves(groups: DataFrame) -> DataFrame:
    """Each word of a group in two smaller ones: by the first half of its open letters, and by the second."""
    open_letters = F.col("least") - F.col("front") - F.col("back")
    first, second = F.ceil(open_letters / 2).cast("int"), F.floor(open_letters / 2).cast("int")
    option = lambda front, back: F.struct((F.col("front") + front).alias("front"), (F.col("back") + back).alias("back"))
    split = groups.withColumn("to", F.explode(F.array(option(first, F.lit(0)), option(F.lit(0), second))))
    return _keyed(split.select("word", "n", "length", "least", "to.front", "to.back"))


def _keyed(groups: DataFrame) -> DataFrame:
    """Names each group by the letters that its words share at the front and at the back."""
    back = F.when(F.col("back") > 0, F.substring("word", F.col("length") - F.col("back") + 1, F.col("back"))).otherwise("")
    return groups.withColumn("same", F.concat(F.substring("word", F.lit(1), F.col("front")), back))


def meeting_groups(words: DataFrame) -> DataFrame:
    """``words`` in groups, such that any two near words meet in one; see :func:`near_words` for which counts.

    ``least`` is the length of the shorter words of a group.  They agree in ``front`` letters at
    the front and ``back`` at the back.
    """
    sized = words.withColumn("length", F.length("word"))
    both = sized.withColumn("least", F.explode(F.array("length", F.col("length") - 1)))
    todo = save(_keyed(both.select("*", F.lit(0).alias("front"), F.lit(0).alias("back"))), "words")
    most = F.greatest(F.lit(64), F.least(F.lit(GROUP_WORDS), F.lit(GROUP_LETTERS) / (F.col("least") + 1)))
    done = None
    while True:
        large = save(
            todo.groupBy(*_GROUP).count()
            .filter((F.col("count") > most) & (F.col("least") - F.col("front") - F.col("back") > 1)).select(*_GROUP), "large-groups")
        small = todo.join(large, _GROUP, "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        todo = save(_halves(todo.join(large, _GROUP, "left_semi")), "words")


def near_sets(indexed: np.ndarray, lengths: np.ndarray, queries: np.ndarray, query_lengths: np.ndarray) -> np.ndarray:
    """Bitsets (one row a query, 64 indexed words a number) of the words exactly one error away.

    Words are rows of letter numbers from 1, filled up with 0.
    """
    count, width = indexed.shape
    blocks = -(-count // 64)
    letters = int(max(indexed.max(initial=0), queries.max(initial=0))) + 1
    bits = np.zeros((width + 2, letters, blocks * 64), bool)
    bits[np.arange(width)[:, None], indexed.T, np.arange(count)] = True
    has = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
    of_length = np.zeros((width + 3, blocks * 64), bool)
    of_length[lengths, np.arange(count)] = True
    sized = np.packbits(of_length, axis=1, bitorder="little").view(np.uint64)
    same = np.full((len(queries), blocks), np.uint64(0xFFFFFFFFFFFFFFFF))
    replaced, longer, shorter = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
    near = np.zeros_like(same)
    for i in range(int(query_lengths.max(initial=0)) + 1):
        ended = query_lengths == i
        if ended.any():
            n = query_lengths[ended]
            near[ended] = ((replaced[ended] & sized[n]) | ((longer[ended] | same[ended]) & sized[n + 1])
                           | (shorter[ended] & sized[np.maximum(n - 1, 0)]))
        if i == queries.shape[1]:
            break
        letter = queries[:, i]
        here = has[i, letter]
        shorter = (shorter & has[i - 1, letter] if i else shorter) | same
        longer = (longer | same) & has[i + 1, letter]
        replaced = (replaced & here) | (same & ~here)
        same = same & here
    return near


def _letter_numbers(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.array(words, dtype=np.str_)
    width = codes.dtype.itemsize // 4
    codes = codes.view(np.uint32).reshape(len(words), width)
    known, numbers = np.unique(codes, return_inverse=True)
    numbers = numbers.reshape(codes.shape) + (known[0] != 0)
    return numbers, np.array([len(w) for w in words])


def _compare(block: pa.Table) -> pa.RecordBatch:
    """For each word of the block with near ones in its group: how many, and the most frequent."""
    words = block.column("word").to_pylist()
    n, least, front, back = (block.column(c).to_numpy() for c in ("n", "least", "front", "back"))
    group = block.column("group").to_numpy()
    numbers, lengths = _letter_numbers(words)
    asks, meets = [], []
    for start in range(0, len(words), QUERIES):
        some = slice(start, start + QUERIES)
        near = near_sets(numbers, lengths, numbers[some], lengths[some])
        row, place = np.nonzero(near)
        held = np.unpackbits(near[row, place].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, bit = np.nonzero(held)
        asks.append(row[pair] + start)
        meets.append(place[pair] * 64 + bit)
    a, b = np.concatenate(asks), np.concatenate(meets)
    met = (group[a] == group[b]) & (np.minimum(lengths[a], lengths[b]) == least[a])
    a, b = a[met], b[met]
    # Near words may meet in several groups; the one whose open letters hold the first difference counts.
    agree = np.argmin(np.pad(numbers[a] == numbers[b], ((0, 0), (0, 1))), axis=1)
    agree = np.minimum(agree, least[a])
    counts = (agree >= front[a]) & ((back[a] == 0) | (agree < least[a] - back[a]))
    a, b = a[counts], b[counts]
    order = np.empty(len(words), np.int64)
    order[np.argsort(np.array(words, dtype=np.str_), kind="stable")] = np.arange(len(words))
    by = np.lexsort((order[b], -n[b], a))
    a, b = a[by], b[by]
    first = np.nonzero(np.append(True, a[1:] != a[:-1])[: len(a)])[0]
    return pa.record_batch(
        [pa.array([words[i] for i in a[first]], pa.string()), pa.array(np.diff(np.append(first, len(a))), pa.int64()),
         pa.array([words[i] for i in b[first]], pa.string()), pa.array(n[b[first]], pa.int64())],
        names=["word", "n_near", "best", "best_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)``: for words with near ones, how many and the most frequent with its count."""
    groups = meeting_groups(words.select("word", "n")).withColumn("group", F.xxhash64(*_GROUP))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks hold whole groups, so the last group of those read waits for the rest of its words.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_WORDS:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            group = rows.column("group").to_numpy()
            edges = np.append(0, np.nonzero(group[1:] != group[:-1])[0] + 1)
            start = 0
            for edge, following in zip(edges, edges[1:]):
                if following - start > BLOCK_WORDS and edge > start:
                    yield _compare(rows.slice(start, edge - start))
                    start = edge
            if edges[-1] - start >= BLOCK_WORDS:
                yield _compare(rows.slice(start, edges[-1] - start))
                start = edges[-1]
            held = rows.slice(start).to_batches()
        if held:
            yield _compare(pa.Table.from_batches(held).combine_chunks())

    found = groups.repartition("group").sortWithinPartitions("least", "group").select(
        "word", "n", "least", "front", "back", "group"
    ).mapInArrow(work, "word string, n_near bigint, best string, best_n bigint")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    ).select("word", "n_near", F.struct("best.word", (-F.col("best.less")).alias("n")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: ``forms`` (word, form) followed to the last; each round doubles the steps taken.

    Counts grow tenfold with every step, so there are few rounds.
    """
    reached = save(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = save(reached.join(onward, "root", "left").select("word", "root", "next"), "forms")
        if further.filter(F.col("next").isNotNull()).isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (word, n; each word once) with ``form``, ``root``, ``n_near`` and ``form_n``."""
    words = save(words.select("word", "n"), "vocabulary")
    common = F.col("best.n") >= ratio * F.col("n")
    found = save(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, F.col("best.n")).alias("form_n")), "variants")
    roots = last_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
