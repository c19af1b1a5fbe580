"""Scoring texts with a causal self-attention language model over subword ids.

Texts are read as words, letters A-Z in lower case, and an end.  The attention model gives
each subword its probability after all that stands before it in its window, mixed with its share
of the training corpus; the probabilities of all subwords sum to 1 at every place.  The result
can be held against a plain count model of whole words, which is returned beside it.

The model and the word counts cover all training documents.  Tasks fit the model's weights to
their own documents, and the weights are averaged between rounds.
Words are looked up by 64-bit hashes in buckets (see ``chunked``), so a vocabulary that
grows with the corpus is never sent to every task.

Defined cases: a null text counts as empty and has only its end; without training documents
every count is 0; a row with a null key is never held out; repeated rows are counted and
scored one by one; an empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import attention
from tallyframe.llm.bpe import RANK_FILE, Merges, WordIds, encode_texts, read_merges
from tallyframe.llm.chunked import bucket_count, bucket_cuts, from_planes, pack, to_planes, unpack
from tallyframe.llm.common import DistinctWords, binary, byte_view, chunks, in_fold, ranges, read, save

#: Times that the weights of all tasks are averaged.  Each round reads its part of the training documents.
ROUNDS = 4
#: Tokens, about, that a task reads in a round.
TASK_TOKENS = 2_000_000
#: Adam's step size at first; it falls from round to round.
RATE = 1e-2
CHUNK_BYTES = 512 << 10
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The distinct words of texts laid end to end, and which of them each text has in turn."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        data = _LOWER[data]
        letter = np.concatenate([[False], ~_BLANK[data], [False]])
        # A word ends with its text, even if the next one starts with a letter.
        starts = letter[1:-1] & ~letter[:-2]
        heads = ends[:-1][np.diff(ends) > 0]
        starts[heads] = letter[1:-1][heads]
        stops = letter[1:-1] & ~letter[2:]
        stops[heads[1:] - 1] = letter[1:-1][heads[1:] - 1]
        starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        self._distinct = DistinctWords(data[letter[1:-1]], np.concatenate([[0], np.cumsum(stops - starts)]))
        self.names, self.kind = self._distinct.names, self._distinct.kind
        #: Position in ``kind`` of each text's first word, and the end of the last one's.
        self.bounds = np.searchsorted(starts, ends)

    def spelled(self, some: np.ndarray) -> pa.Array:
        """Some of the distinct words, each with a blank before it."""
        letters, sizes = self._distinct.bytes_of(some)
        ends = np.concatenate([[0], np.cumsum(sizes + 1)])
        text = np.full(ends[-1], 32, np.uint8)
        text[ranges(ends[:-1] + 1, sizes)] = letters
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])


class Speller:
    """Subword ids of texts; words met before are looked up."""

    def __init__(self, merges: Merges):
        self._merges, self._met = merges, WordIds()

    def sequences(self, words: Words):
        """Ids of all texts, each framed by end tokens: (ids, first id of each word, its kind, first words, first ids)."""

        def encode(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lists = encode_texts(self._merges, words.spelled(some))
            return lists.values.to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64)

        starts, sizes = self._met.find(words.names, encode)
        texts, end = len(words.bounds) - 1, len(words.names)
        starts, sizes = np.append(starts, len(self._met.ids)), np.append(sizes, 1)
        frames = np.stack([words.bounds[:-1], words.bounds[1:]], 1).reshape(-1)
        kinds = np.insert(words.kind, frames, end)
        bounds = words.bounds + 2 * np.arange(texts + 1)
        tokens = np.append(self._met.ids, len(self._merges.tokens))[ranges(starts[kinds], sizes[kinds])]
        upto = np.concatenate([[0], np.cumsum(sizes[kinds])])
        return tokens, upto[:-1], kinds, bounds, upto[bounds]


def fit_model(texts: DataFrame, merges: Merges) -> attention.Model:
    """An attention model of all texts in the only column of ``texts``."""
    spark, size = texts.sparkSession, len(merges.tokens) + 1
    shared, kind = spark.sparkContext.broadcast(merges), np.min_scalar_type(size)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(shared.value)
        # Partitions begin with different rounds, so that short ones fill them all.
        for turn, batch in enumerate(chunks(batches, "text", CHUNK_BYTES), TaskContext.get().partitionId()):
            tokens, _, _, _, edges = speller.sequences(Words(*byte_view(binary(batch.column("text")))))
            yield pa.record_batch(
                [pa.array([turn % ROUNDS]), pa.array([tokens.astype(kind).tobytes()]), pa.array([edges.astype(np.int64).tobytes()])],
                names=["turn", "tokens", "edges"])

    spelled = save(texts.toDF("text").mapInArrow(spell, "turn bigint, tokens binary, edges binary"), "training-tokens")

    def summed(count) -> DataFrame:
        def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                for tokens in f["tokens"]:
                    cells, n = count(np.frombuffer(tokens, kind).astype(np.int64))
                    yield pd.DataFrame({"cell": cells, "n": n})

        return spelled.select("tokens").mapInPandas(work, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))

    counts = np.zeros(size, np.int64)
    for token, n in summed(lambda tokens: np.unique(tokens, return_counts=True)).collect():
        counts[token] = n
    seen = attention.by_frequency(counts)
    cells = save(summed(lambda tokens: attention.neighbours(tokens, seen, size)), "token-neighbours")
    columns = np.zeros(attention.BESIDE)
    for column, n in cells.groupBy(F.col("cell") % attention.BESIDE).agg(F.sum("n")).collect():
        columns[column] = n

    def place(f: pd.DataFrame) -> pd.DataFrame:
        token, column = np.divmod(f["cell"].to_numpy(), attention.BESIDE)
        tokens, row = np.unique(token, return_inverse=True)
        beside = np.zeros((len(tokens), attention.BESIDE), np.float32)
        beside[row, column] = f["n"]
        return pd.DataFrame({"token": tokens, "point": [p.tobytes() for p in attention.likeness(beside, columns)]})

    # The vocabulary bounds a group: a 64th part of the tokens, each with its columns.
    parts = cells.groupBy((F.floor(F.col("cell") / attention.BESIDE) % 64).alias("part"))
    points = np.zeros((size, attention.POINT), np.float32)
    for token, point in parts.applyInPandas(place, "token bigint, point binary").collect():
        points[token] = np.frombuffer(point, np.float32)
    model = attention.Model.new(counts, points)
    total = int(counts.sum())
    if not total:
        return attention.finished(model)

    def learn(trainer: attention.Trainer, row: Row) -> None:
        edges = np.frombuffer(row.edges, np.int64)
        trainer.read(np.frombuffer(row.tokens, kind).astype(np.int64), edges[:-1], np.diff(edges))

    # Weights that start alike and have learned a little stay close enough to be averaged.
    trainer = attention.Trainer(model, RATE)
    learn(trainer, spelled.first())
    model = trainer.model
    tasks = 1 + total // (ROUNDS * TASK_TOKENS)
    for done in range(ROUNDS):
        now = spark.sparkContext.broadcast(model)
        rate = RATE * (1 - 0.95 * (done + 1) / ROUNDS)

        def fit(rows: Iterator[Row]) -> Iterator[dict]:
            trainer = attention.Trainer(now.value, rate)
            for row in rows:
                learn(trainer, row)
            yield trainer.changes()

        turn = spelled.filter(F.col("turn") == done).coalesce(tasks)
        if turn.rdd.getNumPartitions():
            model = attention.averaged(model, turn.rdd.mapPartitions(fit).treeReduce(attention.add_changes))
    return attention.finished(model)


def token_scores(model: attention.Model, tokens: np.ndarray, edges: np.ndarray, rows: int = 128) -> np.ndarray:
    """Natural log of each token's probability; 0 for the first of each sequence, which is given."""
    place, first = attention.blocks(tokens, edges[:-1], np.diff(edges) - 1)
    found = np.zeros(len(tokens))
    for start in range(0, len(place), rows):
        # The row before comes along for its keys and is not scored again.
        skip = min(start, 1)
        part = place[start - skip : start + rows]
        at = np.maximum(part, 0)
        score = model.log_probability(tokens[at], tokens[at + 1], first[start - skip : start + rows])
        real = part[skip:] >= 0
        found[part[skip:][real] + 1] = score[skip:][real]
    return found


def _count(f: pd.DataFrame) -> pd.DataFrame:
    """The counts over all chunks of each name in a bucket."""
    each = [from_planes(p) for p in f["names"]]
    names, kind = np.unique(np.concatenate(each), return_inverse=True)
    counts = np.bincount(kind, np.concatenate([np.frombuffer(c, np.int64) for c in f["counts"]]), len(names)).astype(np.int64)
    parts = np.split(counts[kind], np.cumsum([len(x) for x in each])[:-1])
    return pd.DataFrame({"chunk": f["chunk"], "bucket": f["bucket"], "counts": [p.tobytes() for p in parts],
                         "distinct": int((counts > 0).sum()), "total": int(counts.sum())})


def score_texts(docs: DataFrame, merges: Merges, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, held_out, n_tokens, n_known, train_tokens, base_score, score)``; scores are log10 probabilities.

    What ``held_out`` holds for is scored but not learned from.  ``docs`` is read more than
    once and must give the same rows in the same order each time, as files do.
    """
    spark = docs.sparkSession
    buckets = bucket_count(docs, text)
    packed = pack(docs, text, [F.col(key), held_out], CHUNK_BYTES)
    training = docs.filter(~held_out)
    train_docs = training.count()
    model = fit_model(training.select(text), merges)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for chunk, payload in zip(f["chunk"], f["payload"]):
                (_, held), data, ends = unpack(payload)
                words = Words(data, ends)
                learned = np.repeat(~np.array(held, bool), np.diff(words.bounds))
                counts = np.bincount(words.kind, learned, len(words.names)).astype(np.int64)
                cuts = bucket_cuts(words.names, buckets)
                yield pd.DataFrame(
                    [(chunk, b, to_planes(n), c.tobytes())
                     for b, (n, c) in enumerate(zip(np.split(words.names, cuts), np.split(counts, cuts))) if len(n)],
                    columns=["chunk", "bucket", "names", "counts"])

    asked = packed.mapInPandas(ask, "chunk bigint, bucket int, names binary, counts binary")
    counted = save(asked.groupBy("bucket").applyInPandas(
        _count, "chunk bigint, bucket int, counts binary, distinct bigint, total bigint"), "word-counts")
    sums = counted.groupBy("bucket").agg(F.max("distinct").alias("v"), F.max("total").alias("n")).agg(F.sum("v"), F.sum("n")).first()
    total, distinct = (sums[1] or 0) + train_docs, (sums[0] or 0) + (train_docs > 0)
    shared = spark.sparkContext.broadcast((model, merges))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, merges = shared.value
        speller = Speller(merges)
        for f in frames:
            for payload, found in zip(f["payload"], f["found"]):
                (keys, held), data, ends = unpack(payload)
                words = Words(data, ends)
                found = sorted(found if found is not None else (), key=lambda x: x["bucket"])
                count = np.concatenate([*(np.frombuffer(x["counts"], np.int64) for x in found), [train_docs]])
                if len(count) != len(words.names) + 1:
                    raise RuntimeError("the documents changed between two readings")
                tokens, at, kinds, bounds, edges = speller.sequences(words)
                spelled, counts = np.add.reduceat(token_scores(model, tokens, edges), at), count[kinds]
                # The frame before a text is given, not scored.
                scored = np.ones(len(kinds), bool)
                scored[bounds[:-1]] = False
                per_text = lambda x: np.add.reduceat(np.where(scored, x, 0), bounds[:-1])
                n = np.diff(bounds) - 1
                yield pd.DataFrame({
                    "key": pd.Series(keys, dtype=object), "held_out": held, "n_tokens": n, "n_known": per_text(counts > 0),
                    "train_tokens": total, "base_score": per_text(np.log10(counts + 1.0)) - n * np.log10(total + distinct + 1.0),
                    "score": per_text(spelled) / np.log(10)})

    answers = counted.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "counts")).alias("found"))
    kind = docs.select(key).schema[0].dataType.simpleString()
    return packed.join(answers, "chunk", "left").mapInPandas(
        score, f"key {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ).withColumnRenamed("key", key)


def score_text_query(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return score_texts(read(spark, folder, "documents"), read_merges(spark, ranks), in_fold(F.col("doc_id"), 7, 2))
