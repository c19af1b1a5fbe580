"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three neighbouring letters are bound into
one vector: the product of the first letter's vector permuted twice, the second's permuted
once and the third's.  A text's profile is the sum over all its letter triples, words being
framed by blanks; a language's prototype is the sum of its documents' profiles at length 1.
A text has the language whose prototype is nearest by cosine.

Defined cases: a null text or one without a letter is ``und`` with score 0; without any
labelled document every text is; ties go to the first language by name; repeated rows get
equal results; an empty table gives an empty result; other columns of the input play no part.
Texts are read whole; a very long one takes about 100 bytes of memory for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import binary, byte_view, chunks, in_fold, read, share_below

UNKNOWN = "und"
WIDTH = 512
#: Counts of letter triples, and vectors bound for triples, that are held at a time.
COUNTED, BOUND = 1 << 23, 4_096
#: Most labelled documents for each language from which prototypes are learned.
DOCS_PER_LANGUAGE = 2_000


@cache
def _letters() -> np.ndarray:
    """Code point -> itself for letters, 0 for all else."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[not chr(p).isalpha() for p in range(0x110000)]] = 0
    return points


def letter_vectors(points: np.ndarray, width: int) -> np.ndarray:
    """A random row of +1 and -1 for each code point, the same in every process."""
    seeds = points.astype(np.uint64)[:, None] * np.uint64(width) + np.arange(width, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        seeds = (seeds + np.uint64(0x9E3779B97F4A7C15)) if shift == 30 else seeds
        seeds = (seeds ^ (seeds >> np.uint64(shift))) * np.uint64(factor)
    return np.where(seeds >> np.uint64(63), 1, -1).astype(np.float32)


def profiles(texts: pa.Array, width: int = WIDTH) -> np.ndarray:
    """One profile vector per text; all zero where there is no letter."""
    # Texts times letters bound the table of counts, so a part of many short texts is small too.
    half = len(texts) // 2
    if half and len(texts) * byte_view(binary(texts))[1][-1] > COUNTED:
        return np.concatenate([profiles(texts[:half], width), profiles(texts[half:], width)])
    data, ends = byte_view(binary(texts))
    texts = [data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(ends, ends[1:])]
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[np.minimum(points, 0x10FFFF)]
    # A text's letters and the blank behind it.
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    known, ids = np.unique(letters, return_inverse=True)
    # A triple belongs to the text of its middle letter.
    middle = np.nonzero(letters[1:-1])[0]
    n = len(known)
    triple = (ids[middle] * n + ids[middle + 1]) * n + ids[middle + 2]
    kinds, triple = np.unique(triple, return_inverse=True)
    counts = np.bincount(owner[middle] * len(kinds) + triple, minlength=len(texts) * len(kinds)).reshape(len(texts), len(kinds))
    vectors, total = letter_vectors(known, width), np.zeros((len(texts), width), np.float32)
    turned, twice = np.roll(vectors, 1, axis=1), np.roll(vectors, 2, axis=1)
    for start in range(0, len(kinds), BOUND):
        some = kinds[start : start + BOUND]
        bound = twice[some // (n * n)] * turned[some // n % n] * vectors[some % n]
        total += counts[:, start : start + BOUND].astype(np.float32) @ bound
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.sqrt((rows.astype(np.float64) ** 2).sum(1, keepdims=True))
    return np.divide(rows, size, out=np.zeros(rows.shape), where=size > 0)


def learn_prototypes(docs: DataFrame, text: str = "text", label: str = "lang",
                     per_language: int = DOCS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Prototype of every language in ``docs``, from about ``per_language`` documents of each at most."""
    rows = docs.filter(F.col(label).isNotNull()).select(F.col(label).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in chunks(batches, "text", 1 << 20):
            units = _unit(profiles(batch.column("text")))
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + units[langs == lang].sum(0)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                              names=["lang", "sum"])

    total: dict[str, np.ndarray] = {}
    for row in rows.filter(chosen).mapInArrow(work, "lang string, sum binary").toLocalIterator():
        total[row["lang"]] = total.get(row["lang"], 0) + np.frombuffer(row["sum"])
    return {lang: total[lang] for lang in sorted(total) if total[lang].any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, lang_pred, score)`` for every row; the score is the cosine, 0 at least."""
    langs = np.array([*prototypes, UNKNOWN], object)
    matrix = _unit(np.array([*prototypes.values()]).reshape(len(prototypes), WIDTH))
    model = docs.sparkSession.sparkContext.broadcast((langs, matrix))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix = model.value
        for batch in chunks(batches, "text", 1 << 20):
            units = _unit(profiles(batch.column("text")))
            near = np.hstack([units @ matrix.T, np.full((len(units), 1), -2.0)])
            best = np.where(units.any(1), near.argmax(1), len(langs) - 1)
            score = np.clip(near[np.arange(len(near)), best], 0, 1)
            yield pa.record_batch([batch.column("key"), pa.array(langs[best], pa.string()), pa.array(score)],
                                  names=["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    return in_fold(key, 4, 2)


def identify_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    found = identify(docs, learn_prototypes(docs.filter(~held_out(F.col("doc_id")))))
    return found.select(F.col("key").alias("doc_id"), held_out(F.col("key")).alias("held_out"), "lang_pred", "score")
