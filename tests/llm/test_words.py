"""Words that only differ far from each other's ends, and texts with many different letters; all made up."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tallyframe.llm import bpe, language, scoring
from tests.llm.test_operators import merges


def thue_morse(a, b, n=1024):
    return "".join(b if i.bit_count() % 2 else a for i in range(n))


def test_words_with_equal_sums_are_told_apart(spark, merges):
    pair = [thue_morse("a", "b"), thue_morse("b", "a"), thue_morse("a", "b", 4096), thue_morse("b", "a", 4096)]
    docs = spark.createDataFrame(list(enumerate([" ".join(pair), pair[1], pair[0], "", None])), "doc_id bigint, text string")
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(bpe.encode(docs, merges), merges).collect()}
    assert decoded == {0: " ".join(pair), 1: pair[1], 2: pair[0], 3: "", 4: ""}
    data = np.frombuffer(" ".join(pair + pair[:1]).encode(), np.uint8)
    words = scoring.Words(data, np.array([0, len(data)]))
    assert len(words.names) == 4 and np.bincount(words.kind).tolist().count(2) == 1


def test_profiles_of_texts_with_many_letters_stay_small():
    rng = np.random.default_rng(1)
    texts = pa.array(["".join(map(chr, rng.integers(0x4E00, 0x9F00, 33))) for _ in range(4000)])
    few = language.profiles(texts[:3])
    tracemalloc.start()
    found = language.profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found[:3], few) and peak < 200 << 20


def test_profiles_equal_a_plain_sum():
    texts = ["ab a", "", "Éa1b", "aaaa"]
    vectors = {c: language.letter_vectors(np.array([ord(c) if c != " " else 0]), 64)[0] for c in " abé"}
    expected = []
    for text in texts:
        framed = [c if c.isalpha() else " " for c in f" {text.lower()} "]
        triples = [x for x in zip(framed, framed[1:], framed[2:]) if x[1] != " "]
        expected.append(sum((np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c] for a, b, c in triples), np.zeros(64)))
    assert np.array_equal(language.profiles(pa.array(texts), 64), expected)
