"""Spelling variants against comparisons of all words, on words made up for the tests."""

import random

import numpy as np
import pytest

from tallyframe.llm import variants


def one_error(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def plain(words):
    near = {w: [v for v in words if one_error(w, v)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= 10 * words[w] else None
    result = []
    for w in words:
        root = w
        while forms[root] is not None:
            root = forms[root]
        result.append((w, forms[w], root, words[w], len(near[w]), words.get(forms[w])))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(2)
    words = {"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaaaa": 5000, "ßéaaaaaa": 2, "éaaaaaa": 20, "x" * 3000: 2, "x" * 2999: 90, "solitary": 9}
    for _ in range(900):
        words["".join(rng.choice("abé") for _ in range(rng.randint(7, 10)))] = 10 ** rng.randint(0, 5) + 1
    return words


@pytest.mark.parametrize("group_words", [variants.GROUP_WORDS, 70])
def test_variants_equal_a_comparison_of_all_words(spark, vocabulary, monkeypatch, group_words):
    monkeypatch.setattr(variants, "GROUP_WORDS", group_words)
    frame = spark.createDataFrame(list(vocabulary.items()), "word string, n bigint")
    got = variants.group_variants(frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(vocabulary)


def test_near_sets_of_short_words():
    words = ["", "a", "b", "ab", "ba", "aba", "abab", "bb"] * 9
    numbers, lengths = variants._letter_numbers(words)
    near = variants.near_sets(numbers, lengths, numbers, lengths)
    held = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(words)]
    assert held.tolist() == [[int(one_error(a, b)) for b in words] for a in words]


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen straßen, STRAßEN Élégance élégance", "too-short abcdefg1abcdefg", None, "", "ĀĀĀĀĀĀĀĀ"]
    got = variants.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), least_count=1)
    assert {r.word: r.n for r in got.collect()} == {"straßen": 3, "Élégance": 1, "élégance": 1, "abcdefg": 2}


def test_empty_table(spark):
    assert variants.group_variants(variants.count_words(spark.createDataFrame([], "text string"))).count() == 0
