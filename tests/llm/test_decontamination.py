"""Finding benchmark items in documents, against a plain search, on small texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from tallyframe.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def text(rng, n, kinds="aábcAB"):
    return "".join(rng.choice(kinds) + rng.choice([" ", ", ", "\n", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    items = [(i, text(rng, 4 + 3 * i)) for i in range(9)]
    long = items[7][1]
    items += [(20, long), (21, None), (22, "..."), (23, "Zebra"), (None, "no id here"), (24, long), (24, "second text")]
    docs = [(i, text(rng, 40 * i), "mine") for i in range(12)]
    docs += [(30, f"{text(rng, 50)} {long.upper()} tail", "x"), (31, f"start. {long} {long}", None), (32, long[:-9], "x"), (33, None, "x")]
    docs += [(34, "", "x"), (35, "one ZEBRA, zebras zebra", "x"), (36, "No  ID\there", "x"), (37, "no id", "x"), (38, " ... ", "x")]
    docs += [(39, "second text second", "x"), (30, "repeated row id", "x")]
    return docs, items, spark.createDataFrame(docs, "doc_id bigint, text string, items string"), spark.createDataFrame(items, "item_id int, text string")


def plain(docs, items):
    found = []
    phrases = [(words[i : i + 10], item) for item, t in items if (words := words_of(t)) for i in range(max(1, len(words) - 9))]
    for doc, t, _ in docs:
        words, hit, have = words_of(t), set(), set()
        for phrase, item in phrases:
            for i in range(len(words) - len(phrase) + 1):
                if words[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    have.add(item)
        found.append((doc, len(words), len(hit), sorted(str(i) for i in have if i is not None)))
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_finds_what_a_plain_search_finds(tables, block_bytes):
    docs, items, frame, wanted = tables
    got = decontamination.find_items(frame, wanted, block_bytes=block_bytes)
    assert got.columns == ["doc_id", "text", "n_words", "spans", "items"]
    assert sorted((r.doc_id, r.n_words, sum(s.last - s.first for s in r.spans), r["items"]) for r in got.collect()) == plain(docs, items)


def test_removes_whole_passages(tables):
    docs, items, frame, wanted = tables
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(frame, wanted).collect() if r.doc_id != 30}
    assert (kept[33], kept[34], kept[35], kept[36], kept[38]) == (None, "", "one , zebras ", "", " ... ")
    assert kept[31].startswith("start. ") and not words_of(kept[31])[1:]


def test_empty_tables(tables):
    _, _, frame, wanted = tables
    assert decontamination.find_items(frame.limit(0), wanted).count() == 0
    assert decontamination.find_items(frame, wanted.limit(0)).filter("size(spans) > 0 or size(items) > 0").count() == 0


def test_long_stretches_are_cut_with_an_overlap(monkeypatch, tables):
    docs, items, _, _ = tables
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 16)
    import pyarrow as pa

    phrases = decontamination.Phrases.of(
        (" ".join(words[i : i + 10]).encode(), str(item)) for item, t in items if (words := words_of(t)) for i in range(max(1, len(words) - 9)))
    words = decontamination.Words.of(pa.array([t for _, t, _ in docs], pa.string()))
    hit = np.zeros(len(words.starts), bool)
    for first, _, length in decontamination.occurrences(words, phrases):
        for i in range(length):
            hit[first + i] = True
    found = [int(hit[a:b].sum()) for a, b in zip(words.texts, words.texts[1:])]
    assert sorted(zip((d[0] for d in docs), found)) == [(d, n) for d, _, n, _ in sorted(plain(docs, items), key=lambda r: (r[0], r[2]))]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    symbols = np.append(rng.integers(0, 3, 400), 0)
    symbols[50:150] = symbols[200:300] = 2
    order = decontamination.sorted_suffixes(symbols)
    ends = np.cumsum(symbols == 0)
    plain = [(s if s else ends[i] - 1000) for i, s in enumerate(symbols)]
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: plain[i:])
