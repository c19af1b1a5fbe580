"""Corpus operators on small tables made up for the tests, against brute force, round trips and held-out rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import bpe, exact, language, mixing, neighbours, quality, repeats, scoring, sharding, simhash
from tests.conftest import rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, row string"


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, a very long one, empty and null ones."""
    shared = words("shared", 60)
    near = words("near", 400)
    found = {i: words(i, 5 + i * 3) for i in range(40)}
    found |= {50: near, 51: near + " tail", 52: near, 60: words(60, 30) + " " + shared, 61: shared + " " + words(61, 9)}
    found |= {70: "", 71: None, 72: " \t\n", 73: words("long", 20_000), 74: "Don't ''s é ١² 中文  x \n", 75: "ab" * 300}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    data = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, None, "mine", "r") for i, t in texts.items()]
    spark.createDataFrame(data, SCHEMA).coalesce(2).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def merges():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)) as lines:
        return bpe.Merges.from_lines(lines.readlines())


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text).cast("string")])
def test_exact_groups_compare_whole_texts(docs, texts, digest):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.text_groups(docs, digest=digest).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = exact.distinct_texts(docs, digest=digest)
    assert kept.columns == docs.columns
    assert rows(kept) == rows(docs.filter(F.col("doc_id").isin([max(g) for g in groups.values()])))


def test_repeated_rows_leave_one(docs):
    twice = docs.unionByName(docs)
    assert twice.count() == 2 * docs.count()
    assert exact.distinct_texts(twice).count() == exact.distinct_texts(docs).count()
    assert exact.text_groups(twice).filter("kept").count() == exact.distinct_texts(docs).count()


def test_a_fingerprint_has_the_bits_of_most_shingles():
    for text in ("one TWO  three\tfour five two three four", "a b", "É x y z É x y", ""):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        bits = [2 * sum(h >> i & 1 for h in hashes) > len(hashes) for i in range(64)]
        assert simhash.fingerprint(text.encode(), 3) == sum(b << i for i, b in enumerate(bits))


def test_near_duplicates_of_repeated_rows_and_clashing_columns(docs):
    twice = docs.unionByName(docs).withColumn("print", F.lit(1)).withColumn("component_id", F.lit("x"))
    once = {r.key: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    again = simhash.near_duplicate_groups(twice).collect()
    assert len(again) == 2 * docs.count() and {r.key: r.component_id for r in again} == once
    assert simhash.first_of_groups(twice).columns == twice.columns


def test_simhash_groups_equal_brute_force(docs, texts):
    prints = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in texts.items()}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.key: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == label
    first = simhash.first_of_groups(docs)
    assert first.columns == docs.columns
    assert sorted(r.doc_id for r in first.collect()) == sorted(set(label.values()))


def test_vantage_point_shards_lose_no_pair():
    rng = np.random.default_rng(0)
    prints = np.unique(np.concatenate([
        rng.integers(0, 1 << 63, 1500, np.uint64),
        np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)),
        # Many that share their lower half, and so can't be split by it.
        (rng.integers(0, 1 << 12, 600, np.uint64) << np.uint64(32)) + np.uint64(99),
    ]))
    keys, links = np.arange(len(prints)), []
    for half in simhash.HALVES:
        tree = simhash.ShardTree(prints[::3] & half, 3, 1)
        at, shard, home = tree.deal(prints & half)
        assert sorted(at[home]) == list(keys)
        for s in range(tree.shards):
            links += simhash.near_links(keys[at[shard == s]], prints[at[shard == s]], home[shard == s], 3, half)
    near = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))

    def grouped(pairs):
        label = keys.copy()
        while True:
            old = label.copy()
            for u, v in pairs:
                low = np.minimum(label[u], label[v])
                np.minimum.at(label, u, low)
                np.minimum.at(label, v, low)
            if (old == label).all():
                return label.tolist()

    assert grouped(links) == grouped([near])


def test_bpe_equals_tiktoken_and_decodes(docs, texts, merges):
    ranks = {t: i for i, t in enumerate(merges.tokens) if t}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, merges), merges).collect()}
    for i, t in texts.items():
        assert got[i].ids == own.encode_ordinary(t or ""), i
        assert bytes(got[i].decoded) == (t or "").encode()


def test_pipeline_ends_in_token_ids(spark, docs, merges):
    got = corpus_pipeline.tokenize(spark, docs, "")
    assert rows(got.select("doc_id", "ids")) == rows(bpe.encode(docs, merges).select("doc_id", "ids"))
    assert got.filter(F.size("ids") != F.col("n_tokens")).count() == 0


def test_repeats_equal_brute_force(docs, texts):
    seen = Counter()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for b in raw.values():
        seen.update(b[i : i + 200] for i in range(len(b) - 199))
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if seen[b[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g), i
        assert sum(s.stop - s.start for s in got[i].spans) == sum(gone)


def test_passages_of_a_file_read_twice_go_everywhere(spark):
    passage = words("passage", 60)[:250]
    frame = lambda i, text: spark.createDataFrame([(i, text)], "doc_id bigint, text string")
    file = frame(1, f"{words('before', 100)} {passage} {words('behind', 100)}")
    got = repeats.without_repeats(file.unionByName(file).unionByName(frame(2, f"START {passage} END")))
    assert rows(got.select("doc_id", "kept")) == [(1, b""), (1, b""), (2, b"STARTEND")]


def test_difference_cover_reaches_every_remainder():
    assert {(a - b) % repeats.MODULUS for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.MODULUS))


def test_mix_meets_targets(docs, texts):
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")))
    got = mixed.collect()
    sizes = {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in got if r.text != texts[74]} == {i: n for i, n in sizes.items() if i != 74}
    by = defaultdict(list)
    for r in got:
        assert 0 <= r.copies <= 2
        by[r.source].append(r)
    assert sum(g[0].target for g in by.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    for g in by.values():
        assert abs(sum(r.copies * r.size for r in g) - g[0].target) <= max(r.size for r in g)
    assert mixing.repeat_copies(mixed).count() == sum(r.copies for r in got)


def test_shards_grow_in_place_and_number_rows(docs):
    placed = sharding.assign_shards(docs, [1, 1, 2.5])
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = docs.select(sharding.rendezvous_shard(F.col("doc_id"), [1] * 4).alias("a"),
                        sharding.rendezvous_shard(F.col("doc_id"), [1] * 5).alias("b")).filter("a <> b")
    assert {r.b for r in moved.collect()} <= {4}


def test_language_and_quality_on_held_out_rows(spark):
    data = []
    for i in range(300):
        lang, letters = (("one", "abcdefg"), ("two", "efghijk"))[i % 2]
        good = i % 5 != 0
        text = words(i, 40, letters)
        data.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split()), lang, int(good)))
    table = spark.createDataFrame(data, "doc_id bigint, text string, lang string, quality int").cache()
    odd = spark.createDataFrame([(900, None), (901, "123 !")], "doc_id bigint, text string")
    found = language.identify(table.select("doc_id", "text").unionByName(odd), language.learn_prototypes(table.filter("doc_id < 200")))
    got = {r.key: r.lang_pred for r in found.collect()}
    assert got[900] == got[901] == "und"
    assert np.mean([got[i] == lang for i, _, lang, _ in data if i >= 200]) > 0.95
    model = quality.learn_from_labels(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scores = {r[0]: r[1] for r in table.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    held = [(scores[i] >= quality.THRESHOLD, bool(q)) for i, _, _, q in data if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([a == b for a, b in held]) > 0.9


def test_nearest_neighbours_find_most_true_ones(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(1500, 8)).astype(np.float32)
    data[100:400] = data[100]  # one vector held by many rows
    table = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8), (5150, [1.0])]
    frame = spark.createDataFrame(table, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 1500, 50))
    assert got[100] == [101, 102, 103, 104, 105]
    unit = data.astype(float) / np.sqrt((data.astype(float) ** 2).sum(1, keepdims=True))
    hits = [len(set(np.argsort(-(unit @ unit[q]) + 9 * (np.arange(1500) == q), kind="stable")[:5]) & set(got[q]))
            for q in got if not 100 <= q < 400]
    assert np.mean(hits) / 5 >= 0.9


def test_scores_count_words_and_read_windows_alike(docs, texts, merges):
    held = F.col("doc_id") % 4 == 0
    got = {r.doc_id: r for r in scoring.score_texts(docs, merges, held).collect()}
    counts = Counter()
    for i, t in texts.items():
        if i % 4:
            counts.update([*(t or "").encode().lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, t in texts.items():
        tokens = [*(t or "").encode().lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert got[50].score == pytest.approx(got[52].score, rel=1e-5)  # equal texts, other neighbours


def test_a_table_read_twice_is_counted_twice(docs, merges):
    held = F.col("doc_id") % 4 == 0
    once = {r.doc_id: r for r in scoring.score_texts(docs, merges, held).collect()}
    twice = scoring.score_texts(docs.unionByName(docs), merges, held).collect()
    assert sorted(r.doc_id for r in twice) == sorted([*once, *once])
    for r in twice:
        assert (r.n_tokens, r.n_known) == (once[r.doc_id].n_tokens, once[r.doc_id].n_known)
        assert r.train_tokens == 2 * once[r.doc_id].train_tokens


def test_model_knows_the_tokens_of_all_documents(spark, merges):
    """A rare word of one document among many gets more than the chance of an unseen one."""
    rare = ["zebra", "piano", "engine", "castle", "violin", "orange", "doctor", "winter"]
    data = [(i, f"we saw the {rare[i // 1000]}" if i % 1000 == 7 else f"we saw the {words(i % 50, 2)}") for i in range(8000)]
    model = scoring.fit_model(spark.createDataFrame(data, "doc_id bigint, text string").select("text"), merges)
    ids = [merges.tokens.index(b" " + w.encode()) for w in rare]
    unseen = merges.tokens.index(b" mountain")
    assert all(model.classes[i] != model.classes[unseen] for i in ids)


def test_empty_tables_give_empty_results(docs, merges):
    none = docs.limit(0)
    for result in (exact.text_groups(none), exact.distinct_texts(none), simhash.near_duplicate_groups(none),
                   sharding.assign_shards(none, [1, 1]), bpe.encode(none, merges), repeats.without_repeats(none),
                   mixing.mix(none, mixing.word_count(F.col("text"))), language.identify(none, {}),
                   scoring.score_texts(none, merges, F.lit(False))):
        assert result.count() == 0
