"""Repeated rows, null keys, null and very long texts in mixing, sharding, quality and language; texts are made up."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import language, mixing, quality, sharding

LONG = "good plain words here " * 20_000


@pytest.fixture(scope="module")
def odd(spark):
    some = [(i, f"word{i} " * (i % 9 + 1), f"s{i % 2}") for i in range(60)]
    data = some + some[:20] + [(None, "a b c", "s0"), (None, "a b c", "s0"), (None, None, None), (90, None, "s1"), (91, LONG, "s0"), (92, "", "s1")]
    return spark.createDataFrame(data, "doc_id bigint, text string, source string").cache()


def test_repeated_rows_are_mixed_one_by_one(odd):
    got = mixing.mix(odd, mixing.word_count(F.col("text"))).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in odd.collect())
    sources = defaultdict(list)
    for r in got:
        sources[r.source].append(r)
    for rows in sources.values():
        assert {r.source_size for r in rows} == {sum(r.size for r in rows)}
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= max(r.size for r in rows)


def test_rows_of_one_key_share_a_shard_and_have_slots_of_their_own(odd):
    placed = sharding.assign_shards(odd, [1.0] * 3).collect()
    assert len(placed) == odd.count()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in placed:
        shards[r.doc_id].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("weights", [[], [1, 0], [1, -1], [float("inf")], [float("nan")]])
def test_shards_need_positive_weights(weights):
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.lit(1), weights)


def test_quality_scores_every_row(odd):
    scores = lambda model: [(r[0], r[1], r[2]) for r in odd.select("doc_id", "text", quality.quality_score(F.col("text"), model)).collect()]
    labels = odd.select("doc_id", F.lit(1).alias("quality")).filter("doc_id < 30")
    assert {s for _, _, s in scores(quality.learn_from_labels(odd, labels.limit(0)))} == {0.5}
    assert {s for _, _, s in scores(quality.learn_from_labels(odd.limit(0), labels))} == {0.5}
    by_text = defaultdict(set)
    for _, text, score in scores(quality.learn_from_labels(odd, labels.unionByName(labels))):
        assert 0 <= score <= 1
        by_text[text or ""].add(score)
    assert all(len(s) == 1 for s in by_text.values())


def test_language_of_every_row(odd):
    prototypes = language.learn_prototypes(odd.withColumn("lang", F.when(F.col("doc_id") < 30, "en")))
    got = language.identify(odd, prototypes).collect()
    assert Counter(r.key for r in got) == Counter(r.doc_id for r in odd.collect())
    assert {r.key: r.lang_pred for r in got if r.key in (5, 90, 91, 92)} == {5: "en", 90: "und", 91: "en", 92: "und"}
    assert all(np.isfinite(r.score) and 0 <= r.score <= 1 for r in got)
