"""Preparation of a text corpus for training: from raw documents to token ids.

``run`` applies the stages in order.  Each reads what the stage before has written, so an
executor lost in a late stage repeats no earlier one.  All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, exact, mixing, quality, simhash
from tallyframe.llm.common import read, save


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.learn_from_labels(docs, read(spark, sf_dir, "labels"))
    good = quality.quality_score(F.col("text"), model) >= quality.THRESHOLD
    return docs.filter(good)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact.distinct_texts(docs)


def keep_first_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return simhash.first_of_groups(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.repeat_copies(mixing.mix(docs, mixing.word_count(F.col("text"))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return bpe.tokens_and_digests(docs, bpe.read_merges(spark, ranks))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_first_near),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids, and digests of them, of the documents in ``sf_dir`` that all stages keep."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
