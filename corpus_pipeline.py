"""Prepares a document table for language-model training.

The stages keep documents in a known language, of good quality, one of each
group of near duplicates, sampled to a balanced mix, and tokenize them. Each
stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from openroles.llm import bpe, langid, mixing, quality, simhash
from openroles.llm.queries import table, tokenizer_json
from openroles.session import materialize

#: Words that a tokenizing worker remembers; few, since its executor still holds memory of earlier stages.
WORKER_WORDS = 300_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is recognised; the ``lang`` column is left as it is."""
    return langid.keep_identified(docs, langid.train_languages(docs))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the classifier, trained on the labelled ones, finds good."""
    return quality.keep_good(docs, quality.train_quality(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that small sources, languages and text forms weigh more."""
    return mixing.sample_mix(docs).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_json(), remembered=WORKER_WORDS)


STAGES = [
    ("identify_language", identify_language),
    ("classify_quality", classify_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name)
    return docs
