"""The corpus operators applied to a folder of stored tables.

Every function takes a Spark session and the folder that holds
``documents``, ``labels``, ``pages`` and ``embeddings``, and returns one row
per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openroles.llm import archives, bpe, langid, licences, mixing, phrases, quality, rules, simhash, site_text, suffix_tree, vectors
from openroles.llm.batches import held_out
from openroles.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, out = table(spark, root, "documents"), held_out("doc_id", 3, 1)
    trees = quality.train_quality(docs, table(spark, root, "labels").filter(~out))
    scored = quality.score_quality(docs, trees)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of documents it is linked with."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those whose language is known."""
    docs, out = table(spark, root, "documents"), held_out("doc_id", 3, 1)
    found = langid.identify_languages(docs, langid.train_languages(docs.filter(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def mixed_sample(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn so that small sources, languages and text forms weigh more than they do in the corpus."""
    drawn = mixing.sample_mix(table(spark, root, "documents"))
    return drawn.select("doc.doc_id", "doc.source", "doc.lang", "topic", "probability")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return site_text.extract_main_text(table(spark, root, "pages"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    return suffix_tree.score_corpus(table(spark, root, "documents"), held_out("doc_id", 10, 0))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and licence texts in every document."""
    return licences.licence_digest(licences.scan_licences(table(spark, root, "documents")))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return vectors.near_vectors(table(spark, root, "embeddings"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.token_digests(table(spark, root, "documents"), tokenizer_json())


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    found = rules.judge_documents(table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and tells what these hold: each page stored, or a revisit of an equal one."""
    pages, folder = table(spark, root, "pages"), new_work_dir(spark, "archives")
    archives.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return archives.read_archives(spark, folder, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of each language whose words stand together more often than by chance."""
    return phrases.mine_phrases(table(spark, root, "documents"))
