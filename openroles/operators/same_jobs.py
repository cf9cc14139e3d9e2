"""The same job found on several boards or under slightly different titles.

Titles are compared as sets of words within a company. Only sets that share
one of their rarest words can be alike enough, so a set is filed under few
words and met there by the others (prefix filtering); equal sets are
compared once, however many postings have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.functions.text import company_key
from openroles.operators.components import connected_components
from openroles.operators.selection import board_rank
from openroles.session import materialize

#: Share of both titles' words, in percent, that must occur in each.
LEAST_SHARED = 80
#: Words in this part of all titles count as common; so there are few of them, however many titles.
COMMON_PART = 100


def latest_postings(postings: DataFrame) -> DataFrame:
    """One row per board and URL, from its latest crawl, with ``first_seen``, the time of the earliest."""
    rest = [c for c in postings.columns if c not in ("source", "url")]
    found = postings.groupBy("source", "url").agg(
        F.max_by(F.struct(*rest), F.struct("crawled_at", "seq")).alias("_row"), F.min("crawled_at").alias("first_seen")
    )
    return found.select("source", "url", "_row.*", "first_seen")


def title_words(title: str = "title") -> Column:
    """Distinct runs of letters and digits in a title, in lower case and sorted."""
    found = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


def alike_titles(titles: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Pairs of titles of one company that share enough words: ``a``, ``b``.

    ``titles`` has distinct rows of ``id``, ``company`` and ``words`` (a sorted set that is not empty).
    """
    words = titles.select(F.explode("words").alias("word")).groupBy("word").count()
    common = words.filter(F.col("count") * COMMON_PART >= titles.count()).orderBy("count", "word")
    listed = F.lit([r.word for r in common.select("word").collect()] or [""])
    n = F.size("words")
    by_rarity = F.array_sort(F.transform("words", lambda w: F.struct(F.array_position(listed, w).alias("common"), w.alias("w"))))
    # Two sets alike enough share at least one word among so many of their rarest.
    filed = F.slice(by_rarity, F.lit(1), n - F.ceil(n * least_shared / 100).cast("int") + 1)
    left = titles.select("company", F.explode(F.transform(filed, lambda x: x["w"])).alias("word"), F.col("id").alias("a"), F.col("words").alias("x"))
    right = left.select("company", "word", F.col("a").alias("b"), F.col("x").alias("y"))
    shared, both = F.size(F.array_intersect("x", "y")), F.size(F.array_union("x", "y"))
    fits = (F.least(F.size("x"), F.size("y")) * 100 >= F.greatest(F.size("x"), F.size("y")) * least_shared)
    met = left.join(right, ["company", "word"]).filter((F.col("a") < F.col("b")) & fits)
    return met.filter(shared * 100 >= both * least_shared).select("a", "b").distinct()


def group_same_jobs(postings: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Every posting with the first posting of its group: ``job_source``, ``job_url``, ``postings``, ``boards``.

    Postings belong together if their companies and titles match, directly or
    through others. One without a company or a word in its title stays alone.
    """
    spark = postings.sparkSession
    company = F.lower(F.regexp_replace(company_key("company"), r"(?U)\s+", ""))
    rows = latest_postings(postings).select("source", "url", company.alias("company"), title_words().alias("words"))
    named = (F.col("company") != "") & (F.size("words") > 0)
    own = F.concat_ws("\n", F.lit(""), "source", "url")
    # A company key has no white space, so this text stands for the company and its words.
    text = F.concat_ws("\n", "company", F.array_join("words", " "))
    rows = materialize(rows.withColumn("id", F.when(named, text).otherwise(own)), spark, "job-titles")
    titles = rows.filter(named).select("id", "company", "words").distinct()
    titles = materialize(titles, spark, "distinct-titles")
    groups = connected_components(alike_titles(titles, least_shared))
    placed = rows.join(groups, F.col("id") == F.col("node"), "left").select(
        "source", "url", board_rank().alias("rank"), F.coalesce("component", "id").alias("job")
    )
    boards = F.bit_count(F.bit_or(F.pow(F.lit(2), F.col("rank")).cast("bigint")))
    jobs = placed.groupBy("job").agg(
        F.min(F.struct("rank", "url", "source")).alias("first"), F.count("*").alias("postings"),
        boards.cast("bigint").alias("boards"),
    )
    return placed.join(jobs, "job").select(
        "source", "url", F.col("first.source").alias("job_source"), F.col("first.url").alias("job_url"), "postings", "boards"
    )
