"""Alerts for members' own searches over the stored postings.

The terms of all searches form one table. A term is filed under its first
characters and every text looks up the pieces it is made of, so the work and
the plan depend on the texts, not on the number of searches or terms. Searches
meet the newest postings first and stop when they have enough matches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.operators.postings import is_entry_level, is_open
from openroles.operators.same_jobs import latest_postings
from openroles.operators.selection import board_rank
from openroles.session import materialize

#: First characters under which a term is filed; shorter terms are filed whole.
FILED_CHARS = 3
ALERTS = 20
#: Postings in the newest band, and how many times more all bands hold with each further one.
FIRST_BAND = 1_000
BAND_GROWTH = 8


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """All terms that occur in each text: ``text``, ``terms``. Texts without one are left out.

    ``texts`` has distinct ``text`` and ``terms`` distinct, non-empty ``term``, compared exactly.
    """
    size = F.least(F.length("term"), F.lit(FILED_CHARS))
    filed = terms.select("term", F.substring("term", F.lit(1), size).alias("piece"))
    places = F.sequence(F.lit(1), F.length("text"))
    pieces = F.flatten(F.transform(places, lambda i: F.transform(
        F.sequence(F.lit(1), F.lit(FILED_CHARS)), lambda n: F.substring("text", i, n)
    )))
    looked_up = texts.filter(F.length("text") > 0).select("text", F.explode(F.array_distinct(pieces)).alias("piece"))
    found = looked_up.join(filed, "piece").filter(F.contains("text", "term"))
    return found.groupBy("text").agg(F.collect_set("term").alias("terms"))


def recency_bounds(postings: DataFrame, first: int = FIRST_BAND, growth: int = BAND_GROWTH) -> list[Column]:
    """Crawl times, latest first, after which about ``first``, ``first * growth``, ... postings were crawled."""
    total, sizes = postings.count(), [first]
    while sizes[-1] < total:
        sizes.append(sizes[-1] * growth)
    shares = [1 - n / total for n in sizes[:-1]]
    if not shares:
        return []
    times = postings.select(F.percentile_approx("crawled_at", shares, 100_000).cast("array<string>")).first()[0]
    return [F.lit(t).cast(postings.schema["crawled_at"].dataType) for t in sorted(set(times or []), reverse=True)]


def newest_matches(postings: DataFrame, searches: DataFrame, alerts: int, first: int = FIRST_BAND) -> DataFrame:
    """The ``alerts`` newest matches of each search: ``search_id``, ``email``, ``posting`` and ``pos``.

    Searches meet the postings in bands of crawl time, the newest first, and
    those with enough matches leave before the next, larger band. So the
    matches grow with the searches and not with their product with the postings.
    """
    spark = postings.sparkSession
    order = Window.partitionBy("search_id").orderBy(F.col("crawled_at").desc(), "_rank", "seq")
    # A posting that several terms of a search find is taken with the first of them only.
    once = F.col("term") == F.array_min(F.array_intersect("in_title", "wanted"))
    new = F.coalesce(F.col("first_seen") > F.col("last_alert_at"), F.col("last_alert_at").isNull())
    crawled, newer, found = F.col("crawled_at"), None, None
    for bound in [*recency_bounds(postings, first), None]:
        band, left = postings, searches
        if newer is not None:
            band = band.filter((crawled < newer) | crawled.isNull())
            served = found.groupBy(F.col("search_id").alias("_served")).count().filter(F.col("count") >= alerts)
            left = left.join(served, F.col("search_id").eqNullSafe(F.col("_served")), "left_anti")
            left = left.filter(F.col("last_alert_at").isNull() | (F.col("last_alert_at") < newer))
        if bound is not None:
            band = band.filter(crawled >= bound)
        met = band.withColumn("term", F.explode("in_title")).join(left.withColumn("term", F.explode("wanted")), "term")
        matches = met.filter(once & new & ~F.arrays_overlap("in_either", "stops"))
        matches = matches.select("search_id", "email", "posting", "crawled_at", "_rank", "seq")
        matches = matches.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= alerts)
        matches = materialize(matches, spark, "search-matches")
        found = matches if found is None else found.unionByName(matches)
        newer = bound
    ranked = found.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= alerts)
    return ranked.select("search_id", "email", "posting", "pos")


def alert_searches(postings: DataFrame, searches: DataFrame, as_of: _dt.date, alerts: int = ALERTS) -> DataFrame:
    """The newest open entry-level postings that match each search and are new since its last alert.

    A title must contain an include term, and neither title nor company a
    stop term. Terms are literal text in any case.
    """
    spark = postings.sparkSession
    fresh = latest_postings(postings).filter(is_open(as_of) & is_entry_level() & F.col("title").isNotNull() & F.col("company").isNotNull())
    fresh = fresh.withColumns({"_title": F.lower("title"), "_company": F.lower("company"), "_rank": board_rank(), "posting": F.monotonically_increasing_id()})
    fresh = materialize(fresh, spark, "fresh-postings")

    def usable(terms: str):
        lowered = F.transform(F.coalesce(terms, F.array().cast("array<string>")), F.lower)
        return F.array_distinct(F.filter(lowered, lambda t: t.isNotNull() & (t != "")))

    asked = searches.select("search_id", "email", "last_alert_at", usable("include_terms").alias("wanted"), usable("stop_terms").alias("stops"))
    # A term that holds one of the search's own stop terms finds nothing.
    useful = F.filter("wanted", lambda t: ~F.exists("stops", lambda s: F.contains(t, s)))
    asked = materialize(asked.withColumn("wanted", useful).filter(F.size("wanted") > 0), spark, "searches")
    terms = asked.select(F.explode(F.concat("wanted", "stops")).alias("term")).distinct()
    texts = fresh.select(F.explode(F.array("_title", "_company")).alias("text")).distinct()
    found = materialize(find_terms(texts, terms), spark, "found-terms")

    none = F.array().cast("array<string>")
    held = fresh.join(found.select(F.col("text").alias("_title"), F.col("terms").alias("in_title")), "_title")
    held = held.join(found.select(F.col("text").alias("_company"), F.col("terms").alias("in_company")), "_company", "left")
    held = held.withColumn("in_either", F.array_union("in_title", F.coalesce("in_company", none)))
    held = held.select("posting", "crawled_at", "_rank", "seq", "first_seen", "in_title", "in_either")
    matches = newest_matches(materialize(held, spark, "postings-with-terms"), asked, alerts)
    return matches.join(fresh, "posting").select(
        "search_id", "email", "pos", "source", "seq", "company", "title", "url", "deadline", "crawled_at"
    )
