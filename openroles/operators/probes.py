"""What dated apply-button probes tell about stored postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openroles.functions.text import is_closed_text
from openroles.operators.asof import latest_before


def probe_states(postings: DataFrame, checks: DataFrame) -> DataFrame:
    """For every crawl of a posting what the last probe before it had found: ``checked_at`` and ``state``.

    The state is 'failed', 'closed' or 'open', or NULL where no probe came before.
    """
    crawls = postings.dropDuplicates(["source", "seq"]).select("source", "seq", "url", "crawled_at")
    state = F.when(~F.coalesce("fetch_ok", F.lit(False)), "failed").when(is_closed_text("button_text"), "closed").otherwise("open")
    # A replayed probe equals its original, so it needs no removal.
    probes = checks.select("url", "checked_at", "check_id", state.alias("state"))
    found = latest_before(crawls, probes, "url", "crawled_at", "checked_at", "check_id", "probe")
    return found.select("source", "seq", "url", "crawled_at", "probe.checked_at", "probe.state")


def posting_lifetimes(postings: DataFrame, checks: DataFrame) -> DataFrame:
    """Estimated share of each board's postings that are still open after so many days: ``open_share``.

    A posting lasts from its first crawl to the first probe that found it
    closed. One that was never found closed counts as open up to its last
    probe and says nothing about later days (the Kaplan-Meier estimate).
    """
    starts = postings.groupBy("source", "url").agg(F.min("crawled_at").alias("start"))
    probes = checks.filter("fetch_ok").select("url", "checked_at", is_closed_text("button_text").alias("shut"))
    met = starts.join(probes.distinct(), "url").filter(F.col("checked_at") >= F.col("start"))
    lasted = met.groupBy("source", "url", "start").agg(
        F.min(F.when(F.col("shut"), F.col("checked_at"))).alias("closed_at"), F.max("checked_at").alias("last_at")
    )
    day = F.timestamp_diff("DAY", F.col("start"), F.coalesce("closed_at", "last_at")).cast("int")
    days = lasted.groupBy("source", day.alias("day")).agg(F.count("*").alias("ended"), F.count("closed_at").alias("closed"))
    # One row per board and day from here on.
    order = Window.partitionBy("source").orderBy("day")
    later, before = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, 0)
    risk = days.withColumn("at_risk", F.sum("ended").over(later))
    risk = risk.withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(before))
    return risk.filter("closed > 0").select("source", "day", "at_risk", "closed", "open_share")
