"""Reports over stored postings, probes and the send log.

All are grouped aggregates with partial aggregation before the shuffle,
so a dominant company or board is combined map-side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.config import BOARDS, Board
from openroles.functions.text import company_key, leading_date, null_if_missing, source_of_url
from openroles.operators import postings as P
from openroles.operators.ordering import newest_first_context
from openroles.operators.selection import url_status


def latest_per_url(postings: DataFrame) -> DataFrame:
    """One row per (source, url): the row with the highest seq."""
    cols = [c for c in postings.columns if c not in ("source", "url")]
    out = postings.groupBy("source", "url").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_r"))
    return out.select("source", "url", *[F.col("_r")[c].alias(c) for c in cols])


def company_posting_counts(postings: DataFrame) -> DataFrame:
    """Distinct posting URLs per (company key, board), with first and last crawl time.

    Each URL counts once, under the company of its highest-seq row.
    """
    latest = latest_per_url(postings).withColumn("company_key", company_key("company"))
    return latest.groupBy("company_key", "source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"),
    )


def repost_history(postings: DataFrame) -> DataFrame:
    """Per (source, url): crawls, deadline and title changes between consecutive crawls, latest deadline.

    Replayed copies (equal ``seq``) count once. Crawls of one URL are
    ordered by time then seq; a change is a null-safe difference from the
    previous crawl. The pairs of neighbours are taken newest first in the
    exact reverse order, which pairs the same rows, with the skew-safe
    ordering, so a URL crawled very often is still spread over many tasks.
    """
    rows = postings.dropDuplicates(["source", "seq"]).select(
        "source", "url", "seq", "crawled_at", "deadline", F.struct("deadline", "title").alias("_v")
    )
    ctx = newest_first_context(
        rows, ["source", "url"], "crawled_at", "seq", value_col="_v", seq_desc=True, distinct_rows=True
    )
    prev = F.col("_o_prev")
    d_changed = F.col("_o_has_prev") & ~F.col("_v.deadline").eqNullSafe(prev["deadline"])
    t_changed = F.col("_o_has_prev") & ~F.col("_v.title").eqNullSafe(prev["title"])
    flagged = ctx.select("source", "url", "seq", "crawled_at", "deadline", d_changed.alias("_d"), t_changed.alias("_t"))
    return flagged.groupBy("source", "url").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.count_if("_d").alias("deadline_changes"),
        F.count_if("_t").alias("title_changes"),
        F.max_by("deadline", F.struct("crawled_at", "seq")).alias("latest_deadline"),
    )


def deadline_calendar(
    postings: DataFrame, as_of: _dt.date, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Open entry-level postings per board and deadline date; sentinel deadlines count under NULL."""
    eligible = P.filter_entry_level(P.filter_open(postings, as_of, boards), boards)
    latest = latest_per_url(eligible)
    dated = F.when(leading_date("deadline") > F.lit(as_of), leading_date("deadline"))
    return latest.groupBy("source", dated.alias("deadline_date")).agg(F.count(F.lit(1)).alias("postings"))


def approx_daily_companies(postings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct company keys per board and crawl day (HyperLogLog sketches of 2 ** ``lg_k`` cells)."""
    return postings.groupBy("source", F.to_date("crawled_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(company_key("company"), lg_k)).alias("companies")
    )


def classify_source(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Distinct URLs with the board their text names; URLs naming no board are dropped."""
    out = urls.select(F.col(url_col).alias("url")).distinct()
    return out.withColumn("source", source_of_url("url")).filter(F.col("source").isNotNull())


def closed_share_by_board(status: DataFrame) -> DataFrame:
    """Per board: probed URLs, closed or failed URLs, and their share."""
    flagged = url_status(status).withColumn("source", source_of_url("url")).filter(F.col("source").isNotNull())
    out = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("probed"), F.count_if("closed").alias("closed")
    )
    return out.withColumn("share", F.col("closed") / F.col("probed"))


def distinct_send_history(log: DataFrame) -> DataFrame:
    """Distinct logged postings per profile and board over all runs."""
    return log.select("profile", "source", "company", "deadline", "title", "url", "crawled_at").distinct()


def resent_postings(log: DataFrame) -> DataFrame:
    """(profile, company key, title) sent in more than one run, with the number of company spellings."""
    out = log.withColumn("company_key", company_key("company")).groupBy("profile", "company_key", "title").agg(
        F.count_distinct("run_ts").alias("runs"),
        F.count_distinct("company").alias("spellings"),
    )
    return out.filter(F.col("runs") > 1)


def term_hits(postings: DataFrame, profiles: Sequence[P.Profile]) -> DataFrame:
    """Per profile and include term: postings whose title contains the term, and those only it matches.

    Matching is the keyword rule (literal substring, case folded). Terms
    come from the profile configuration, so the per-row work is one flag per
    term and the grouping is over profile and term; terms that match
    nothing are listed with zero.
    """
    title = F.lower(F.col("title"))
    terms = {p.profile: list(dict.fromkeys(p.include_terms)) for p in profiles}

    def hits(ts: list[str]):
        flags = [F.when(F.instr(title, F.lower(F.lit(t))) > 0, F.lit(t)) for t in ts]
        return F.filter(F.array(*flags), lambda x: x.isNotNull())

    per_profile = [F.struct(F.lit(p).alias("profile"), hits(ts).alias("hits")) for p, ts in terms.items() if ts]
    if not per_profile:
        return postings.sparkSession.createDataFrame([], "profile string, term string, postings bigint, sole_postings bigint")
    matched = postings.filter(F.col("title").isNotNull()).select(F.explode(F.array(*per_profile)).alias("m"))
    matched = matched.select("m.profile", "m.hits").filter(F.size("hits") > 0)
    flat = matched.select("profile", F.explode("hits").alias("term"), (F.size("hits") == 1).alias("sole"))
    counts = flat.groupBy("profile", "term").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("sole").alias("sole_postings")
    )
    listed = postings.sparkSession.createDataFrame(
        [(p, t) for p, ts in terms.items() for t in ts], "profile string, term string"
    )
    out = listed.join(counts, ["profile", "term"], "left")
    return out.select(
        "profile", "term",
        F.coalesce(F.col("postings"), F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce(F.col("sole_postings"), F.lit(0)).cast("bigint").alias("sole_postings"),
    )


def is_missing(field) -> Column:
    """A value counts as missing: NULL; for text, blank or a placeholder; for lists and maps, empty."""
    c = F.col(field.name)
    kind = field.dataType.typeName()
    if kind == "string":
        return null_if_missing(c).isNull()
    if kind in ("array", "map"):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def missing_field_rates(table: DataFrame, source: str, key: str = "seq") -> DataFrame:
    """Per column of a stored board table: postings, those missing the value, and the share.

    Replayed copies (equal ``key``) count once. Each row is reduced to one
    flag per column before the copies are collapsed, so only the key and the
    flags are shuffled, and the counts are partial aggregates.
    """
    fields = [f for f in table.schema.fields if f.name != key]
    flags = table.select(key, *[is_missing(f).cast("int").alias(f.name) for f in fields])
    once = flags.groupBy(key).agg(*[F.max(f.name).alias(f.name) for f in fields])
    totals = once.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(f.name).alias(f.name) for f in fields])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in fields])
    out = totals.select("_rows", F.explode(entries).alias("e"))
    rows = F.col("_rows").cast("bigint")
    missing = F.coalesce(F.col("e.missing"), F.lit(0)).cast("bigint")
    return out.select(
        F.lit(source).alias("source"), F.col("e.column_name").alias("column_name"), rows.alias("postings"),
        missing.alias("missing"), F.when(rows > 0, missing / rows).alias("share"),
    )
