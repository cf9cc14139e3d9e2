"""Choosing what a digest sends: ranking, de-duplication, closed and
already-sent removal, and the per-board quota.

Everything here is keyed by ``profile`` as a column, so all profiles run in
one plan. Windows that would put a whole (profile, board) group into one
task are either limited to the first k rows (Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task ships at most k
rows per group) or use the range-partitioned ordering in ``ordering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.config import BOARDS, Board
from openroles.functions.text import company_key, probe_is_closed
from openroles.operators.ordering import newest_first_context



def board_rank(source: Column | str = "source", boards: Sequence[Board] = BOARDS) -> Column:
    """De-duplication and display rank of a board (saramin first)."""
    c = F.col(source) if isinstance(source, str) else source
    out = None
    for b in boards:
        cond = c == b.source
        out = F.when(cond, F.lit(b.rank)) if out is None else out.when(cond, F.lit(b.rank))
    return out.otherwise(F.lit(None).cast("int"))


def add_company_key(postings: DataFrame, company_col: str = "company") -> DataFrame:
    """Add ``company_key``: the company without legal-form markers."""
    return postings.withColumn("company_key", company_key(company_col))


def rank_by_recency(candidates: DataFrame) -> DataFrame:
    """Add ``rn``: 1-based newest-first position within (profile, board).

    Uses the range-partitioned ordering, so a large board is ranked by many
    tasks. Candidates hold no exact copies: the consecutive-company rule
    keeps at most one of them.
    """
    ctx = newest_first_context(candidates, ["profile", "source"], "crawled_at", "seq", distinct_rows=True)
    return ctx.withColumnRenamed("_o_pos", "rn")


def _newest_first(group: Sequence[str]) -> Window:
    return Window.partitionBy(*group).orderBy(F.col("crawled_at").desc(), F.col("seq").asc())


def top_recent_per_source(
    candidates: DataFrame, k: int = 50, groups: Sequence[str] = ("profile", "source")
) -> DataFrame:
    """The ``k`` newest rows per (profile, board), or other ``groups``, with their position ``rn``."""
    rn = F.row_number().over(_newest_first(groups))
    return candidates.withColumn("rn", rn).filter(F.col("rn") <= k)


def dedup_postings(candidates: DataFrame, groups: Sequence[str] = ("profile",)) -> DataFrame:
    """One row per (profile, company key, title): best board rank, then newest, then lowest seq.

    ``groups`` replaces the profile where several selections run at once.

    A grouped ``max_by`` keeps partial aggregation before the shuffle, so a
    company with many postings is combined map-side.
    """
    keyed = candidates if "company_key" in candidates.columns else add_company_key(candidates)
    keys = [*groups, "company_key", "title"]
    cols = [c for c in keyed.columns if c not in keys]
    best = F.struct(-board_rank("source"), F.col("crawled_at"), -F.col("seq"))
    out = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), best).alias("_w")
    )
    return out.select(*keys, *[F.col("_w")[c].alias(c) for c in cols])


def url_status(status: DataFrame) -> DataFrame:
    """One row per probed URL with ``closed``: any probe failed or shows a closed marker."""
    return status.groupBy("url").agg(
        F.bool_or(probe_is_closed("button_text", "fetch_ok")).alias("closed")
    )


def closed_keys(candidates: DataFrame, status: DataFrame, k: int = 50) -> DataFrame:
    """(company key, title) pairs shown closed by a probed candidate, with the lowest profile rank.

    Only each profile's and board's ``k`` newest candidates are probed; a
    URL without any probe counts as closed. The probed set has at most
    profiles x boards x k rows, so it is broadcast to filter the probe table
    before that table is aggregated.
    """
    keyed = candidates if "company_key" in candidates.columns else add_company_key(candidates)
    probed = top_recent_per_source(keyed, k).select("profile_rank", "company_key", "title", "url")
    urls = probed.select("url").distinct()
    seen = url_status(status.join(F.broadcast(urls), "url", "left_semi"))
    flagged = probed.join(F.broadcast(seen), "url", "left").filter(F.coalesce(F.col("closed"), F.lit(True)))
    return flagged.groupBy("company_key", "title").agg(F.min("profile_rank").alias("closed_rank"))


def drop_closed(candidates: DataFrame, status: DataFrame, k: int = 50) -> DataFrame:
    """Remove candidates whose (company key, title) a probed row of the same or a better-ranked profile shows closed."""
    keyed = candidates if "company_key" in candidates.columns else add_company_key(candidates)
    closed = closed_keys(keyed, status, k)
    return remove_closed(keyed, closed)


def remove_closed(keyed: DataFrame, closed: DataFrame) -> DataFrame:
    """Anti-join rows with ``company_key`` against ``closed_keys`` output.

    ``closed`` holds at most profiles x boards x k rows, so it is broadcast.
    """
    c = F.broadcast(closed.alias("c"))
    r = keyed.alias("r")
    cond = (
        (F.col("r.company_key") == F.col("c.company_key"))
        & (F.col("r.title") == F.col("c.title"))
        & (F.col("r.profile_rank") >= F.col("c.closed_rank"))
    )
    return r.join(c, cond, "left_anti")


def drop_already_sent(rows: DataFrame, history: DataFrame, key: str = "company") -> DataFrame:
    """Remove rows whose (profile, company, title) appears in the send history.

    ``key="company"`` matches the raw company, so another spelling of the
    same firm is sent again; ``key="company_key"`` matches companies
    without their legal-form markers.
    """
    if key not in ("company", "company_key"):
        raise ValueError(f"unknown history key {key!r}")
    h = history.filter(F.col("profile").isNotNull() & F.col("company").isNotNull() & F.col("title").isNotNull())
    if key == "company_key":
        h = h.withColumn("_hc", company_key("company"))
        r = rows.withColumn("_hc", company_key("company"))
    else:
        h = h.withColumn("_hc", F.col("company"))
        r = rows.withColumn("_hc", F.col("company"))
    h = h.select(F.col("profile").alias("_hp"), "_hc", F.col("title").alias("_ht")).distinct()
    cond = (F.col("profile") == F.col("_hp")) & (r["_hc"] == h["_hc"]) & (F.col("title") == F.col("_ht"))
    return r.join(h, cond, "left_anti").drop("_hc")


def select_by_quota(
    fresh: DataFrame,
    per_source: int = 5,
    total: int = 20,
    backfill: str | None = None,
    boards: Sequence[Board] = BOARDS,
) -> DataFrame:
    """Per profile, up to ``per_source`` rows per board and ``total`` in all.

    ``r`` is the newest-first rank within (profile, board). Rows with
    ``r <= per_source`` (or any ``r`` on the ``backfill`` board) are taken in
    (``r``, board rank) order until ``total``. Taking one row per board in
    turn is exactly this order. Only ``r <= total`` can ever be taken, so
    the first window is limited per group before its shuffle and the second
    one sees at most boards x total rows per profile.
    """
    depth = total if backfill is not None else min(per_source, total)
    r = F.row_number().over(_newest_first(["profile", "source"]))
    ranked = fresh.withColumn("r", r).filter(F.col("r") <= depth)
    keep = F.col("r") <= per_source
    if backfill is not None:
        keep = keep | (F.col("source") == backfill)
    eligible = ranked.filter(keep).withColumn("_rank", board_rank("source", boards))
    w = Window.partitionBy("profile").orderBy(F.col("r").asc(), F.col("_rank").asc())
    return (
        eligible.withColumn("_take", F.row_number().over(w))
        .filter(F.col("_take") <= total)
        .drop("_take", "_rank")
        .withColumn("r", F.col("r").cast("int"))
    )


def select_with_backfill(
    fresh: DataFrame, per_source: int = 5, total: int = 20, backfill: str = "saramin"
) -> DataFrame:
    """Quota selection whose shortfall is filled from the ``backfill`` board only."""
    return select_by_quota(fresh, per_source, total, backfill)
