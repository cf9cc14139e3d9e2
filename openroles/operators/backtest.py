"""Replaying weekly digests over a past year.

A week's digest depends on earlier ones only through what they sent. So all
weeks are prepared in one plan with the week as a further key, and only the
last step goes through the weeks in order. That step sees a bounded number
of rows: the digests before week n sent at most ``total`` postings each,
so no more than ``total * n`` of the newest postings per board can matter.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.config import BOARDS, DigestSettings
from openroles.functions.text import leading_date, probe_is_closed
from openroles.operators import postings as P
from openroles.operators import selection as S
from openroles.operators.ordering import newest_first_context
from openroles.session import materialize

COLUMNS = (
    "as_of date, profile string, source string, seq bigint, company string, title string, url string, "
    "deadline string, crawled_at timestamp_ntz, board_pos int"
)


def _week_start(week: Column | str) -> Column:
    return (F.col(week) if isinstance(week, str) else week).cast("timestamp_ntz")


def weekly_candidates(
    tables: Mapping[str, DataFrame], profiles: Sequence[P.Profile], weeks: Sequence[_dt.date]
) -> DataFrame:
    """The candidate postings of every week, from the rows crawled before it began."""
    rows = P.filter_entry_level(P.union_boards(tables)).drop("experience")
    # A date that no deadline exceeds leaves the postings that are open until filled.
    rows = rows.withColumn("_always", P.is_open(_dt.date.max)).withColumn("_due", leading_date("deadline"))
    open_weeks = F.filter(
        F.array(*[F.lit(w) for w in weeks]),
        lambda w: (F.col("crawled_at") < _week_start(w)) & (F.col("_always") | F.coalesce(F.col("_due") > w, F.lit(False))),
    )
    known = rows.withColumn("as_of", F.explode(open_weeks)).drop("_always", "_due")
    survivors = P.drop_consecutive_company(known, groups=("as_of", "source"))
    matched = P.match_keywords(P.exclude_title_patterns(survivors), profiles)
    return P.exclude_stopwords(matched, profiles)


def closed_keys(keyed: DataFrame, checks: DataFrame, depth: int) -> DataFrame:
    """Per week, the (company key, title) pairs that the probes made before it show closed.

    At most weeks x profiles x boards x ``depth`` rows are probed, so they
    are broadcast. A probe table of any size is reduced to one row per URL: when it was first
    probed and when it was first seen closed.
    """
    groups = ["as_of", "profile", "source"]
    probed = S.top_recent_per_source(keyed, depth, groups).select("as_of", "profile_rank", "company_key", "title", "url")
    probed = materialize(probed, keyed.sparkSession, "probed")
    closed = probe_is_closed("button_text", "fetch_ok")
    seen = checks.join(F.broadcast(probed.select("url").distinct()), "url", "left_semi").groupBy("url").agg(
        F.min("checked_at").alias("probed_at"), F.min(F.when(closed, F.col("checked_at"))).alias("closed_at")
    )
    start = _week_start("as_of")
    is_open = (F.col("probed_at") < start) & (F.col("closed_at").isNull() | (F.col("closed_at") >= start))
    flagged = probed.join(F.broadcast(seen), "url", "left").filter(~F.coalesce(is_open, F.lit(False)))
    return flagged.groupBy("as_of", "company_key", "title").agg(F.min("profile_rank").alias("closed_rank"))


def _in_order(settings: DigestSettings) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Selects one profile's digests week by week, leaving out what earlier ones sent."""
    rank = {b.source: b.rank for b in BOARDS}

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sent: set[tuple[str, str]] = set()
        picked: list[tuple[int, int]] = []
        rows = rows.sort_values(["as_of", "place"], ignore_index=True)
        for _, week in rows.groupby("as_of", sort=True):
            position: Counter[str] = Counter()
            offers = []
            for at, source, company, title in zip(week.index, week["source"], week["company"], week["title"], strict=True):
                if (company, title) not in sent:
                    position[source] += 1
                    if position[source] <= settings.per_source or source == settings.backfill_source:
                        offers.append((position[source], rank[source], at))
            chosen = [(at, r) for r, _, at in sorted(offers)[: settings.total]]
            picked += chosen
            sent.update((rows.at[at, "company"], rows.at[at, "title"]) for at, _ in chosen)
        out = rows.loc[[at for at, _ in picked]].drop(columns="place")
        return out.assign(board_pos=[r for _, r in picked])

    return run


def replay_digests(
    tables: Mapping[str, DataFrame],
    profiles: Sequence[P.Profile],
    checks: DataFrame,
    weeks: Sequence[_dt.date],
    settings: DigestSettings = DigestSettings(),
) -> DataFrame:
    """One row per week and selected posting, as the digest runs of ``weeks`` would have chosen them.

    ``checks`` are dated probes of apply buttons. Earlier weeks of the
    replay stand in for the send log, which starts empty.
    """
    weeks = sorted(weeks)
    spark = checks.sparkSession
    keyed = materialize(S.add_company_key(weekly_candidates(tables, profiles, weeks)), spark, "weekly-candidates")
    closed = closed_keys(keyed, checks, settings.probe_depth).withColumnsRenamed(
        {"as_of": "_week", "company_key": "_company", "title": "_title"}
    )
    winners = S.dedup_postings(keyed, groups=("as_of", "profile"))
    same = (F.col("as_of") == F.col("_week")) & (F.col("company_key") == F.col("_company")) & (F.col("title") == F.col("_title"))
    still_open = winners.join(F.broadcast(closed), same & (F.col("profile_rank") >= F.col("closed_rank")), "left_anti")
    ranked = newest_first_context(
        still_open.select("as_of", "profile", "source", "seq", "company", "title", "url", "deadline", "crawled_at"),
        ["as_of", "profile", "source"], "crawled_at", "seq", distinct_rows=True, prefix="_o",
    ).withColumnRenamed("_o_pos", "place")
    number = F.array_position(F.array(*[F.lit(w) for w in weeks]), F.col("as_of"))
    needed = ranked.filter(F.col("place") <= settings.total * number)
    return needed.groupBy("profile").applyInPandas(_in_order(settings), COLUMNS)
