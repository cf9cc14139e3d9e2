"""The replay of weekly digests equals running the digest week by week."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from openroles.config import BOARD_BY_SOURCE
from openroles.operators import digest as D
from openroles.operators import postings as P
from openroles.operators.backtest import replay_digests
from openroles.plans import jobs as J
from openroles.sources.tables import load, load_boards

HISTORY = "profile string, company string, title string"


def _one_by_one(spark, root, weeks):
    boards, profiles = load_boards(spark, root), P.collect_profiles(load(spark, root, "profiles"))
    checks, sent, found = load(spark, root, "apply_checks"), [], []
    for week in weeks:
        start = F.lit(week).cast("timestamp_ntz")
        known = {b: t.filter(F.col(BOARD_BY_SOURCE[b].time_col) < start) for b, t in boards.items()}
        status = checks.filter(F.col("checked_at") < start).select("url", "button_text", "fetch_ok")
        candidates = P.candidate_postings(known, profiles, week)
        rows = D.weekly_digest(candidates, status, spark.createDataFrame(sent, HISTORY)).collect()
        sent += [(r.profile, r.company, r.title) for r in rows]
        found += [(week, *r) for r in rows]
    return found


def test_replay_equals_weekly_runs(spark, root_mid):
    weeks = [_dt.date(2024, 2, 5) + _dt.timedelta(weeks=n) for n in range(4)]
    profiles = P.collect_profiles(load(spark, root_mid, "profiles"))
    got = replay_digests(load_boards(spark, root_mid), profiles, load(spark, root_mid, "apply_checks"), weeks)
    want = _one_by_one(spark, root_mid, weeks)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_nothing_is_sent_twice_in_a_year(spark, root_mid):
    year = J.backtest_weekly_digests(spark, root_mid)
    rows = year.select("as_of", "profile", "company", "title").collect()
    assert len({tuple(r)[1:] for r in rows}) == len(rows) > 0
    assert all(r.as_of.weekday() == 0 for r in rows)
