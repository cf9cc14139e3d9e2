"""Digest properties: the quota equals a round-robin loop, and a second run repeats nothing."""

from __future__ import annotations

import datetime as _dt
import os
import random
import tempfile

import pytest

from openroles.operators import selection as S
from openroles.plans import jobs as J

BOARDS = ["saramin", "incruit", "new_wanted", "jumpit"]
SCHEMA = "profile string, source string, seq bigint, crawled_at timestamp_ntz"
T0 = _dt.datetime(2024, 10, 1)


def _loop(rows, per_source=5, total=20, backfill="saramin"):
    """One posting per board in turn, newest first, until the caps; then fill from the backfill board."""
    queues = {b: sorted((r for r in rows if r[1] == b), key=lambda r: (-r[3].timestamp(), r[2])) for b in BOARDS}
    taken, counts = [], dict.fromkeys(BOARDS, 0)
    progress = True
    while progress and len(taken) < total:
        progress = False
        for b in BOARDS:
            if len(taken) < total and counts[b] < per_source and counts[b] < len(queues[b]):
                taken.append(queues[b][counts[b]])
                counts[b] += 1
                progress = True
    while len(taken) < total and counts[backfill] < len(queues[backfill]):
        taken.append(queues[backfill][counts[backfill]])
        counts[backfill] += 1
    return taken


@pytest.mark.parametrize("seed", range(6))
def test_quota_equals_round_robin_loop(spark, seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for profile in ("BIGDATA", "PM"):
        for b in BOARDS:
            for _ in range(rnd.choice([0, 1, 3, 5, 8, 30])):
                seq += 1
                rows.append((profile, b, seq, T0 - _dt.timedelta(minutes=rnd.randint(0, 500))))
    got = S.select_with_backfill(spark.createDataFrame(rows, SCHEMA)).collect()
    for profile in ("BIGDATA", "PM"):
        want = sorted(r[2] for r in _loop([r for r in rows if r[0] == profile]))
        assert sorted(r.seq for r in got if r.profile == profile) == want


def test_second_run_repeats_nothing(spark, root_mid):
    log = os.path.join(tempfile.mkdtemp(prefix="two-runs-"), "log")
    as_of = _dt.date(2024, 10, 15)
    first = J.digest_run(spark, root_mid, as_of, log_path=log, run_ts="2024-10-15T00:00:00.000000").selection
    second = J.digest_run(spark, root_mid, as_of, log_path=log, run_ts="2024-10-22T00:00:00.000000").selection
    key = ["profile", "company", "title"]
    assert first.count() > 0
    assert first.select(*key).join(second.select(*key), key, "inner").count() == 0
    # A retry of the second run picks the same postings again.
    retry = J.digest_run(spark, root_mid, as_of, log_path=log, run_ts="2024-10-22T00:00:00.000000").selection
    assert sorted(map(tuple, retry.select(*key).collect())) == sorted(map(tuple, second.select(*key).collect()))


@pytest.mark.parametrize("name", ["candidate_postings", "rank_by_recency", "repost_history"])
def test_results_do_not_depend_on_partitioning(spark, root_small, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(repr(tuple(r)) for r in getattr(J, name)(spark, root_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
