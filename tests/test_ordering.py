"""The range-partitioned ordering equals a plain sort done in Python.

Inputs are small rows built here with ties, NULL times, NULL and
case-varied companies, and exact copies; the number of ranges is raised so
groups span many of them.
"""

from __future__ import annotations

import datetime as _dt
import random

import pytest

from openroles.operators.ordering import expand_copies, newest_first_context
from openroles.operators.postings import drop_consecutive_company

SCHEMA = "source string, seq bigint, company string, crawled_at timestamp_ntz"


def _rows(seed: int, n: int = 300) -> list[tuple]:
    rnd = random.Random(seed)
    base = _dt.datetime(2024, 5, 1)
    out = []
    for i in range(n):
        source = rnd.choice(["a", "a", "a", "b", None])
        t = None if rnd.random() < 0.05 else base + _dt.timedelta(minutes=rnd.randint(0, 40))
        company = rnd.choice(["Acme", "ACME", "beta", None, "Gamma", "gamma "])
        row = (source, rnd.randint(1, n // 2), company, t)
        out.append(row)
        if rnd.random() < 0.15:
            out.extend([row] * rnd.randint(1, 4))
    return out


def _key(row: tuple, seq_desc: bool = False):
    """Sort key of (time desc NULLs last, seq asc NULLs first) or (time desc, seq desc NULLs last)."""
    _, seq, _, t = row
    tk = (1, 0) if t is None else (0, -t.timestamp())
    sk = -seq if seq_desc else seq
    return (*tk, sk)


def _brute(rows: list[tuple], seq_desc: bool = False) -> list[tuple]:
    """(row, pos, has_prev, prev) of a plain per-group sort."""
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: _key(r, seq_desc))
        for i, r in enumerate(members):
            prev = members[i - 1][2] if i else None
            out.append((r, i + 1, i > 0, prev))
    return out


@pytest.fixture()
def many_ranges(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", old)


def _canon(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("seq_desc", [False, True])
def test_positions_and_previous_match_a_plain_sort(many_ranges, seed, seq_desc):
    spark = many_ranges
    rows = _rows(seed)
    # Ties on (time, seq) between rows that are not copies would make the
    # order ambiguous; keep seq unique per distinct row, as the tables do.
    seen, clean = {}, []
    for r in rows:
        if (r[0], r[1]) in seen and seen[(r[0], r[1])] != r:
            continue
        seen[(r[0], r[1])] = r
        clean.append(r)
    df = spark.createDataFrame(clean, SCHEMA)
    ctx = newest_first_context(df, ["source"], "crawled_at", "seq", value_col="company", seq_desc=seq_desc)
    got = [((r.source, r.seq, r.company, r.crawled_at), r._o_pos, r._o_has_prev, r._o_prev)
           for r in ctx.collect()]
    assert _canon(got) == _canon(_brute(clean, seq_desc))


@pytest.mark.parametrize("keep_first", [False, True])
def test_drop_consecutive_company_matches_lag(many_ranges, keep_first):
    spark = many_ranges
    rows, seen = [], {}
    for r in _rows(7, 400):
        if seen.setdefault((r[0], r[1]), r) == r:
            rows.append(r)
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.source, r.seq, r.company, r.crawled_at) for r in drop_consecutive_company(df, keep_first).collect()]
    want = []
    for r, _, has_prev, prev in _brute(rows):
        cur = r[2].lower() if r[2] is not None else None
        p = prev.lower() if prev is not None else None
        if keep_first:
            keep = not has_prev or cur != p
        else:
            keep = has_prev and cur is not None and p is not None and cur != p
        if keep:
            want.append(r)
    assert _canon(got) == _canon(want)


def test_large_groups_of_copies_are_expanded_in_chunks(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 12)], "id int, n bigint")
    out = expand_copies(df, "n", "k", chunk=3)
    got = sorted((r.id, r.k) for r in out.collect())
    assert got == sorted((i, k) for i in range(1, 12) for k in range(1, i + 1))


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert newest_first_context(df, ["source"], "crawled_at", "seq", value_col="company").count() == 0
    assert drop_consecutive_company(df).count() == 0
