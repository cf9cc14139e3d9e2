"""Incremental ingest from landed files: late files, replays and restarts.

The landed rows are made up here; keys repeat across files and one file is
landed twice.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from openroles.streaming.ingest import incremental_ingest, probe_status_stream

SCHEMA = StructType([
    StructField("recruit_url", StringType()), StructField("seq", LongType()),
    StructField("date", TimestampNTZType()), StructField("job_title", StringType()),
])
PROBES = StructType([
    StructField("url", StringType()), StructField("button_text", StringType()), StructField("fetch_ok", BooleanType()),
])
T = _dt.datetime(2024, 6, 1, 9, 0)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_late_and_replayed_files_never_replace_newer_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "checkpoint"))
    newer = [("u1", 5, T + _dt.timedelta(days=3), "new title"), ("u2", 6, T + _dt.timedelta(days=2), "b")]
    older = [("u1", 1, T, "old title"), ("u3", 2, T, "c"), ("u3", 2, T, "c")]
    _land(spark, newer, SCHEMA, landing, "a")
    incremental_ingest(spark, landing + "/*", SCHEMA, table, ckpt, files_per_batch=1)
    _land(spark, older, SCHEMA, landing, "b")
    _land(spark, newer, SCHEMA, landing, "c")
    out = incremental_ingest(spark, landing + "/*", SCHEMA, table, ckpt, files_per_batch=1)
    got = sorted((r.recruit_url, r.seq, r.job_title) for r in out.collect())
    assert got == [("u1", 5, "new title"), ("u2", 6, "b"), ("u3", 2, "c")]
    # A restart with nothing new leaves the published table as it was.
    again = incremental_ingest(spark, landing + "/*", SCHEMA, table, ckpt, files_per_batch=1)
    assert sorted((r.recruit_url, r.seq, r.job_title) for r in again.collect()) == got


def test_probe_status_counts_each_probe_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="probes-")
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "checkpoint"))
    _land(spark, [("u1", "지원하기", True), ("u2", "지원하기", True)], PROBES, landing, "a")
    probe_status_stream(spark, landing + "/*", PROBES, table, ckpt)
    _land(spark, [("u1", " 접수마감 ", True), ("u3", None, None)], PROBES, landing, "b")
    out = probe_status_stream(spark, landing + "/*", PROBES, table, ckpt)
    got = sorted((r.url, r.closed, r.probes) for r in out.collect())
    assert got == [("u1", True, 2), ("u2", False, 1), ("u3", True, 1)]



def test_page_captures_stream_into_a_board_table(spark):
    from pyspark.sql import functions as F

    from openroles.streaming.ingest import incremental_page_ingest
    from test_pages import SARAMIN_DETAIL, _pages

    work = tempfile.mkdtemp(prefix="page-stream-")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    as_of = _dt.date(2024, 9, 15)
    pages = _pages(spark).filter(F.col("source") == "saramin")
    pages.coalesce(1).write.parquet(os.path.join(landing, "a"))
    first = incremental_page_ingest(spark, landing + "/*", table, os.path.join(work, "ck1"), "saramin", as_of,
                                    files_per_batch=1)
    assert [(r.seq, r.recruit_url) for r in first.collect()] == [(1, "https://saramin.example.com/jobs/7")]

    # A later capture run: one new posting, landed next to a replayed copy of the first file.
    url = "https://saramin.example.com/jobs/11"
    later = spark.createDataFrame(
        [(2, "saramin", "detail", url, url, None, None, T + _dt.timedelta(days=100),
          SARAMIN_DETAIL.replace("Data Engineer &amp; Analyst", "ML Engineer"))],
        pages.schema,
    )
    later.coalesce(1).write.parquet(os.path.join(landing, "b"))
    pages.coalesce(1).write.parquet(os.path.join(landing, "c"))
    second = incremental_page_ingest(spark, landing + "/*", table, os.path.join(work, "ck1"), "saramin", as_of,
                                     files_per_batch=1)
    want = [(1, "https://saramin.example.com/jobs/7", "Data Engineer & Analyst"), (2, url, "ML Engineer")]
    assert sorted((r.seq, r.recruit_url, r.job_title) for r in second.collect()) == want

    # Replaying every landed file from a fresh checkpoint publishes the same table.
    again = incremental_page_ingest(spark, landing + "/*", table, os.path.join(work, "ck2"), "saramin", as_of)
    assert sorted((r.seq, r.recruit_url, r.job_title) for r in again.collect()) == want


def test_late_page_captures_never_replace_newer_rows(spark):
    from openroles.streaming.ingest import incremental_page_ingest
    from test_pages import WANTED_DETAIL, _pages

    work = tempfile.mkdtemp(prefix="late-pages-")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    url = "https://wanted.example.co.kr/wd/5"
    schema = _pages(spark).schema

    def capture(days, title):
        html = WANTED_DETAIL.replace("ML Engineer", title)
        return (1, "new_wanted", "detail", url, url, None, None, T + _dt.timedelta(days=days), html)

    # The newer capture lands first; an older one lands late.
    spark.createDataFrame([capture(10, "Newer title")], schema).coalesce(1).write.parquet(os.path.join(landing, "a"))
    spark.createDataFrame([capture(1, "Older title")], schema).coalesce(1).write.parquet(os.path.join(landing, "b"))
    out = incremental_page_ingest(spark, landing + "/*", table, os.path.join(work, "ck"), "new_wanted",
                                  _dt.date(2024, 9, 15), files_per_batch=1)
    assert [(r.seq, r.job_title) for r in out.collect()] == [(1, "Newer title")]


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_batch_for_any_split(spark, seed):
    import random

    from openroles.operators.merge import pick_per_key

    rnd = random.Random(seed)
    rows = [(f"u{rnd.randint(1, 15)}", i, T + _dt.timedelta(hours=rnd.randint(0, 30)), f"t{i}") for i in range(1, 80)]
    rows += rnd.sample(rows, 10)  # replayed copies
    rnd.shuffle(rows)
    work = tempfile.mkdtemp(prefix="split-")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    cuts = sorted(rnd.sample(range(1, len(rows)), 4))
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        _land(spark, rows[a:b], SCHEMA, landing, f"f{n}")
    out = incremental_ingest(spark, landing + "/*", SCHEMA, table, os.path.join(work, "ck"), files_per_batch=1)
    batch = pick_per_key(spark.createDataFrame(rows, SCHEMA), "recruit_url", ["date", "seq"])
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.select(*out.columns).collect()))
