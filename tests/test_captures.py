"""Postings, fetch plans and streams from whole crawls. All pages are made up for the tests."""

from __future__ import annotations

import datetime as _dt
import os
import random
import tempfile

import pytest

from openroles import schemas
from openroles.operators import captures as CP
from openroles.streaming.captures import read_parts, stream_jumpit_captures

T = _dt.datetime(2024, 6, 1, 9, 0)
WANTED, JUMPIT = "https://wanted.example.co.kr", "https://jumpit.saramin.example.com"


def _page(number, source, kind, url, html, crawl=1, final=None, at=None):
    return (number, crawl, source, kind, url, final or url, None, None, at or T + _dt.timedelta(hours=number), html)


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.CRAWL_PAGES)


def _wanted(title, blocks, link='<a href="/company/1"> Acme &amp; Co </a>'):
    spans = f"<span>{link}</span><span>Seoul</span><span>IT</span><span> junior </span>"
    return f"<body><header>{spans}</header><h1>{title}</h1>{blocks}</body>"


def test_wanted_postings_take_the_latest_accepted_capture(spark):
    third = "<article><span>until</span><span>2024.08.27 23:59</span></article>"
    rows = [
        _page(1, "new_wanted", "detail", f"{WANTED}/wd/1", _wanted("old", third)),
        _page(2, "new_wanted", "detail", f"{WANTED}/wd/1", _wanted(" new ", third)),
        _page(3, "new_wanted", "detail", f"{WANTED}/wd/1", "<p>no heading</p>"),
        _page(4, "new_wanted", "detail", f"{WANTED}/wd/1", None),
        # The third child has a blank last span, so the fourth counts.
        _page(5, "new_wanted", "detail", f"{WANTED}/wd/2",
              _wanted("b", "<article><span> </span></article><article><span>always</span></article>", link="none")),
        _page(6, "new_wanted", "detail", f"{WANTED}/wd/3", _wanted("gone", third), final=f"{WANTED}/error/404"),
    ]
    rows.append(rows[1])  # a replayed copy
    got = {r.url: r for r in CP.wanted_postings(_pages(spark, rows)).collect()}
    assert set(got) == {f"{WANTED}/wd/1", f"{WANTED}/wd/2"}
    first, second = got[f"{WANTED}/wd/1"], got[f"{WANTED}/wd/2"]
    assert (first.job_title, first.company_name, first.career, first.deadline, first.company_url) == (
        "new", "Acme & Co", "junior", "2024-08-27", f"{WANTED}/company/1"
    )
    assert (second.company_name, second.company_url, second.deadline) == (None, None, "always")


def test_fetch_plan_lists_linked_pages_without_html(spark):
    listing = (
        '<a href="/position/1">a</a><a href="/position/2">b</a><a href="/position/3?a=1&amp;b=2">c</a><a>none</a>'
        "<script>var x = '<a href=\"/position/9\">';</script>"
    )
    detail = '<h1>t</h1><a href="/company/7">x</a><a href="/about">y</a><iframe src="/body/1"></iframe>'
    rows = [
        _page(1, "jumpit", "listing", f"{JUMPIT}/positions", listing),
        _page(2, "jumpit", "detail", f"{JUMPIT}/position/1", detail),
        _page(3, "jumpit", "detail", f"{JUMPIT}/position/2", None),
        _page(4, "jumpit", "detail", f"{JUMPIT}/position/2", None),
        # Rejected pages link to nothing and are not fetched again.
        _page(5, "jumpit", "detail", f"{JUMPIT}/position/4", '<a href="/company/8">no heading</a>'),
        _page(6, "incruit", "listing", "https://job.incruit.example.com/list",
              '<a href="/jobdb_info/jobpost.asp?job=1">a</a><a href="/help">b</a>'),
    ]
    rows += [rows[2], rows[0]]  # replayed copies
    got = sorted(tuple(r) for r in CP.plan_page_fetches(_pages(spark, rows)).collect())
    at = [T + _dt.timedelta(hours=n) for n in range(7)]
    assert got == sorted([
        ("jumpit", "detail", f"{JUMPIT}/position/2", 2, at[1]),
        ("jumpit", "detail", f"{JUMPIT}/position/3?a=1&b=2", 0, at[1]),
        ("jumpit", "company", f"{JUMPIT}/company/7", 0, at[2]),
        ("jumpit", "body", f"{JUMPIT}/body/1", 0, at[2]),
        ("incruit", "detail", "https://job.incruit.example.com/jobdb_info/jobpost.asp?job=1", 0, at[6]),
    ])
    assert CP.plan_page_fetches(_pages(spark, [])).count() == 0


def _crawls():
    """Three crawls of two postings; the second crawl lacks one company page and holds a rejected page."""
    rows, number = [], 0
    for crawl in (1, 2, 3):
        for k in (1, 2):
            number += 1
            html = (
                f'<h1>job {k} of crawl {crawl}</h1><a class="name" href="/company/{k}">c{k}</a>'
                "<dl><dt>경력</dt><dd>신입</dd><dt>마감일</dt><dd> 상시 </dd><dt>경력</dt><dd>any</dd></dl>"
            )
            rows.append(_page(number, "jumpit", "detail", f"{JUMPIT}/position/{k}", html, crawl))
            if (crawl, k) != (3, 2):
                number += 1
                facts = f"<h1>c</h1><div>업력\n{crawl}년\n직원수\n{k}명 (now)\n</div>"
                rows.append(_page(number, "jumpit", "company", f"{JUMPIT}/company/{k}", facts, crawl))
    rows.append(_page(50, "jumpit", "detail", f"{JUMPIT}/position/3", "<p>empty</p>", 3))
    rows.append(_page(51, "saramin", "detail", "https://saramin.example.com/1", "<h1>other board</h1>", 3))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_result_does_not_depend_on_order_split_or_replays(spark, seed):
    chance = random.Random(seed)
    rows = _crawls()
    rows += chance.sample(rows, 4)  # replayed copies
    chance.shuffle(rows)
    work = tempfile.mkdtemp(prefix="captures-")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    half = len(rows) // 2
    for name, part in (("a", rows[: half // 2]), ("b", rows[half // 2 : half])):
        _pages(spark, part).coalesce(1).write.parquet(os.path.join(landing, name))
    stream_jumpit_captures(spark, landing + "/*", table, files_per_batch=1)
    _pages(spark, rows[half:]).coalesce(1).write.parquet(os.path.join(landing, "c"))
    for _ in range(2):  # the second run finds nothing new
        out = stream_jumpit_captures(spark, landing + "/*", table, files_per_batch=1)
        got = sorted((r.recruit_url[-1], r.job_title, r.career, r.deadline, r.history, r.employee_count, r.keywords)
                     for r in out.collect())
        # Posting 2 keeps its second crawl, since the third did not capture its company page.
        assert got == [("1", "job 1 of crawl 3", "any", "상시", "3년", "1명", None),
                       ("2", "job 2 of crawl 2", "any", "상시", "2년", "2명", None)]
    rejected = read_parts(spark, f"{table}/quarantine").select("capture_id", "reason").distinct().collect()
    assert [tuple(r) for r in rejected] == [(50, "missing_title")]
