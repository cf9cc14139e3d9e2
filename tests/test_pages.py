"""Page extraction and ingest on small captured pages built here.

The pages are made up for the tests: a few listing, detail, body and
company pages per board, including a failed capture, a not-found redirect
and a syndicated copy that must be quarantined.
"""

from __future__ import annotations

import datetime as _dt
import random

import pytest
from pyspark.sql import functions as F

from openroles import schemas
from openroles.operators import cleaning as C
from openroles.operators import extract as X
from openroles.operators import ingest as IG
from openroles.operators.extract import dom_pass
from openroles.operators.pages import listing_cards, take_while_fresh

PAGES = (
    "crawl_id bigint, source string, kind string, url string, final_url string, category_code int, "
    "page_no int, captured_at timestamp_ntz, html string"
)
T0 = _dt.datetime(2024, 9, 1, 10, 0, 0)

SARAMIN_DETAIL = (
    '<html><body><h1 class="tit_job">Data Engineer &amp; Analyst</h1><a class="company" href="/company/7">Acme Data</a>'
    '<div class="col"><dl><dt>경력</dt><dd>신입</dd><dt>학력</dt><dd>학력무관</dd></dl></div>'
    '<div class="col"><dl><dt>근무형태</dt><dd>정규직</dd><dt>근무지역</dt><dd>서울 강남구 지도</dd></dl></div>'
    '<div class="info_period"><dt>시작일</dt><dd>2024.09.01 09:00</dd><dt>마감일</dt><dd>2024.10.31 23:59</dd></div>'
    '<iframe id="iframe_content_0" src="/body/7"></iframe><script>var s = "<h1>x</h1>";</script></body></html>'
)
SARAMIN_LISTING = (
    '<html><body><div class="item_recruit"><h2 class="job_tit"><a href="/jobs/7">Data Engineer</a></h2>'
    '<div class="job_sector">Python\nSQL\n외</div></div></body></html>'
)
SARAMIN_BODY = '<html><body><div class="user_content">line one\nline two</div></body></html>'
SARAMIN_COMPANY = "<html><body><h1>Acme Data</h1><div>업력\n5년\n매출액\n120억원\n직원수\n80명\n대표주소\n서울 강남구\n</div></body></html>"
INCRUIT_DETAIL = (
    '<html><body><h1>백엔드 개발자</h1><div class="top-cnt"><a href="/company/9">베타 주식회사</a></div>'
    '<ul class="jc_list"><li><span>경력</span><div class="txt">신입</div></li>'
    '<li><span>고용형태</span><em class="bb">정규직</em></li><li><span>학력</span><div class="txt"> </div></li>'
    '<li><span>설립일</span><div class="txt">2001</div></li><li><span>복지</span><div class="txt">식대</div></li></ul>'
    "</body></html>"
)
WANTED_DETAIL = (
    "<html><body><header><span>감마랩</span><span>서울</span><span>IT</span><span>신입</span></header>"
    "<h1>ML Engineer</h1><article><h3>자격요건</h3><p>• Python\n• SQL</p></article>"
    "<article><span>마감일</span><span>2024.12.20 23:59</span></article></body></html>"
)
JUMPIT_DETAIL = (
    '<html><body><h1>Backend (신입)</h1><a class="name" href="/company/3">델타</a>'
    '<dl><dt>주요업무</dt><dd>API 개발</dd><dt>자격요건</dt><dd></dd><dt>경력</dt><dd>신입</dd>'
    "<dt>마감일</dt><dd>2024-11-30</dd></dl></body></html>"
)
JUMPIT_COMPANY = "<html><body><h1>델타</h1><div>업력\n3년\n직원수\n12명\n</div></body></html>"


def _pages(spark):
    s = "https://saramin.example.com"
    rows = [
        (1, "saramin", "listing", f"{s}/list?cat=2&page=1", f"{s}/list?cat=2&page=1", 2, 1, T0, SARAMIN_LISTING),
        (1, "saramin", "detail", f"{s}/jobs/7", f"{s}/jobs/7", None, None, T0, SARAMIN_DETAIL),
        # A replayed capture of the same page.
        (1, "saramin", "detail", f"{s}/jobs/7", f"{s}/jobs/7", None, None, T0, SARAMIN_DETAIL),
        (1, "saramin", "body", f"{s}/body/7", f"{s}/body/7", None, None, T0, SARAMIN_BODY),
        (1, "saramin", "company", f"{s}/company/7", f"{s}/company/7", None, None, T0, SARAMIN_COMPANY),
        (1, "saramin", "detail", f"{s}/jobs/8", f"{s}/error/404", None, None, T0, SARAMIN_DETAIL),
        (1, "saramin", "detail", f"{s}/jobs/9", f"{s}/jobs/9", None, None, T0, None),
        (1, "saramin", "detail", f"{s}/jobs/10", f"{s}/jobs/10", None, None, T0,
         '<html><body><div class="meta">타 사이트에서 제공된 공고입니다.</div><h1>copy</h1></body></html>'),
        (1, "incruit", "detail", "https://job.incruit.example.com/jobdb_info/jobpost.asp?job=9",
         "https://job.incruit.example.com/jobdb_info/jobpost.asp?job=9", None, None, T0, INCRUIT_DETAIL),
        (1, "new_wanted", "detail", "https://wanted.example.co.kr/wd/5", "https://wanted.example.co.kr/wd/5",
         None, None, T0, WANTED_DETAIL),
        (1, "jumpit", "detail", "https://jumpit.saramin.example.com/position/3",
         "https://jumpit.saramin.example.com/position/3", None, None, T0, JUMPIT_DETAIL),
        (1, "jumpit", "company", "https://jumpit.saramin.example.com/company/3",
         "https://jumpit.saramin.example.com/company/3", None, None, T0, JUMPIT_COMPANY),
    ]
    return spark.createDataFrame(rows, PAGES)


def _by_source(df):
    return {r["source"]: r for r in df.collect()}


def test_detail_fields_per_board(spark):
    details = IG.extract_detail_fields(IG.accepted_details(_pages(spark)))
    got = _by_source(details)
    assert details.count() == 5  # the replayed saramin page stays; 404, failed and syndicated pages do not
    sa = got["saramin"]
    assert sa["title"] == "Data Engineer & Analyst"
    assert (sa["experience"], sa["education"], sa["job_type"], sa["location"]) == ("신입", "학력무관", "정규직", "서울 강남구")
    assert sa["period_deadline"] == "2024-10-31"
    assert sa["body_link"] == "https://saramin.example.com/body/7"
    inc = got["incruit"]
    assert inc["company"] == "베타 주식회사"
    assert inc["attrs"] == {"경력": "신입", "고용형태": "정규직", "설립일": "2001", "복지": "식대"}
    wa = got["new_wanted"]
    assert wa["wanted_career"] == "신입" and wa["wanted_deadline"] == "2024-12-20"
    assert wa["requirements"] == [" Python", " SQL"]
    ju = got["jumpit"]
    assert ju["attrs"]["자격요건"] == "" and ju["attrs"]["주요업무"] == "API 개발"


def _held_memory(source, root):
    import tracemalloc

    tracemalloc.start()  # counts from the first page on
    return {"held": tracemalloc.get_traced_memory()[0], "text": root.text() + "."}


def test_workers_hold_few_pages_at_once(spark):
    pages = spark.range(800, numPartitions=1).selectExpr("id", "'saramin' source", "if(id = 5, null, concat('<p>', id, repeat(' word', 4000))) html")
    rows = X.read_pages(pages, _held_memory, "held long, text string").collect()
    assert [r.id for r in rows] == list(range(800)) and rows[5].text is None
    assert all(r.text == f"{r.id}{' word' * 4000}." for r in rows if r.id != 5)
    assert max(r.held or 0 for r in rows) < 6_000_000  # all texts take 16 MB


def test_ingest_merges_extracted_rows(spark):
    pages = _pages(spark)
    target = spark.createDataFrame([], schemas.TABLES["saramin"])
    merged = IG.ingest_board(spark, pages, target, "saramin", _dt.date(2024, 9, 15), C.job_category_labels(spark))
    rows = merged.collect()
    assert len(rows) == 1  # the replayed capture merges into one posting
    r = rows[0]
    assert r["seq"] == 1 and r["recruit_url"] == "https://saramin.example.com/jobs/7"
    assert r["job_cat"] == "IT·개발·데이터" and r["keywords"] == "Python|SQL"
    assert r["description_text"] == "line one\nline two"
    assert r["deadline"] == "2024-10-31" and r["crawling_time"] == T0
    again = IG.ingest_board(spark, pages, merged, "saramin", _dt.date(2024, 9, 15), C.job_category_labels(spark))
    assert again.count() == 1  # a second run with the same pages adds nothing


def test_jumpit_rows_need_a_company_page(spark):
    pages = _pages(spark)
    target = spark.createDataFrame([], schemas.TABLES["jumpit"])
    merged = IG.ingest_board(spark, pages, target, "jumpit", _dt.date(2024, 9, 15), C.job_category_labels(spark))
    rows = merged.collect()
    assert [(r["job_title"], r["career"], r["history"], r["employee_count"]) for r in rows] == [
        ("Backend (신입)", "신입", "3년", "12명")
    ]


@pytest.mark.parametrize("has_slots", [True, False])
def test_wanted_address_and_industry_come_from_the_company_page(spark, has_slots):
    linked = F.replace("html", F.lit("감마랩"), F.lit("<a href='/company/5'>감마랩</a>"))
    pages = _pages(spark).filter("source = 'new_wanted'").withColumn("html", linked)
    details = IG.extract_board_postings(pages, "new_wanted").collect()
    link = details[0].company_link if has_slots else "https://wanted.example.co.kr/company/none"
    profile = [(link, "Slot street 1", "Software", "3년", "10억", "3천", "12명")]
    profiles = spark.createDataFrame(
        profile, "company_url string, address string, industry string, history string, revenue string, salary string, employee_count string"
    )
    target = spark.createDataFrame([], schemas.TABLES["new_wanted"])
    merged = IG.ingest_board(spark, pages, target, "new_wanted", _dt.date(2024, 9, 15), C.job_category_labels(spark), profiles=profiles)
    row, spans = merged.first(), details[0].header_spans
    assert (row.address, row.industry) == (("Slot street 1", "Software") if has_slots else (spans[1], spans[2]))


def test_listing_cards_carry_sector_text(spark):
    cards = listing_cards(dom_pass(_pages(spark), "listing")).collect()
    assert [(c["link"], c["sector_text"]) for c in cards] == [("https://saramin.example.com/jobs/7", "Python\nSQL\n외")]


CARDS = "crawl_id bigint, category_code int, page_no int, pos int, page_url string, captured_at timestamp_ntz, age_text string"
CARDS_COLS = ["crawl_id", "category_code", "page_no", "pos", "page_url", "captured_at", "age_text"]


def _brute_fresh(rows, max_age):
    import re

    def age(t):
        m = re.search(r"([0-9]+)\s*일", t or "")
        return int(m.group(1)) if m else 0

    groups: dict = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: (r[2] is None, r[2] or 0, r[3], r[4], r[5]))
        for r in members:
            if age(r[6]) > max_age:
                break
            out.append(r)
    return out


def test_take_while_fresh_matches_a_loop(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        page = rnd.choice([1, 2, 3, None])
        rows.append((rnd.choice([1, 2]), rnd.choice([3, 4]), page, i, f"p{page}", T0,
                     rnd.choice(["1일 전", "3시간 전", "12일 전", None, "9 일 전", "30일 전", "2일 전"])))
    out = take_while_fresh(spark.createDataFrame(rows, CARDS), 10)
    got = sorted(tuple(r[:7]) for r in out.select(*CARDS_COLS).collect())
    assert got == sorted(_brute_fresh(rows, 10))



def test_stored_counts_per_listing_page(spark):
    from openroles.operators.pages import stored_counts

    cards = listing_cards(dom_pass(_pages(spark), "listing"))
    stored = spark.createDataFrame(
        [("saramin", "https://saramin.example.com/jobs/7"), ("saramin", "https://saramin.example.com/jobs/7"),
         ("incruit", "https://saramin.example.com/jobs/8")],
        "source string, url string",
    )
    rows = [tuple(r) for r in stored_counts(cards, stored).collect()]
    assert rows == [(1, "saramin", 1, 1, 1, 1, 1)]


def test_crawl_funnel_counts_each_step(spark):
    stored = spark.createDataFrame([("saramin", "https://saramin.example.com/jobs/7")], "source string, url string")
    got = {(r.source): (r.listing_cards, r.detail_pages, r.accepted, r.stored)
           for r in IG.crawl_funnel(_pages(spark), stored).collect()}
    # saramin: one card; five detail captures, of which the two copies of jobs/7 pass and are stored.
    assert got["saramin"] == (1, 5, 2, 2)
    assert got["incruit"] == (0, 1, 1, 0) and got["jumpit"] == (0, 1, 1, 0)
