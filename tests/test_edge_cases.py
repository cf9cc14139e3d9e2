"""Edge cases of the cleaning, selection, merge and subscription rules.

Every input row is made up here to pin one rule: deadline texts, company
spellings, label lines, quota shapes, merge batches and member flags.
"""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from openroles.functions import text as T
from openroles.operators import cleaning as C
from openroles.operators import merge as MG
from openroles.operators import postings as P
from openroles.operators import selection as S
from openroles.operators.extract import company_facts
from openroles.operators.ingest import pivot_labelled_lines

AS_OF = _dt.date(2024, 10, 15)


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr("v").alias("o")).first()[0]


@pytest.mark.parametrize("text,want", [
    ("~10.7 (월)", "2024-10-07"), ("11시 마감", "2024-10-15"), ("상시 채용시", "채용시"), ("내일", None),
    ("~01.05", "2024-01-05"), ("~13.45", "2024-13-45"),
])
def test_listing_deadlines(spark, text, want):
    assert _one(spark, text, lambda c: T.listing_deadline(c, AS_OF)) == want


@pytest.mark.parametrize("block,want", [
    ("시작일\n2024.01.02 09:00\n마감일\n2024.10.16 23:59", "2024-10-16"),
    ("시작일\n2024.01.02 09:00\n마감일\n채용시", "채용시"),
    ("시작일\n2024.01.02 09:00\n마감일", "채용시 마감"),
])
def test_period_deadlines(spark, block, want):
    assert _one(spark, block, T.period_deadline) == want


@pytest.mark.parametrize("text,want", [("2024.10.16 23:59", "2024-10-16"), ("상시채용", "상시채용"), ("상시 채용", "상시")])
def test_dotted_deadlines(spark, text, want):
    assert _one(spark, text, T.dotted_deadline) == want


@pytest.mark.parametrize("text,want", [("3일 전", 3), ("5시간 전", 0), ("~10.06 (일)", 0)])
def test_posting_age(spark, text, want):
    assert _one(spark, text, T.posting_age) == want


@pytest.mark.parametrize("name,want", [("(주)가나", "가나"), ("가나 주식회사", "가나"), ("A 주식회사 B", "AB"), ("㈜가나", "㈜가나")])
def test_company_key(spark, name, want):
    assert _one(spark, name, T.company_key) == want


def test_category_tags(spark):
    assert _one(spark, "a,b,", T.category_tags) == "a, b"


def test_labelled_lines_take_the_next_line(spark):
    df = spark.createDataFrame([("근무지역\n서울 지도\n급여",)], "t string")
    row = pivot_labelled_lines(df, "t", {"근무지역": "location", "급여": "salary"}).first()
    assert (row["location"], row["salary"]) == ("서울", None)


def test_attribute_map_last_label_wins(spark):
    df = spark.createDataFrame([(["a", "b", "a", "c"], ["1", "2", "3"])], "l array<string>, v array<string>")
    assert df.select(C.attribute_map("l", "v")).first()[0] == {"a": "3", "b": "2"}


def test_requirement_bullets(spark):
    assert _one(spark, "자격요건\n• SQL\n• Java", T.requirement_bullets) == [" SQL", " Java"]


@pytest.mark.parametrize("start,want", [("2024-05-20", _dt.date(2024, 10, 5)), ("2024-10-31", _dt.date(2025, 3, 15))])
def test_shift_months_clamps_at_month_end(spark, start, want):
    assert _one(spark, start, lambda c: T.shift_months(c, 4.5)) == want


def test_jumpit_before_saramin_in_urls(spark):
    assert _one(spark, "https://jumpit.saramin.example.com/1", T.source_of_url) == "jumpit"


def test_company_facts_through_units(spark):
    df = spark.createDataFrame([("매출액\n12억원\n직원수\n30명\n업력\n5년",)], "page_text string")
    row = company_facts(df).first()
    assert (row["revenue"], row["employee_count"]) == ("12억원", "30명")


POSTINGS = "source string, seq bigint, company string, title string, url string, deadline string, " \
           "experience string, crawled_at timestamp_ntz"
T0 = _dt.datetime(2024, 10, 1, 12, 0)


def _posting(source, seq, company="Co", title="t", deadline="상시", hours=0, experience="신입"):
    return (source, seq, company, title, f"https://{source}.example.com/{seq}", deadline, experience,
            T0 - _dt.timedelta(hours=hours))


def test_open_deadlines(spark):
    rows = [_posting("saramin", i, deadline=d) for i, d in
            enumerate(["2024-10-15", "2024-10-16", "채용시", "채용시 마감"], start=1)]
    kept = sorted(r.seq for r in P.filter_open(spark.createDataFrame(rows, POSTINGS), AS_OF).collect())
    assert kept == [2, 4]


def test_keyword_and_stop_terms(spark):
    profiles = [P.Profile("BIGDATA", 1, ("SQL",), ("edi",)), P.Profile("FULLSTACK", 2, ("Java",), ("edi",))]
    rows = [_posting("saramin", 1, company="Acme", title="Java SQL"),
            _posting("saramin", 2, company="Media Co", title="Java SQL")]
    matched = P.exclude_stopwords(P.match_keywords(spark.createDataFrame(rows, POSTINGS), profiles), profiles)
    assert sorted((r.profile, r.seq) for r in matched.collect()) == [("BIGDATA", 1), ("FULLSTACK", 1)]


def test_consecutive_companies(spark):
    companies = ["A", "A", "B", "b", "A", None, "C", "D"]
    rows = [_posting("saramin", i, company=c, hours=i) for i, c in enumerate(companies, start=1)]
    kept = sorted(r.seq for r in P.drop_consecutive_company(spark.createDataFrame(rows, POSTINGS)).collect())
    assert kept == [3, 5, 8]


def test_dedup_prefers_board_rank_over_recency(spark):
    rows = [_posting("saramin", 1, hours=5), _posting("new_wanted", 2, hours=1)]
    df = spark.createDataFrame(rows, POSTINGS).withColumn("profile", F.lit("PM"))
    assert [r.source for r in S.dedup_postings(df).collect()] == ["saramin"]


@pytest.mark.parametrize("available,want", [((30, 2, 0, 9), (13, 2, 0, 5)), ((3, 30, 30, 30), (3, 5, 5, 5))])
def test_quota_with_backfill(spark, available, want):
    boards = ["saramin", "incruit", "new_wanted", "jumpit"]
    rows, seq = [], 0
    for board, n in zip(boards, available):
        for i in range(n):
            seq += 1
            rows.append(_posting(board, seq, company=f"c{seq}", hours=i))
    df = spark.createDataFrame(rows, POSTINGS).withColumn("profile", F.lit("PM"))
    picked = {r.source: r.n for r in S.select_with_backfill(df).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert tuple(picked.get(b, 0) for b in boards) == want


MERGE = "recruit_url string, seq bigint, job_title string, benefits string"


def test_merge_policies_on_one_key(spark):
    stored = spark.createDataFrame([("u", 1, "old", "meals")], MERGE)
    batch = spark.createDataFrame([("u", 2, "new", None)], MERGE)
    assert [r.job_title for r in MG.upsert_latest(stored, batch, "recruit_url").collect()] == ["new"]
    assert [r.job_title for r in MG.insert_if_absent(stored, batch, "recruit_url").collect()] == ["old"]
    merged = MG.upsert_columns(stored, batch.drop("benefits"), "recruit_url").first()
    assert (merged.job_title, merged.benefits) == ("new", "meals")


MEMBERS = "member_id bigint, name string, email string, role string, status string, cno int, " \
          "course_nos string, send_email string"


def test_company_slots_dash_counts_as_found(spark):
    from openroles.operators.pages import company_slots, resolve_company_profile

    # Made-up page cells: revenue blank in section 7, '-' in 8 and a value in 9; industry only in 9.
    cells = spark.createDataFrame(
        [("c", 7, 4, " "), ("c", 8, 4, "-"), ("c", 9, 4, "5억"), ("c", 9, 1, "IT")],
        "company_url string, section int, item int, value string",
    )
    slots = spark.createDataFrame(company_slots(), "field string, section int, item int, priority int")
    row = resolve_company_profile(cells, slots, ("industry", "revenue")).first()
    assert (row["industry"], row["revenue"]) == ("IT", None)


def test_closed_duplicate_removes_winner_but_rank_51_is_not_probed(spark):
    from openroles.operators import digest as D

    rows = [("PM", 1, "saramin", i, f"c{i}", f"t{i}", f"u{i}", "상시", T0 - _dt.timedelta(hours=i)) for i in range(1, 52)]
    rows.append(("PM", 1, "incruit", 100, "c1", "t1", "v1", "상시", T0 - _dt.timedelta(days=30)))
    candidates = spark.createDataFrame(
        rows, "profile string, profile_rank int, source string, seq bigint, company string, title string, "
              "url string, deadline string, crawled_at timestamp_ntz")
    # Made-up probes: the first 50 saramin postings are open; the incruit copy and the 51st are closed.
    probes = [(f"u{i}", "지원하기", True) for i in range(1, 51)] + [("v1", "접수마감", True), ("u51", "접수마감", True)]
    status = spark.createDataFrame(probes, "url string, button_text string, fetch_ok boolean")
    history = spark.createDataFrame([], "profile string, company string, title string")
    stages = D.digest_stages(candidates, status, history)
    kept = {r.company for r in stages.open_winners.collect()}
    assert "c1" not in kept and "c51" in kept and len(kept) == 50
