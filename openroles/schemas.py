"""Declared schemas of every stored table.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
I = IntegerType()
TS = TimestampNTZType()
ARR = ArrayType(StringType())


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SARAMIN = _struct(
    ("seq", L), ("job_cat", S), ("job_title", S), ("company_name", S), ("experience", S),
    ("education", S), ("job_type", S), ("salary", S), ("location", S), ("description_text", S),
    ("keywords", S), ("description_img", S), ("recruit_url", S), ("company_url", S),
    ("deadline", S), ("crawling_time", TS),
)

INCRUIT = _struct(
    ("seq", L), ("job_title", S), ("company", S), ("description_text", S), ("recruit_url", S),
    ("keywords", S), ("job_type", S), ("experience", S), ("location", S), ("education", S),
    ("salary", S), ("company_size", S), ("industry", S), ("address", S), ("company_url", S),
    ("benefits", S), ("deadline", S), ("created_at", TS), ("extra", MapType(S, S)),
)

NEW_WANTED = _struct(
    ("seq", L), ("date", TS), ("company_name", S), ("address", S), ("industry", S),
    ("history", S), ("career", S), ("job_title", S), ("keywords", ARR),
    ("preferred_qualifications", ARR), ("deadline", S), ("revenue", S),
    ("employee_count", S), ("salary", S), ("recruit_url", S),
)

JUMPIT = _struct(
    ("seq", L), ("date", TS), ("company_name", S), ("job_title", S), ("keywords", S),
    ("qualifications", S), ("preferred_qualifications", S), ("tech_stack", ARR),
    ("career", S), ("education", S), ("salary", S), ("deadline", S), ("revenue", S),
    ("operating_profit", S), ("employee_count", S), ("history", S), ("address", S),
    ("company_url", S), ("recruit_url", S),
)

PAGE_SNAPSHOTS = _struct(
    ("crawl_id", L), ("source", S), ("kind", S), ("url", S), ("final_url", S),
    ("category_code", I), ("page_no", I), ("captured_at", TS), ("html", S),
)

# Whole crawls of linked pages; a repeated capture_id is a replayed copy.
CRAWL_PAGES = _struct(("capture_id", L), *((f.name, f.dataType) for f in PAGE_SNAPSHOTS.fields))

POSTING_STATUS = _struct(("url", S), ("button_text", S), ("fetch_ok", BooleanType()))

# Dated probes of apply buttons.
APPLY_CHECKS = _struct(
    ("check_id", L), ("url", S), ("checked_at", TS), ("button_text", S), ("fetch_ok", BooleanType()),
)

COMPANY_CELLS = _struct(("company_url", S), ("section", I), ("item", I), ("value", S))

# Companies as the boards list them; the registration number is known for some.
COMPANY_RECORDS = _struct(("record_id", L), ("source", S), ("name", S), ("address", S), ("phone", S), ("reg_no", S))

COURSES = _struct(("no", I), ("subject", S), ("start_date", S), ("end_date", S))

MEMBERS = _struct(
    ("member_id", L), ("name", S), ("email", S), ("role", S), ("status", S), ("cno", I),
    ("course_nos", S), ("send_email", S),
)

OPTOUT_SHEET = _struct(("submitted_at", S), ("agreed", S), ("entry", S))

SEND_RUNS = _struct(("run_ts", S), ("data", MapType(S, MapType(S, ArrayType(ARR)))))

# Members' own searches and when each was last answered.
SAVED_SEARCHES = _struct(
    ("search_id", L), ("email", S), ("include_terms", ARR), ("stop_terms", ARR), ("last_alert_at", TS),
)

PROFILES = _struct(
    ("profile", S), ("profile_rank", I), ("aliases", ARR), ("include_terms", ARR),
    ("stop_terms", ARR),
)

TABLES: dict[str, StructType] = {
    "saramin": SARAMIN,
    "incruit": INCRUIT,
    "new_wanted": NEW_WANTED,
    "jumpit": JUMPIT,
    "page_snapshots": PAGE_SNAPSHOTS,
    "crawl_pages": CRAWL_PAGES,
    "apply_checks": APPLY_CHECKS,
    "posting_status": POSTING_STATUS,
    "company_cells": COMPANY_CELLS,
    "company_records": COMPANY_RECORDS,
    "courses": COURSES,
    "members": MEMBERS,
    "optout_sheet": OPTOUT_SHEET,
    "send_runs": SEND_RUNS,
    "profiles": PROFILES,
    "saved_searches": SAVED_SEARCHES,
}

# Canonical posting columns shared by all boards.
POSTING_COLUMNS = ("source", "seq", "company", "title", "url", "deadline", "experience", "crawled_at")

# Flattened send log.
SEND_LOG = _struct(
    ("run_ts", TS), ("profile", S), ("source", S), ("company", S), ("deadline", S),
    ("title", S), ("url", S), ("crawled_at", S),
)

# Board rows built from crawled jumpit pages.
JUMPIT_CAPTURES = _struct(
    ("recruit_url", S), ("date", TS), ("company_name", S), ("job_title", S), ("keywords", S), ("qualifications", S),
    ("preferred_qualifications", S), ("career", S), ("education", S), ("deadline", S), ("company_url", S),
    ("history", S), ("address", S), ("revenue", S), ("operating_profit", S), ("salary", S), ("employee_count", S),
)
