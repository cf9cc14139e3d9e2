"""Behaviour options and their defaults, on small made-up rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from openroles.functions.text import listing_deadline
from openroles.operators.selection import drop_already_sent


def test_listing_deadline_rolls_past_dates_into_next_year(spark):
    df = spark.createDataFrame([("~1.5 (월)",), ("~12.25 (수)",), ("~12.20",), ("상시",)], "d string")
    as_of = _dt.date(2024, 12, 20)
    plain = [r[0] for r in df.select(listing_deadline("d", as_of)).collect()]
    rolled = [r[0] for r in df.select(listing_deadline("d", as_of, roll_year=True)).collect()]
    assert plain == ["2024-01-05", "2024-12-25", "2024-12-20", "상시"]
    assert rolled == ["2025-01-05", "2024-12-25", "2024-12-20", "상시"]


def test_history_key_raw_or_normalised_company(spark):
    rows = spark.createDataFrame(
        [("PM", "Acme 주식회사", "Data Engineer"), ("PM", "Beta", "Data Engineer")],
        "profile string, company string, title string",
    )
    history = spark.createDataFrame(
        [("PM", "(주)Acme", "Data Engineer"), ("PM", None, "Data Engineer")],
        "profile string, company string, title string",
    )
    raw = sorted(r.company for r in drop_already_sent(rows, history).collect())
    keyed = sorted(r.company for r in drop_already_sent(rows, history, key="company_key").collect())
    assert raw == ["Acme 주식회사", "Beta"]
    assert keyed == ["Beta"]
