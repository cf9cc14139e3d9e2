"""Reports without an exact SQL statement, checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from openroles.functions.text import company_key
from openroles.plans import jobs as J


def test_approx_daily_companies_close_to_exact(spark, root_mid):
    approx = {(r.source, r.day): r.companies for r in J.approx_daily_companies(spark, root_mid).collect()}
    postings = J.union_boards(spark, root_mid)
    exact = {
        (r.source, r.day): r.n
        for r in postings.groupBy("source", F.to_date("crawled_at").alias("day"))
        .agg(F.count_distinct(company_key("company")).alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
