"""Ingest jobs over the stored tables keep the merge policies' promises."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from openroles.operators.reports import latest_per_url
from openroles.plans import jobs as J
from openroles.sources.tables import load


def _roots() -> list[str]:
    out = [data_root("sf0.001")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


JOBS = {
    "saramin": J.ingest_saramin_pages,
    "incruit": J.ingest_incruit_pages,
    "new_wanted": J.ingest_wanted_pages,
    "jumpit": J.ingest_jumpit_pages,
}


def _comparable(df, columns):
    """``df`` in ``columns`` order with map columns as JSON text, so set operations apply."""
    types = dict(df.dtypes)
    return df.select(*[F.to_json(c).alias(c) if types[c].startswith("map") else F.col(c) for c in columns])


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
@pytest.mark.parametrize("source", sorted(JOBS))
def test_ingest_keeps_policy(spark, root, source):
    stored = load(spark, root, source)
    cols = stored.columns
    top = stored.agg(F.max("seq")).first()[0] or 0
    merged = JOBS[source](spark, root)
    assert merged.columns == cols
    new = merged.filter(F.col("seq") > top)
    assert new.count() == new.select("seq").distinct().count()
    touched = new.select("recruit_url").distinct()
    if source == "saramin":
        # The first stored version wins: every stored row stays, and new rows bring new URLs only.
        assert _comparable(stored, cols).exceptAll(_comparable(merged, cols)).count() == 0
        assert new.join(stored, "recruit_url", "left_semi").count() == 0
    elif source == "incruit":
        # One row per URL; a URL the batch does not touch keeps its latest stored row.
        assert merged.count() == merged.select("recruit_url").distinct().count()
        latest = latest_per_url(stored.withColumnRenamed("recruit_url", "url").withColumn("source", F.lit("x")))
        latest = latest.drop("source").withColumnRenamed("url", "recruit_url")
        untouched = latest.join(touched, "recruit_url", "left_anti")
        assert _comparable(untouched, cols).exceptAll(_comparable(merged, cols)).count() == 0
    else:
        # Stored rows of URLs the batch does not touch stay as they were; the batch adds one row per URL.
        untouched = stored.join(touched, "recruit_url", "left_anti")
        assert _comparable(untouched, cols).exceptAll(_comparable(merged, cols)).count() == 0
        assert new.count() == touched.count()
