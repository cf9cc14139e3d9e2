"""The DOM pass on messy web pages: every page comes back, script text is not markup, entities decode."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from openroles.operators.extract import dom_pass

HIDDEN = re.compile(r"<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", re.S | re.I)
HREF = re.compile(r"<a\s[^>]*href=\"([^\"]*)\"", re.I)
H1 = re.compile(r"<h1[\s>]", re.I)


def _captures(spark, kind):
    pages = spark.read.parquet(f"{data_root('sf0.01')}/pages.parquet")
    return pages.select(
        F.col("page_id").cast("bigint").alias("crawl_id"), F.lit("jumpit").alias("source"), F.lit(kind).alias("kind"),
        "url", F.col("url").alias("final_url"), F.lit(None).cast("int").alias("category_code"),
        F.lit(None).cast("int").alias("page_no"), F.lit(None).cast("timestamp_ntz").alias("captured_at"), "html",
    )


@pytest.fixture(scope="module")
def raw(spark):
    return {r.page_id: r.html for r in spark.read.parquet(f"{data_root('sf0.01')}/pages.parquet").collect()}


def test_links_skip_script_text_and_decode_entities(spark, raw):
    out = {r.crawl_id: r.links for r in dom_pass(_captures(spark, "listing"), "listing").collect()}
    assert out.keys() == raw.keys()
    for page_id, text in raw.items():
        want = [html.unescape(h) for h in HREF.findall(HIDDEN.sub("", text))]
        assert out[page_id] == want, page_id


def test_titles_found_outside_scripts(spark, raw):
    out = {r.crawl_id: (r.has_h1, r.title) for r in dom_pass(_captures(spark, "detail"), "detail").collect()}
    assert out.keys() == raw.keys()
    for page_id, text in raw.items():
        has_h1, title = out[page_id]
        assert has_h1 == bool(H1.search(HIDDEN.sub("", text))), page_id
        assert (title is not None) == has_h1
        assert title is None or "<" not in title


def test_unclosed_and_deep_markup_is_read_whole():
    from openroles.functions.dom import parse

    items = "".join(f"<li>item {i}" for i in range(5000))
    assert parse(f"<body><ul>{items}</ul>").text().split("\n") == [f"item {i}" for i in range(5000)]
    assert parse("<div>" * 5000 + "deep").text() == "deep"
    terms = parse("<dl><dt>경력<dd>신입<dt>학력<dd>대졸</dl>")
    assert [t.text() for t in terms.find_all("dt")] == ["경력", "학력"]
    assert [t.text() for t in terms.find_all("dd")] == ["신입", "대졸"]
    rows = parse("<table><tr><td>a<td><table><tr><td>inner</table><tr><td>b</table>")
    assert [len(r.elements()) for r in rows.find_all("tr")] == [2, 1, 1]
