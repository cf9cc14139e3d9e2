"""Postings and links from whole crawls of captured pages.

A crawl's pages link to each other: listings to details, details to
description bodies and company pages. Each job here reads a page once and
takes only what it needs; all rules afterwards are native expressions. A
replayed copy of a capture never changes a result.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.config import BOARD_BY_SOURCE
from openroles.functions import dom
from openroles.functions.text import dotted_deadline
from openroles.operators.extract import absolute, company_facts, read_pages
from openroles.operators.merge import pick_per_key
from openroles.operators.pages import LINK_RULES, SYNDICATION_MARK, reject_reason

LATEST = ("captured_at", "capture_id")

# jumpit detail labels and the stored columns of their values.
JUMPIT_TEXTS = {
    "주요업무": "keywords",
    "자격요건": "qualifications",
    "우대사항": "preferred_qualifications",
    "경력": "career",
    "학력": "education",
    "마감일": "deadline",
}

FACTS = ("history", "address", "revenue", "operating_profit", "salary", "employee_count")


def _text(node: dom.Node | None) -> str | None:
    return None if node is None else node.raw_text().strip()


def heading(source: str, root: dom.Node) -> dict:
    """Whether a page has a heading, and its title."""
    h1 = root.find("h1")
    title = root.find(cls="tit_job") or h1
    return {"has_h1": h1 is not None, "title": None if title is None else title.text()}


HEADING_FIELDS = "has_h1 boolean, title string"


def _links(source: str, root: dom.Node) -> dict:
    anchors = [a.attrs["href"] for a in root.matching("a") if "href" in a.attrs]
    frames = [f.attrs["src"] for f in root.matching("iframe") if "src" in f.attrs]
    return {"has_h1": root.find("h1") is not None, "anchors": anchors, "frames": frames}


def _last_span(root: dom.Node, place: int) -> str | None:
    """Text of the last span of the article that is its parent's child number ``place``."""
    for article in root.matching("article"):
        siblings = (c for c in article.parent.children if isinstance(c, dom.Node))
        if next(islice(siblings, place - 1, None), None) is article:
            spans = article.find_all("span")
            return _text(spans[-1]) if spans else None
    return None


def _wanted(source: str, root: dom.Node) -> dict:
    h1, header = root.find("h1"), root.find("header")
    link = header.find("a") if header is not None else None
    spans = header.find_all("span") if header is not None else []
    return {
        "has_h1": h1 is not None,
        "job_title": _text(h1),
        "company_name": _text(link),
        "company_href": link.attrs.get("href") if link is not None else None,
        "career": _text(spans[3]) if len(spans) > 3 else None,
        "deadline": _last_span(root, 3) or _last_span(root, 4),
    }


def _jumpit(source: str, root: dom.Node) -> dict:
    h1, link = root.find("h1"), root.find("a", "name")
    pairs = zip(map(_text, root.matching("dt")), map(_text, root.matching("dd")), strict=False)
    found = dict(pairs)
    return {
        "has_h1": h1 is not None,
        "job_title": _text(h1),
        "company_name": _text(link),
        "company_href": link.attrs.get("href") if link is not None else None,
        **{column: found.get(label) for label, column in JUMPIT_TEXTS.items()},
    }


_POSTING = "has_h1 boolean, job_title string, company_name string, company_href string, "
_WANTED_FIELDS = _POSTING + "career string, deadline string"
_JUMPIT_FIELDS = _POSTING + ", ".join(f"{c} string" for c in JUMPIT_TEXTS.values())


def _early_reason(pages: DataFrame) -> DataFrame:
    """Adds the reject ``reason`` of each detail page as far as it is known without parsing."""
    html = F.col("html")
    flags = {
        "_h1": F.lit(True),
        "_no_html": html.isNull(),
        "_synd": F.coalesce(html.contains(SYNDICATION_MARK), F.lit(False)),
    }
    return pages.withColumns(flags).withColumn("reason", reject_reason("_h1")).drop(*flags)


def judged_details(pages: DataFrame, read, fields: str) -> DataFrame:
    """Detail pages with the fields that ``read`` gives and their reject ``reason`` (NULL when accepted).

    Pages rejected by their address or text are not parsed; their fields are NULL.
    """
    early = _early_reason(pages.filter(F.col("kind") == "detail"))
    rest = early.withColumn("html", F.when(F.col("reason").isNull(), F.col("html")))
    parsed = read_pages(rest, read, fields)
    untitled = F.when(~F.coalesce("has_h1", F.lit(False)), F.lit("missing_title"))
    return parsed.withColumn("reason", F.coalesce("reason", untitled)).drop("has_h1")


def _company_url(source: str) -> Column:
    return absolute("company_href", BOARD_BY_SOURCE[source].base_url)


def wanted_postings(pages: DataFrame) -> DataFrame:
    """One row per accepted new_wanted posting, from its latest capture, with the address of its company page."""
    mine = pages.filter(F.col("source") == "new_wanted").select(
        "capture_id", "source", "kind", "url", "final_url", "captured_at", "html"
    )
    accepted = judged_details(mine, _wanted, _WANTED_FIELDS).filter(F.col("reason").isNull())
    return pick_per_key(accepted, "url", list(LATEST)).select(
        "url", "captured_at", "company_name", "job_title", "career", dotted_deadline("deadline").alias("deadline"),
        _company_url("new_wanted").alias("company_url"),
    )


def judged_jumpit(pages: DataFrame) -> DataFrame:
    """jumpit detail captures with their texts and company address, and why a rejected one is rejected."""
    mine = pages.filter(F.col("source") == "jumpit")
    judged = judged_details(mine, _jumpit, _JUMPIT_FIELDS)
    return judged.withColumn("company_url", _company_url("jumpit")).drop("company_href")


def jumpit_companies(pages: DataFrame) -> DataFrame:
    """Facts of every captured jumpit company page."""
    mine = pages.filter((F.col("source") == "jumpit") & (F.col("kind") == "company") & F.col("html").isNotNull())
    mine = mine.select("capture_id", "crawl_id", "source", "url", "captured_at", "html")
    return company_facts(read_pages(mine, _page_text, "page_text string")).drop("page_text", "source")


def _page_text(source: str, root: dom.Node) -> dict:
    return {"page_text": root.raw_text()}


def merge_jumpit(details: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per posting: its latest accepted capture whose crawl also captured the company page.

    The company facts come from the latest capture of that page in the same
    crawl. ``capture_id`` tells the capture, so that rows of later runs can be compared with it.
    """
    facts = companies.groupBy("crawl_id", F.col("url").alias("company_url")).agg(
        F.max_by(F.struct(*FACTS), F.struct(*LATEST)).alias("facts")
    )
    stored = details.filter(F.col("reason").isNull()).join(facts, ["crawl_id", "company_url"])
    return pick_per_key(stored, "url", list(LATEST)).select(
        F.col("url").alias("recruit_url"), F.col("captured_at").alias("date"), "company_name", "job_title",
        *JUMPIT_TEXTS.values(), "company_url", *[F.col("facts")[c].alias(c) for c in FACTS], "capture_id",
    )


def page_links(pages: DataFrame) -> DataFrame:
    """What captured pages link to: their columns without the html, and ``links`` (kind and address).

    Listings link to details; details with a heading link to description
    bodies (frames) and company pages.
    """
    read = read_pages(pages, _links, "has_h1 boolean, anchors array<string>, frames array<string>")
    posting = F.lit("")  # what an address must contain to be a posting, by board
    for source, (needle, _) in LINK_RULES.items():
        posting = F.when(F.col("source") == source, F.lit(needle or "")).otherwise(posting)
    host = F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)

    def targets(hrefs: Column, kind: str) -> Column:
        def target(href: Column) -> Column:
            address = F.when(href.startswith("http"), href).otherwise(F.concat(F.lit("https://"), host, href))
            return F.struct(F.lit(kind).alias("kind"), address.alias("url"))

        return F.transform(hrefs, target)

    found = F.when(
        F.col("kind") == "listing", targets(F.filter("anchors", lambda h: h.contains(posting)), "detail")
    ).when(
        F.col("has_h1"),
        F.concat(
            targets(F.col("frames"), "body"),
            targets(F.filter("anchors", lambda h: h.startswith("/company/")), "company"),
        ),
    )
    return read.withColumn("links", found).drop("has_h1", "anchors", "frames")


def plan_page_fetches(pages: DataFrame) -> DataFrame:
    """Linked pages that were never captured with their html: ``source``, ``kind``, ``url``, ``attempts``, ``last_linked_at``.

    Links are reduced to one row per address before they meet the captures,
    so a page that everything links to is no hot key.
    """
    early = _early_reason(pages.filter(F.col("html").isNotNull()))
    linking = early.filter((F.col("kind") == "listing") | ((F.col("kind") == "detail") & F.col("reason").isNull()))
    read = page_links(linking.select("source", "kind", "url", "captured_at", "html"))
    links = read.select("source", "captured_at", F.explode("links").alias("to"))
    wanted = links.groupBy("source", "to.kind", "to.url").agg(F.max("captured_at").alias("last_linked_at"))
    tried = pages.groupBy("url").agg(
        F.count_distinct("capture_id").alias("attempts"), F.bool_or(F.col("html").isNotNull()).alias("held")
    )
    missing = wanted.join(tried, "url", "left").filter(~F.coalesce("held", F.lit(False)))
    return missing.select(
        "source", "kind", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_linked_at"
    )
