"""Extraction of captured pages: the DOM pass and what is built on it.

The DOM pass is one ``mapInArrow`` stage per page kind. It parses each
page once and emits raw strings and arrays only (links, card fields,
labelled pairs, block texts); every rule that cleans or interprets them is
a native expression applied afterwards. Pages are independent, so the pass
scales with the number of input partitions and never shuffles.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from openroles.config import COMPANY_FACTS
from openroles.functions import dom

PAGE_KEYS = ("crawl_id", "source", "kind", "url", "final_url", "category_code", "page_no", "captured_at")

CARD = "struct<href:string, tags:string, deadline_text:string, age_text:string, sector:string>"
LISTING_FIELDS = f"links array<string>, cards array<{CARD}>, cell_last_spans array<string>"
DETAIL_FIELDS = (
    "has_h1 boolean, title string, company string, company_href string, labels array<string>, "
    "label_values array<string>, cols_text string, period_text string, iframe_src string, "
    "header_spans array<string>, blocks array<struct<pos:int, tag:string, heading:string, text:string, "
    "last_span:string>>, tech_stack array<string>"
)
BODY_FIELDS = "inner_text string, outer_text string"
COMPANY_FIELDS = "page_text string"

#: Characters of html after which the fields read so far leave the Python worker.
PIECE_CHARS = 1_000_000


def _text_of(node: dom.Node | None) -> str | None:
    return None if node is None else node.text()


def _listing(source: str, root: dom.Node) -> dict:
    links = [a.attrs["href"] for a in root.find_all("a") if "href" in a.attrs]
    cards: list[dict] = []
    spans: list[str] = []
    if source == "incruit":
        for mid in root.find_all("div", "cell_mid"):
            a = mid.find("a")
            if a is None or "href" not in a.attrs:
                continue
            btm = mid.find("div", "cl_btm")
            last = None
            if mid.parent is not None:
                last = next((s for s in mid.parent.elements() if "cell_last" in s.classes), None)
            last_spans = [s.text() for s in last.find_all("span")] if last is not None else []
            cards.append({
                "href": a.attrs["href"],
                "tags": ", ".join(s.text() for s in btm.find_all("span")) if btm is not None else None,
                "deadline_text": last_spans[0] if last_spans else None,
                "age_text": last_spans[-1] if last_spans else None,
                "sector": None,
            })
        for last in root.find_all("div", "cell_last"):
            spans.extend(s.text() for s in last.find_all("span"))
    elif source == "saramin":
        for item in root.find_all("div", "item_recruit"):
            tit = item.find("h2", "job_tit")
            a = tit.find("a") if tit is not None else None
            if a is None or "href" not in a.attrs:
                continue
            cards.append({"href": a.attrs["href"], "tags": None, "deadline_text": None, "age_text": None,
                          "sector": _text_of(item.find("div", "job_sector"))})
    else:
        cards = [{"href": h, "tags": None, "deadline_text": None, "age_text": None, "sector": None} for h in links]
    return {"links": links, "cards": cards, "cell_last_spans": spans}


def _pairs(root: dom.Node, source: str) -> tuple[list[str], list[str]]:
    labels: list[str] = []
    values: list[str] = []
    if source == "incruit":
        for ul in root.find_all("ul", "jc_list") + root.find_all("ul", "jcinfo_list"):
            for li in ul.find_all("li"):
                lab = li.find("span")
                val = li.find("div", "txt") or li.find("em", "bb") or li.find("em") or li.find("a")
                if lab is not None:
                    labels.append(lab.text())
                    values.append(val.text() if val is not None else "")
    else:
        for dl in root.find_all("dl"):
            if source == "saramin" and dl.parent is not None and "info_period" in dl.parent.classes:
                continue
            labels.extend(dt.text() for dt in dl.find_all("dt"))
            values.extend(dd.text() for dd in dl.find_all("dd"))
    return labels, values


def _detail(source: str, root: dom.Node) -> dict:
    h1 = root.find("h1")
    title_node = root.find(cls="tit_job") or h1
    if source == "saramin":
        company = root.find("a", "company")
    elif source == "incruit":
        top = root.find("div", "top-cnt")
        company = top.find("a") if top is not None else None
    elif source == "jumpit":
        company = root.find("a", "name")
    else:
        head = root.find("header")
        company = head.find("span") if head is not None else None
    # Where the company is named by a box, its link is inside.
    link = company if company is None or company.tag == "a" else company.find("a")
    labels, values = _pairs(root, source)
    # Board-specific parts are emitted only for their board, so no page ships
    # text that its board's rules never read.
    saramin, wanted = source == "saramin", source == "new_wanted"
    cols = root.find_all("div", "col")[:2] if saramin else []
    period = root.find(cls="info_period") if saramin else None
    iframe = root.find("iframe")
    header = root.find("header") if wanted else None
    blocks = []
    if wanted:
        body = root.find("body") or root
        for i, el in enumerate(body.elements(), start=1):
            heading = el.find("h3")
            spans = el.find_all("span")
            para = el.find("p")
            blocks.append({
                "pos": i, "tag": el.tag, "heading": _text_of(heading),
                "text": _text_of(para) if para is not None else el.text(),
                "last_span": spans[-1].text() if spans else None,
            })
    stack = root.find(cls="tech_stack") if source == "jumpit" else None
    return {
        "has_h1": h1 is not None,
        "title": _text_of(title_node),
        "company": _text_of(company),
        "company_href": link.attrs.get("href") if link is not None else None,
        "labels": labels,
        "label_values": values,
        "cols_text": "\n".join(c.text() for c in cols) if cols else None,
        "period_text": _text_of(period),
        "iframe_src": iframe.attrs.get("src") if iframe is not None else None,
        "header_spans": [s.text() for s in header.find_all("span")] if header is not None else [],
        "blocks": blocks,
        "tech_stack": [x.text() for x in stack.find_all("li")] if stack is not None else [],
    }


def _body(source: str, root: dom.Node) -> dict:
    return {"inner_text": _text_of(root.find(cls="user_content")), "outer_text": _text_of(root.find("body") or root)}


def _company(source: str, root: dom.Node) -> dict:
    return {"page_text": root.raw_text()}


_PASSES = {
    "listing": (_listing, LISTING_FIELDS),
    "detail": (_detail, DETAIL_FIELDS),
    "body": (_body, BODY_FIELDS),
    "company": (_company, COMPANY_FIELDS),
}


def dom_pass(pages: DataFrame, kind: str, keep_empty: bool = False) -> DataFrame:
    """Parse each page of ``kind`` once and emit its raw fields.

    Every input column but ``html`` is carried through, so callers select
    what the pass needs first (Spark cannot prune columns through Python).
    Pages without html are dropped, or with ``keep_empty`` kept with NULL
    fields.
    """
    read, fields = _PASSES[kind]
    src = pages.filter(F.col("kind") == kind)
    if not keep_empty:
        src = src.filter(F.col("html").isNotNull())
    return read_pages(src, read, fields)


def read_pages(pages: DataFrame, read: Callable[[str, dom.Node], dict], fields: str) -> DataFrame:
    """Replace ``html`` by the ``fields`` that ``read`` takes from each parsed page; NULL html gives NULL fields.

    ``read`` gets the page's board and its element tree.
    """
    _ship_by_value(read)
    extra = _parse_datatype_string(fields)
    carried = [f for f in pages.schema.fields if f.name != "html"]
    out_schema = StructType(carried + list(extra.fields))
    keep = [f.name for f in carried]
    types = {f.name: to_arrow_type(f.dataType) for f in extra.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = pa.Table.from_batches([b])
            rows, size, start = [], 0, 0
            for i, (source, html) in enumerate(zip(b["source"], b["html"]), start=1):
                html = html.as_py()
                if html is None:
                    rows.append({})
                else:
                    tree = dom.parse(html)
                    rows.append(read(source.as_py(), tree))
                    dom.release(tree)
                    size += len(html)
                # What was read is passed on in small pieces, so a worker never holds the fields of a whole batch.
                if size >= PIECE_CHARS or i == len(b):
                    out = b.select(keep).slice(start, i - start)
                    for name, kind in types.items():
                        out = out.append_column(name, pa.array([r.get(name) for r in rows], type=kind))
                    yield from out.combine_chunks().to_batches()
                    rows, size, start = [], 0, i

    return pages.mapInArrow(run, out_schema)


def _ship_by_value(read: Callable) -> None:
    """Pickle the DOM pass code by value, so Python workers need not have this package installed."""
    for module in (sys.modules[__name__], dom, sys.modules[read.__module__]):
        cloudpickle.register_pickle_by_value(module)


def absolute(href: str, base: str) -> F.Column:
    """``href`` with ``base`` prefixed unless it already starts with http."""
    h = F.col(href)
    return F.when(h.startswith("http"), h).otherwise(F.concat(F.lit(base), h))


def company_facts(company_pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    """The line after each label in the page text: history, address, revenue, profit, salary, head count.

    Values stay as they stand; a label without a matching next line gives NULL.
    """
    out = company_pages
    for rule in COMPANY_FACTS:
        pattern = re.escape(rule.label) + rule.pattern
        value = F.nullif(F.regexp_extract(F.col(text_col), pattern, 1), F.lit(""))
        out = out.withColumn(rule.column, value)
    return out
