"""Main text of web pages by removing each site's templates.

Every element of a page is hashed with all it contains. Spark counts on how
many different pages of a host each hash occurs; what recurs on many is the
site's template (menus, banners, footers, link boxes) and is deleted. Parts
whose markup names them as something else than the article (navigation,
adverts, forms, comments and the like) go even if they are unique.

Only whole boxes can be templates: a paragraph, heading, list item or table row
by itself never is one, however many pages have it, and inside an article only
boxes of several links are. Near copies of a page count as one page. The main
heading of an article stays even in a header.

Edge cases: NULL html and pages without text give an empty text; a repeated
page gives the same text each time and counts once for the templates; very
long and deeply nested or unclosed pages are read whole, without recursion. A
page without a host shares its templates with other such pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.llm.simhash import fingerprint, fingerprint_groups
from openroles.session import materialize

#: An element is a template if it recurs on so many different pages of its host,
LEAST_PAGES = 5
#: and on this share of them.
LEAST_SHARE = 0.01
#: Stands for the page itself among its elements.
PAGE = 0

_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_BOXES = frozenset(
    "div section ul ol dl table li dt dd tr figure figcaption address details summary fieldset hr center".split()
)
_ROOTS = frozenset(("article", "main"))
_NOT_TEXT = frozenset(
    "head title script style noscript template nav header footer aside form iframe object svg canvas audio video "
    "button select textarea label dialog menu".split()
)
_BLOCKS = _PROSE | _BOXES | _ROOTS | _NOT_TEXT | {"body", "html"}
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a list, table or box, which are no templates by themselves.
_PARTS = frozenset("li dt dd tr figcaption address summary hr center".split())
#: Inside an article, a box of fewer links is taken for references.
LEAST_LINKS = 3
#: Words that mark an element as something else than the article if its class, id or role is made of them and of layout words.
_NAMES = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored promo banner cookie cookies consent notice sidebar comment "
    "comments disqus newsletter subscribe share sharing social related breadcrumb breadcrumbs menu nav navbar "
    "navigation footer header popup modal overlay widget".split()
)
_LAYOUT = frozenset(
    "area bar block bottom box button buttons col column container content counter default desktop fixed global group "
    "inline inner item items label large left link links list lists main mobile notes outer page panel post posts "
    "primary right row secondary section site slot small sticky text title top unit wrap wrapper".split()
)
#: A start tag ends these open elements of the same list.
_ENDS = {
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr",)),
}
_LISTS = frozenset("ul ol dl table".split())
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_MASK = (1 << 64) - 1


def _marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a whole name in class, id or role says that an element is something else than the article."""
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            for name in value.lower().split():
                words = set(_WORDS.findall(name))
                if words & _NAMES and words <= _NAMES | _LAYOUT:
                    return True
    return False


class _Element:
    __slots__ = ("tag", "hidden", "inside", "hash", "text", "linked", "links", "number", "titled")

    def __init__(self, tag: str, hidden: bool, inside: bool, number: int, titled: bool):
        self.tag, self.hidden, self.inside, self.number = tag, hidden, inside, number
        #: In the header of an article, which is hidden but for the article's main heading.
        self.titled = titled
        self.hash = self.text = self.linked = self.links = 0


class PageReader(HTMLParser):
    """Splits a page into text blocks and hashes its elements, without recursion."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def read(self, html: str) -> PageReader:
        """Fills ``blocks`` (text, in the article, enclosing element numbers) and ``hashes`` by element number."""
        self.reset()
        self.stack = [_Element("", False, False, -1, False)]
        self.open_tags: dict[str, int] = {}
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.prose: list[str] = []
        self.hashes: dict[int, int] = {}
        self.parts: list[str] = []
        self.links = self.count = 0
        self.feed(html)
        self.close()
        self._flush()
        while len(self.stack) > 1:
            self._pop()
        return self

    def _flush(self) -> None:
        from xxhash import xxh64_intdigest

        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            top = self.stack[-1]
            top.hash = (top.hash * 31 + xxh64_intdigest(text)) & _MASK
            if not top.hidden:
                self.blocks.append((text, top.inside, [e.number for e in self.stack if e.number >= 0]))
                if top.tag in _PROSE:
                    self.prose.append(text)

    def _pop(self) -> None:
        from xxhash import xxh64_intdigest

        done = self.stack.pop()
        self.open_tags[done.tag] -= 1
        own = (done.hash * 31 + xxh64_intdigest(done.tag)) & _MASK
        above = self.stack[-1]
        above.hash = (above.hash * 31 + own) & _MASK
        above.text += done.text
        above.linked += done.linked
        above.links += done.links
        # Parts of a box that goes anyway need no hash, and inside the article only boxes made of links can be templates.
        linked = done.links >= LEAST_LINKS and 2 * done.linked > done.text
        if done.number >= 0 and not above.hidden and (not done.inside or done.hidden or linked):
            self.hashes[done.number] = own - (1 << 64) if own >> 63 else own

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
            self.stack[-1].links += 1
        if tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag not in _BLOCKS:
            return
        self._flush()
        if tag in _EMPTY:
            return
        if self.open_tags.get("p"):
            self._close_to("p", _BOXES | _ROOTS)
        if tag in _ENDS:
            for other in _ENDS[tag]:
                if self.open_tags.get(other):
                    self._close_to(other, _LISTS)
        above = self.stack[-1]
        hidden = above.hidden or tag in _NOT_TEXT
        if not hidden and (tag in _BOXES or tag in _PROSE or (tag in _ROOTS and above.inside)):
            # An article inside the article is a reader's comment or a teaser if it is named so.
            hidden = _marked(attrs)
        titled = above.titled or (tag == "header" and above.inside and not above.hidden)
        if tag == "h1" and above.titled:
            hidden = _marked(attrs)
        whole = tag in ("html", "body", "head") or tag in _ROOTS or tag in _PROSE or tag in _PARTS
        number = -1 if whole else self.count
        self.count += 1
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        # An article's own header is never a template either, since its main heading stays.
        number = -1 if tag == "header" and titled else number
        self.stack.append(_Element(tag, hidden, above.inside or tag in _ROOTS, number, titled))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in _BLOCKS and tag not in _EMPTY:
            self._flush()
            if self.open_tags.get(tag):
                self._close_to(tag, frozenset())

    def _close_to(self, tag: str, stop: frozenset[str]) -> None:
        """Closes open elements up to the last ``tag``, unless one of ``stop`` lies between."""
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag == tag:
                while len(self.stack) > k:
                    self._pop()
                return
            if self.stack[k].tag in stop:
                return

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        size = len(data) - data.count(" ")
        top.text += size
        if self.links:
            top.linked += size
        self.parts.append(data)


def _main_blocks(page: PageReader) -> list[tuple[str, bool, list[int]]]:
    """The blocks of the article, or all blocks of a page that marks none."""
    inside = [b for b in page.blocks if b[1]]
    return inside or page.blocks


def _own_text(page: PageReader) -> str:
    """What tells a page from others: its article, else its prose, else all its text."""
    inside = [b[0] for b in page.blocks if b[1]]
    return "\n".join(inside or page.prose or [b[0] for b in page.blocks])


def _element_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each different element hash of a page, and one for the page itself."""
    reader = PageReader()
    for frame in frames:
        rows = []
        for key, host, html in zip(frame["key"], frame["host"], frame["html"], strict=True):
            page = reader.read(html)
            own = fingerprint(_own_text(page))
            fp = own - (1 << 64) if own >> 63 else own
            rows += [(key, host, fp, h) for h in {PAGE, *page.hashes.values()}]
        yield pd.DataFrame(rows, columns=["key", "host", "fp", "element"])


def _block_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The main text blocks of every page with the hashes of the elements around them."""
    reader = PageReader()
    for frame in frames:
        blocks = []
        for html in frame["html"]:
            page = reader.read(html)
            blocks.append(
                [
                    {"text": text, "within": [page.hashes[n] for n in around if n in page.hashes]}
                    for text, _, around in _main_blocks(page)
                ]
            )
        yield frame.drop(columns=["html"]).assign(blocks=blocks)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_pages: int = LEAST_PAGES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text``, ``n_chars``, ``n_templates``.

    Blocks stand in page order, joined by line feeds. ``n_templates`` counts the
    page's elements that are templates of its host.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.xxhash64(F.col(id_col), html).alias("key"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit("")).alias("host"),
        html.alias("html"),
    )
    elements = rows.select("key", "host", "html").mapInPandas(
        _element_rows, "key long, host string, fp long, element long"
    )
    elements = materialize(elements, pages.sparkSession, "page-elements")
    # Near copies of a page count once.
    groups = materialize(fingerprint_groups(elements.filter(F.col("element") == PAGE)), pages.sparkSession, "page-groups")
    counts = (
        elements.select("host", "element", "fp").distinct().join(groups, "fp")
        .select("host", "element", "group").distinct()
        .groupBy("host", "element").count().filter(F.col("count") >= least_pages)
    )
    counts = materialize(counts, pages.sparkSession, "element-counts")
    hosts = counts.filter(F.col("element") == PAGE).select("host", F.col("count").alias("pages"))
    templates = (
        counts.filter(F.col("element") != PAGE).join(hosts, "host")
        .filter(F.col("count") >= least_share * F.col("pages")).select("host", "element")
    )
    found = elements.join(templates, ["host", "element"]).groupBy("key").agg(F.collect_set("element").alias("removed"))
    blocks = rows.select("key", "id", "url", "html").mapInPandas(
        _block_rows, f"key long, id {rows.schema['id'].dataType.simpleString()}, url string, "
        "blocks array<struct<text: string, within: array<long>>>",
    )
    joined = blocks.join(found, "key", "left")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["within"], "removed"), F.lit(False)))
    out = joined.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col),
        F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_templates"),
    )
    return out.select(id_col, url_col, "text", F.length("text").cast("long").alias("n_chars"), "n_templates")
