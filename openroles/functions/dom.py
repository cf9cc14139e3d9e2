"""A small element tree over the standard library's HTML parser.

Used only inside the DOM pass of page extraction (one ``mapInArrow``
stage). Entities are decoded by the parser; text inside ``script`` and
``style`` is not markup and is dropped; unclosed tags are closed by their
nearest open ancestor's end tag, and list items, table cells, description terms
and paragraphs also by the next one. Nothing recurses, so deeply nested pages
are read like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset(("script", "style"))
# Elements whose start and end break the rendered text into lines.
BLOCK = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)


class Node:
    """An element with its attributes and children (elements or text)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self) -> Iterator[Node]:
        """This element and every element below it, in document order."""
        stack = [self]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed(n.elements()))

    def matching(self, tag: str | None = None, cls: str | None = None, id_: str | None = None) -> Iterator[Node]:
        """Elements with this tag, class and id, in document order."""
        return (
            n for n in self.iter()
            if (tag is None or n.tag == tag) and (cls is None or cls in n.classes)
            and (id_ is None or n.attrs.get("id") == id_)
        )

    def find_all(self, tag: str | None = None, cls: str | None = None, id_: str | None = None) -> list[Node]:
        return list(self.matching(tag, cls, id_))

    def find(self, tag: str | None = None, cls: str | None = None, id_: str | None = None) -> Node | None:
        return next(self.matching(tag, cls, id_), None)

    def text(self) -> str:
        """Rendered text: block elements and ``br`` break lines, runs of breaks collapse, ends stripped."""
        parts: list[str] = []
        _render(self, parts)
        return _BREAKS.sub("\n", "".join(parts)).strip()


    def raw_text(self) -> str:
        """Text as it stands: its own newlines stay, and adjacent breaks between blocks make one newline."""
        parts: list[str] = []
        _render(self, parts, _EDGE)
        return _EDGES.sub("\n", "".join(parts).strip(_EDGE))


# Marks the edge of a block, apart from newlines in the text.
_EDGE = "\x1e"
_EDGES = re.compile(f"{_EDGE}+")
_BREAKS = re.compile(r"\n(?:[ \t\r\f\v]*\n)+")


def _render(node: Node, parts: list[str], mark: str = "\n") -> None:
    stack: list[Node | str] = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            parts.append(n)
        elif n.tag == "br":
            parts.append("\n")
        elif n.tag not in RAW:
            edge = [mark] if n.tag in BLOCK else []
            parts.extend(edge)
            stack.extend(edge)
            stack.extend(reversed(n.children))


# Open elements that a start tag ends, as long as none of the second set lies between.
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
_HOLDERS = frozenset("ul ol dl table".split())
# Block elements end an open paragraph.
_ENDS_P = BLOCK - {"html", "body", "td", "th", "tr", "tbody", "tfoot"}


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root
        self.open_p = False

    def _end_open(self, tags: set[str], holders: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` unless a holder lies between."""
        n = self.cur
        while n is not None and n.tag not in holders:
            if n.tag in tags:
                self.cur = n.parent
                return
            n = n.parent

    def handle_starttag(self, tag, attrs):
        if self.open_p and tag in _ENDS_P:
            self._end_open({"p"}, BLOCK - {"p"})
            self.open_p = False
        if tag in _ITEMS:
            self._end_open(_ITEMS[tag], _HOLDERS)
        if tag == "p":
            self.open_p = True
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if self.cur.tag not in RAW:
            self.cur.children.append(data)


def parse(html: str) -> Node:
    """The element tree of ``html``."""
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def release(root: Node) -> None:
    """Take the tree apart, so that its memory is free at once and not only when cycles are collected."""
    for n in list(root.iter()):
        n.parent = None
        n.children = []
