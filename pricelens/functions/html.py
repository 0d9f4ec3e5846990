"""Lenient HTML reading for stored crawl pages.

Pages are tokenized with one regular expression into a small element tree that follows the browser rules that matter for these pages:
void elements, table cells and rows closed by the next cell or row, list
items closed by the next item, and entities decoded in text and attributes.
Comments never become elements, and script or style bodies stay text.

An element still open when the page ends was cut off by truncation; it is
marked incomplete and never matched, although complete elements inside it
still are.

Everything here is plain Python that runs inside Spark tasks (see
``pricelens.operators.extract``); nothing in this module touches Spark.
"""

from __future__ import annotations

import re
import weakref
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> (the HTML "close a p element" rule).
P_CLOSERS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
TABLE_SCOPE = frozenset(("table", "html"))
CELL_SCOPE = TABLE_SCOPE | {"td", "th", "caption"}
TABLE_PARTS = frozenset(("table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"))


class Element:
    """One element: tag, attributes (first occurrence wins), children in order.

    Children are ``Element`` objects or ``str`` text nodes; adjacent text is
    merged into one node as in the DOM. The parent is referred to weakly, so a
    page's elements are freed as soon as it is read, not at some later collection.
    """

    __slots__ = ("tag", "_attrs", "_attr_text", "children", "_parent", "complete", "__weakref__")

    def __init__(self, tag: str, attrs: dict | str, parent: "Element | None"):
        self.tag = tag
        # Attributes may be given as their raw text and are then read on first
        # use: most elements of a page are never asked for one.
        if isinstance(attrs, str):
            self._attrs, self._attr_text = None, attrs
        else:
            self._attrs, self._attr_text = attrs, ""
        self.children: list = []
        self._parent = None if parent is None else weakref.ref(parent)
        self.complete = True

    @property
    def attrs(self) -> dict:
        if self._attrs is None:
            self._attrs = _attrs(self._attr_text) if self._attr_text else {}
        return self._attrs

    @property
    def parent(self) -> "Element | None":
        return None if self._parent is None else self._parent()

    def elements(self, tag: str | None = None) -> list["Element"]:
        """Direct child elements, optionally only those with ``tag``."""
        return [
            c for c in self.children
            if isinstance(c, Element) and (tag is None or c.tag == tag)
        ]

    def first(self, tag: str) -> "Element | None":
        for c in self.children:
            if isinstance(c, Element) and c.tag == tag:
                return c
        return None

    def nth(self, tag: str, n: int) -> "Element | None":
        """The n-th (1-based) child element with this tag, like XPath ``tag[n]``."""
        seen = 0
        for c in self.children:
            if isinstance(c, Element) and c.tag == tag:
                seen += 1
                if seen == n:
                    return c
        return None

    def text_content(self) -> str:
        """All descendant text in document order (DOM ``textContent``)."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


# One pass over the markup: comments (an unclosed one runs to the end),
# declarations and processing instructions, and start or end tags. A quote
# opens an attribute value only after "=", and may then hold '>' characters.
# Everything between matches is text. A tag cut off by the end of the page
# matches without its '>' and is left as text.
_TOKEN = re.compile(
    r"<!--(.*?)(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\t\n\r\f />\x00]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(>?)"
    r"|<![^>]*>|<\?[^>]*>",
    re.S)
_ATTR = re.compile(r"([^\s/>=][^\s/>=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
RAW_TEXT_TAGS = ("script", "style", "title", "textarea")
# Their content is text up to their own end tag.
_RAW_END = {t: re.compile(rf"</{t}[\s/>]", re.I) for t in RAW_TEXT_TAGS}


def _attrs(text: str) -> dict:
    seen: dict = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in seen:
            continue
        value = m.group(2)
        if value is None:
            value = ""
        elif value[:1] in ("'", '"'):
            value = value[1:-1]
        seen[name] = unescape(value) if "&" in value else value
    return seen


class _TreeBuilder:
    def __init__(self):
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]
        self.all: list[Element] = []

    # -- helpers -------------------------------------------------------
    def _append_text(self, text: str) -> None:
        if not text:
            return
        if "&" in text:
            text = unescape(text)
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += text
        else:
            parent.children.append(text)

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _find_open(self, tags, boundary) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in boundary:
                return -1
        return -1

    def _close_implied(self, tag: str) -> None:
        if tag in ("td", "th"):
            i = self._find_open(("td", "th"), ("tr", "tbody", "thead", "tfoot") + tuple(TABLE_SCOPE))
        elif tag == "tr":
            i = self._find_open(("tr",), ("tbody", "thead", "tfoot") + tuple(TABLE_SCOPE))
        elif tag in ("tbody", "thead", "tfoot"):
            i = self._find_open(("tbody", "thead", "tfoot"), TABLE_SCOPE)
        elif tag == "li":
            i = self._find_open(("li",), ("ul", "ol") + tuple(TABLE_SCOPE))
        elif tag in ("dd", "dt"):
            i = self._find_open(("dd", "dt"), ("dl",) + tuple(TABLE_SCOPE))
        elif tag == "option":
            i = self._find_open(("option",), ("select", "datalist") + tuple(TABLE_SCOPE))
        elif tag == "a":
            i = self._find_open(("a",), ("td", "th") + tuple(TABLE_SCOPE))
        else:
            i = -1
        if i > 0:
            self._pop_to(i)
        if tag in P_CLOSERS:
            j = self._find_open(("p",), ("td", "th", "button") + tuple(TABLE_SCOPE))
            if j > 0:
                self._pop_to(j)

    def start(self, tag: str, attrs: dict | str) -> None:
        self._close_implied(tag)
        parent = self.stack[-1]
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        self.all.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def end(self, tag: str) -> None:
        """Close the nearest open ``tag``; a stray end tag does not leave its table cell."""
        border = TABLE_SCOPE if tag in TABLE_PARTS else CELL_SCOPE
        i = self._find_open((tag,), border)
        if i > 0:
            self._pop_to(i)

    def comment(self) -> None:
        # A comment ends the current text node but adds no text.
        self.stack[-1].children.append(_COMMENT)

    def feed(self, html: str) -> None:
        pos = 0
        n = len(html)
        while pos < n:
            m = _TOKEN.search(html, pos)
            if m is None:
                self._append_text(html[pos:])
                break
            if m.start() > pos:
                self._append_text(html[pos:m.start()])
            name = m.group(3)
            if name is not None and not m.group(5):
                self._append_text(html[m.start():])
                break
            pos = m.end()
            if name is None:
                if m.group(1) is not None:
                    self.comment()
                continue
            tag = name.lower()
            if m.group(2):
                self.end(tag)
                continue
            self.start(tag, m.group(4) or "")
            if tag in RAW_TEXT_TAGS:
                close = _RAW_END[tag].search(html, pos)
                stop = n if close is None else close.start()
                self._append_text_raw(html[pos:stop])
                pos = stop

    def _append_text_raw(self, text: str) -> None:
        if text:
            parent = self.stack[-1]
            parent.children.append(text)

    def finish(self) -> Element:
        for el in self.stack[1:]:
            el.complete = False
        self.stack = [self.root]
        return self.root


class _Comment(str):
    """Marker separating text nodes around a comment; its text is empty."""


_COMMENT = _Comment("")


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse a page; return the document node and all elements in document order."""
    builder = _TreeBuilder()
    builder.feed(html)
    root = builder.finish()
    return root, builder.all


def _complete(elements, tag, attr=None, value=None):
    for el in elements:
        if el.tag == tag and el.complete and (attr is None or el.attrs.get(attr) == value):
            yield el


def _own_text_nodes(el: Element) -> list[str]:
    return [c for c in el.children if isinstance(c, str) and not isinstance(c, _Comment)]


def _text_below(el: Element) -> str:
    """Join text nodes whose parent is an element inside ``el`` (not ``el`` itself)."""
    out: list[str] = []
    stack = [c for c in reversed(el.children) if isinstance(c, Element)]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
            continue
        stack.extend(reversed(node.children))
    return "".join(out)


# -- page readers ------------------------------------------------------------

LISTING_CELL_CLASS = "vp_list_title"
LAST_PAGE_TITLE = "paskutinis puslapis"
OFFERS_ITEMPROP = "offers"
OWN_PRODUCT_CLASS = "product-info-main"
OWN_SEARCH_ITEM_CLASS = "item product product-item"
SKU_TABLE_CLASS = "t_availability"
PRICE_ATTR = "data-price-amount"


def read_listing(html: str) -> dict:
    """Title cells and the last-page link of a search-result page.

    ``cells`` holds one entry per complete title cell in document order; a
    cell without a direct ``a`` child carrying ``href`` has ``url`` None.
    ``title`` is the raw joined text (trimmed later as a column expression).
    """
    _, elements = parse(html)
    cells = []
    pos = 0
    for td in _complete(elements, "td", "class", LISTING_CELL_CLASS):
        pos += 1
        link = next((a for a in td.elements("a") if "href" in a.attrs), None)
        if link is None:
            cells.append({"pos": pos, "title": None, "url": None})
        else:
            cells.append({"pos": pos, "title": _text_below(td), "url": link.attrs["href"]})
    pager = next(_complete(elements, "a", "title", LAST_PAGE_TITLE), None)
    return {
        "cells": cells,
        "has_pager": pager is not None,
        "pager_href": None if pager is None else pager.attrs.get("href"),
    }


def _first_tbody_row(table: Element) -> Element | None:
    """First row of the table's first body, with the browser's implied tbody."""
    for child in table.elements():
        if child.tag == "tbody":
            return child.first("tr")
        if child.tag == "tr":
            return child
    return None


def read_offers(html: str) -> list[dict]:
    """One entry per complete ``table[@itemprop='offers']``, in document order."""
    _, elements = parse(html)
    out = []
    for pos, table in enumerate(_complete(elements, "table", "itemprop", OFFERS_ITEMPROP), 1):
        row = _first_tbody_row(table)
        cell = row.nth("td", 3) if row is not None else None
        link = cell.first("a") if cell is not None else None
        if link is None:
            out.append({"pos": pos, "has_link": False, "onclick": None,
                        "price_text": None, "href": None})
        else:
            out.append({"pos": pos, "has_link": True, "onclick": link.attrs.get("onclick"),
                        "price_text": link.text_content(), "href": link.attrs.get("href")})
    return out


def _walk(starts, steps):
    """Follow child steps ``(tag, n)`` from each start; n=None means every match."""
    current = list(starts)
    for tag, n in steps:
        nxt = []
        for el in current:
            if n is None:
                nxt.extend(el.elements(tag))
            else:
                hit = el.nth(tag, n)
                if hit is not None:
                    nxt.append(hit)
        current = nxt
    return current


def _first_with_price(candidates) -> Element | None:
    for el in candidates:
        if PRICE_ATTR in el.attrs:
            return el
    return None


def _doc_order(elements, index):
    return sorted(elements, key=lambda e: index[id(e)])


def read_own_price(html: str) -> dict:
    """Which of the three own-shop price places matched, and its raw value."""
    _, elements = parse(html)
    index = {id(e): i for i, e in enumerate(elements)}
    mains = list(_complete(elements, "div", "class", OWN_PRODUCT_CLASS))
    inner_span = _walk(mains, [("div", None), ("span", None), ("span", None)])
    paths = [
        _walk(inner_span, [("span", 2)]),
        inner_span,
    ]
    items = []
    for li in _complete(elements, "li", "class", OWN_SEARCH_ITEM_CLASS):
        siblings = [s for s in li.parent.elements("li")
                    if s.attrs.get("class") == OWN_SEARCH_ITEM_CLASS]
        if siblings and siblings[0] is li:
            items.append(li)
    paths.append(_walk(items, [("div", None), ("div", 2), ("div", 2), ("span", 1),
                               ("span", None), ("span", 2)]))
    for selector, candidates in enumerate(paths, 1):
        hit = _first_with_price(_doc_order(candidates, index))
        if hit is not None:
            return {"selector": selector, "raw_price": hit.attrs[PRICE_ATTR]}
    return {"selector": None, "raw_price": None}


def _direct_rows(table: Element) -> list[Element]:
    return table.elements("tr")


def read_sku(html: str) -> str | None:
    """First text node of the code link in the second row of the availability table."""
    _, elements = parse(html)
    table = next(_complete(elements, "table", "class", SKU_TABLE_CLASS), None)
    if table is None:
        return None
    rows = _direct_rows(table)
    if len(rows) < 2:
        return None
    cell = rows[1].first("td")
    link = cell.first("a") if cell is not None else None
    if link is None:
        return None
    texts = _own_text_nodes(link)
    return texts[0] if texts else None


def read_page(kind: str, html: str) -> dict:
    """Read whatever the page kind carries; unused fields stay None."""
    out = {"cells": None, "has_pager": None, "pager_href": None, "offers": None,
           "own_selector": None, "own_raw_price": None, "sku": None}
    if kind == "listing":
        out.update(read_listing(html))
    elif kind == "offers":
        out["offers"] = read_offers(html)
    elif kind in ("own_link", "own_search", "own_sku"):
        found = read_own_price(html)
        out["own_selector"] = found["selector"]
        out["own_raw_price"] = found["raw_price"]
    elif kind == "sku_search":
        out["sku"] = read_sku(html)
    return out


PASS_THROUGH = ("run_date", "kind", "url", "lookup_key", "page_id", "fetched_at")
READ_FIELDS = ("cells", "has_pager", "pager_href", "offers", "own_selector",
               "own_raw_price", "sku")
#: What was read leaves the task after so many pages, however many arrive together.
PAGES_AT_ONCE = 250


def read_page_batches(batches):
    """``mapInPandas`` body: one output row per input page, markup dropped."""
    import pandas as pd

    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            pdf = batch.iloc[start:start + PAGES_AT_ONCE]
            results = [read_page(k, h) for k, h in zip(pdf["kind"], pdf["html"])]
            out = pdf[list(PASS_THROUGH)].copy()
            for name in READ_FIELDS:
                out[name] = [r[name] for r in results]
            out["own_selector"] = pd.array(out["own_selector"], dtype="Int32")
            yield out
