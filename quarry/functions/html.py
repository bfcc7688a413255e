"""Tolerant HTML field extraction and URL resolution as Arrow-batched column functions.

Spark has no HTML parser, so each page is read by the standard library's
tolerant ``html.parser`` inside a pandas UDF: one pass per page yields the
links, the title, the first heading, the document language and the list
items. Script and style bodies and comments never contribute text; entities
are decoded. The UDF only parses; exploding, ranking and joining the
results stay in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PAGE_TYPE = T.StructType(
    [
        T.StructField(
            "links",
            T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])),
        ),
        T.StructField("title", T.StringType()),
        T.StructField("h1", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

_RAW_TEXT = {"script", "style"}
_LISTS = {"ul", "ol", "menu"}


def collapse(text: str) -> str:
    """Runs of white space become one space; outer space is removed."""
    return " ".join(text.split())


class _Open:
    __slots__ = ("parts", "depth", "href", "slot")

    def __init__(self, depth: int = 0, href: str | None = None, slot: int = -1):
        self.parts: list[str] = []
        self.depth = depth
        self.href = href
        self.slot = slot


class PageParser(HTMLParser):
    """Collects links, the first title and h1, the html lang and li texts in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, str]] = []
        self.items: list[str] = []
        self.title: str | None = None
        self.h1: str | None = None
        self.lang: str | None = None
        self._raw = 0
        self._link: _Open | None = None
        self._lis: list[_Open] = []
        self._list_depth = 0
        self._title: _Open | None = None
        self._h1: _Open | None = None
        self._seen_html = False

    def _close_link(self):
        if self._link is not None:
            self.links.append((self._link.href, collapse("".join(self._link.parts))))
            self._link = None

    def _close_li(self):
        li = self._lis.pop()
        self.items[li.slot] = collapse("".join(li.parts))

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self._raw += 1
            return
        a = dict(attrs)
        if tag == "html" and not self._seen_html:
            self._seen_html = True
            self.lang = a.get("lang")
        elif tag == "a":
            self._close_link()
            if "href" in a:
                self._link = _Open(href=a["href"] if a["href"] is not None else "")
        elif tag == "li":
            if self._lis and self._lis[-1].depth == self._list_depth:
                self._close_li()
            self.items.append("")
            self._lis.append(_Open(self._list_depth, slot=len(self.items) - 1))
        elif tag in _LISTS:
            self._list_depth += 1
        elif tag == "title" and self.title is None and self._title is None:
            self._title = _Open()
        elif tag == "h1" and self.h1 is None and self._h1 is None:
            self._h1 = _Open()

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self._raw = max(self._raw - 1, 0)
        elif tag == "a":
            self._close_link()
        elif tag == "li":
            if self._lis and self._lis[-1].depth == self._list_depth:
                self._close_li()
        elif tag in _LISTS:
            while self._lis and self._lis[-1].depth >= self._list_depth:
                self._close_li()
            self._list_depth = max(self._list_depth - 1, 0)
        elif tag == "title" and self._title is not None:
            self.title = collapse("".join(self._title.parts))
            self._title = None
        elif tag == "h1" and self._h1 is not None:
            self.h1 = collapse("".join(self._h1.parts))
            self._h1 = None

    def parse_marked_section(self, i, report=1):
        """Skip a marked section of an unknown kind up to its ``>``, as a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data):
        if self._raw:
            return
        for open_el in (self._link, self._title, self._h1, *self._lis):
            if open_el is not None:
                open_el.parts.append(data)

    def close(self):
        super().close()
        self._close_link()
        while self._lis:
            self._close_li()
        if self._title is not None:
            self.title = collapse("".join(self._title.parts))
        if self._h1 is not None:
            self.h1 = collapse("".join(self._h1.parts))


def parse_page(html: str | None) -> dict | None:
    if html is None:
        return None
    p = PageParser()
    p.feed(html)
    p.close()
    return {
        "links": [{"href": h, "text": t} for h, t in p.links],
        "title": p.title,
        "h1": p.h1,
        "lang": p.lang,
        "items": p.items,
    }


@pandas_udf(PAGE_TYPE)
def page_struct(html: pd.Series) -> pd.DataFrame:
    """Parse each page into links, title, h1, lang and list items."""
    rows = [parse_page(h) for h in html]
    empty = {"links": None, "title": None, "h1": None, "lang": None, "items": None}
    return pd.DataFrame([r if r is not None else empty for r in rows], columns=[f.name for f in PAGE_TYPE.fields])


def resolve(base: str | None, href: str | None) -> str | None:
    """``href`` resolved against ``base`` by standard relative resolution; None if it is no valid reference."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


@pandas_udf(T.StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """``resolve`` for columns."""
    return pd.Series([resolve(b, h) for b, h in zip(base, href)], dtype=object)


def parsed(html: Column) -> Column:
    return page_struct(html)
