"""Stored marketplace HTML pages to listing rows.

Spark has no tolerant HTML reader, so pages are parsed on the executors with
the standard library's ``html.parser`` in a plain Python function: Spark
partitions the pages and ships about a hundred at a time, so a worker's memory
does not grow with their number, and each page is parsed once.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.schemas import PAGE_LISTING_FIELDS
from loopstock.session import ship_to_executors

# Elements that never have an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not page text.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])


# Start tags that end open elements without an end tag, and the elements they end.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split(),
    {"p"},
)
# Elements beyond which a start tag ends nothing.
ENCLOSING_ELEMENTS = frozenset("button dl ol select table ul".split())


class _ListingParser(HTMLParser):
    """Collects, per element whose class list holds ``container``, the text of
    the first descendant element whose class list holds each field name.
    Containers may stand inside one another."""

    def __init__(self, container: str, fields: list[str]):
        super().__init__(convert_charrefs=True)
        self.container = container
        self.fields = fields
        self.stack: list[dict] = []  # open elements: tag, the listing they are, the (listing, field) they fill, text
        self.listings: list[dict] = []
        self.skip_depth = 0  # inside script/style

    def handle_starttag(self, tag, attrs):
        if self.skip_depth:
            return
        if tag in RAW_TEXT_ELEMENTS:
            self.skip_depth = 1
            return
        self._end_implied(tag)
        if tag in VOID_ELEMENTS:
            return
        classes = {name for k, v in attrs if k == "class" and v for name in v.split()}
        fills = []
        for outer in self.stack:
            if outer["listing"] is not None:
                for field in self.fields:
                    if field in classes and field not in outer["listing"]:
                        outer["listing"][field] = None
                        fills.append((outer["listing"], field))
        listing = {} if self.container in classes else None
        if listing is not None:
            self.listings.append(listing)
        self.stack.append({"tag": tag, "listing": listing, "fills": fills, "text": []})

    def handle_startendtag(self, tag, attrs):
        # <x/>: an element with no content; it cannot hold a field's text.
        return

    def handle_endtag(self, tag):
        if self.skip_depth:
            if tag in RAW_TEXT_ELEMENTS:
                self.skip_depth = 0
            return
        # Close up to the matching open element; stray end tags are ignored.
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                self._close_from(i)
                return

    def _end_implied(self, tag: str):
        ends, lowest = IMPLIED_ENDS.get(tag, ()), None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] in ends:
                lowest = i
            elif self.stack[i]["tag"] in ENCLOSING_ELEMENTS:
                break
        if lowest is not None:
            self._close_from(lowest)

    def _close_from(self, depth: int):
        while len(self.stack) > depth:
            element = self.stack.pop()
            for listing, field in element["fills"]:
                listing[field] = "".join(element["text"]).strip()

    def handle_data(self, data):
        if self.skip_depth:
            return
        for element in self.stack:
            if element["fills"]:
                element["text"].append(data)

    def close(self):
        super().close()
        self._close_from(0)


def parse_listing_page(html: str | None, container: str = "listing", fields: list[str] | None = None) -> list[dict]:
    """Listings of one page: a dict of field texts per container element."""
    if not html:
        return []
    parser = _ListingParser(container, list(fields or PAGE_LISTING_FIELDS))
    parser.feed(html)
    parser.close()
    return parser.listings


def extract_html_listings(
    pages: DataFrame, container: str = "listing", fields: list[str] | None = None
) -> DataFrame:
    """One row per listing element of every page, with the page's id and fetch time.

    Field values are the text of the first descendant element whose class
    list contains the field name, tags removed, character references decoded
    and edges trimmed; a missing element gives null.  Script, style and
    comment content is ignored.  A page without listings gives no rows.
    """
    fields = list(fields or PAGE_LISTING_FIELDS)
    schema = "array<struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">>"

    # Arrow would ship ten thousand pages at once.
    @F.udf(schema, useArrow=False)
    def parse(html: str | None) -> list[tuple]:
        return [tuple(map(rec.get, fields)) for rec in parse_listing_page(html, container, fields)]

    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.inline(parse("html")),
    )


def tag_lineage(df: DataFrame, source: str, at=None) -> DataFrame:
    """Add a constant ``source`` (replacing any) and one ``ingested_at`` per load."""
    from loopstock.sources.catalog import stamp_ingested_at, tag_source

    return stamp_ingested_at(tag_source(df, source), at)


# The parser runs in Python workers.  Pickling this module by value lets the
# workers run it even where the package is not installed on the executors.
ship_to_executors(sys.modules[__name__])
