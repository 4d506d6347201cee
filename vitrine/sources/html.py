"""Lenient HTML reading of captured pages, run inside Spark tasks.

Pages are parsed with the standard library's ``html.parser`` into a small
element tree (unclosed tags are closed by the nearest matching end tag,
entities are decoded and script content stays text). The extractors below
return raw strings only; every further rule (filters, URL rewriting, number
parsing, deduplication) is a Spark expression applied afterwards.

``explode_html`` runs an extractor over a DataFrame of pages with
``mapInPandas``. A task hands on its rows in small batches, so that it never
holds those of many pages, and nothing passes through the driver.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Ship this module's code with the tasks, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never hold content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self, tag: str | None = None) -> Iterator["Node"]:
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, Node):
                if tag is None or n.tag == tag:
                    yield n
                stack.extend(reversed(n.children))

    def find_all(self, tag: str, cls: str | None = None, **attrs: str) -> Iterator["Node"]:
        for n in self.iter(tag):
            if cls is not None and cls not in n.classes():
                continue
            if any(n.attrs.get(k) != v for k, v in attrs.items()):
                continue
            yield n

    def find(self, tag: str, cls: str | None = None, **attrs: str) -> "Node | None":
        return next(self.find_all(tag, cls, **attrs), None)

    def text(self) -> str:
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, Node):
                stack.extend(reversed(n.children))
            else:
                out.append(n)
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Sections of an unknown kind, such as ``<![x[``, are text."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i) + 1
            if end:
                self.handle_data(self.rawdata[i:end])
            return end or -1


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,19})")
_LONG_MAX = 2**63 - 1


def integer(text: str, largest: int = _LONG_MAX) -> int | None:
    """The whole number a text holds, or None if it holds none or one too large."""
    m = _INTEGER.fullmatch(text)
    n = int(m[1] + m[2]) if m else None
    return n if n is not None and abs(n) <= largest else None


def absolute_url(page_url: str, href: str | None) -> str | None:
    """The link seen from its page; None for links that are no address."""
    try:
        return None if href is None else urljoin(page_url, href)
    except ValueError:
        return None


# ----------------------------------------------------------------- extractors

LISTING_BLOCK_FIELDS = "pos int, product_id string, href string, image_url string, price_text string"


def listing_blocks(html: str) -> list[tuple]:
    """Every div with class token 'product' and an id, in document order.

    Returns raw link, gallery image link and price-button text (null when the
    block has none); ``pos`` counts every such block from 0.
    """
    out = []
    for pos, div in enumerate(d for d in parse(html).iter("div")
                              if "product" in d.classes() and "id" in d.attrs):
        link = div.find("a", "white")
        gallery = div.find("div", "gallery")
        image = gallery.find("a") if gallery is not None else None
        button = div.find("a", "go")
        out.append((
            pos,
            div.attrs["id"],
            link.attrs.get("href") if link is not None else None,
            image.attrs.get("href") if image is not None else None,
            button.text() if button is not None else None,
        ))
    return out


MAX_PAGE_FIELDS = "max_page int"


def max_page(html: str) -> list[tuple]:
    """First token of the rel of the last a[aria-label=Next], as an integer."""
    last = None
    for a in parse(html).iter("a"):
        if a.attrs.get("aria-label") == "Next":
            last = a
    if last is None:
        return [(None,)]
    tokens = (last.attrs.get("rel") or "").split()
    return [(integer(tokens[0], 2**31 - 1) if tokens else None,)]


SPEC_ROW_FIELDS = "pos int, raw_label string, raw_value string"


def spec_rows(html: str) -> list[tuple]:
    """Rows of the first div#specs table: label th[scope=row], value first td.

    ``pos`` is the row index among all tr; rows without a label cell are
    skipped, and a row without a td gives a null value.
    """
    specs = parse(html).find("div", id="specs")
    if specs is None:
        return []
    out = []
    for pos, tr in enumerate(specs.iter("tr")):
        th = tr.find("th", scope="row")
        if th is None:
            continue
        td = tr.find("td")
        out.append((pos, th.text(), td.text() if td is not None else None))
    return out


def _centred_cells(html: str) -> list[Node]:
    return [td for td in parse(html).iter("td") if td.attrs.get("style") == "text-align: center"]


def _cell_rating(cell: Node | None) -> int:
    if cell is None:
        return 0
    span = cell.find("span")
    if span is None:
        return 0
    return integer(span.text().strip()) or 0


RATING_FIELDS = "rating long"


def first_centred_rating(html: str) -> list[tuple]:
    """Integer in the first span of the first td styled exactly 'text-align: center'; 0 if none."""
    cells = _centred_cells(html)
    return [(_cell_rating(cells[0] if cells else None),)]


def last_centred_rating(html: str) -> list[tuple]:
    """As ``first_centred_rating`` but from the last such cell."""
    cells = _centred_cells(html)
    return [(_cell_rating(cells[-1] if cells else None),)]


BOTH_RATINGS_FIELDS = "first_rating long, last_rating long"


def both_centred_ratings(html: str) -> list[tuple]:
    """First and last exactly centred ratings of a page, read in one parse."""
    cells = _centred_cells(html)
    if not cells:
        return [(0, 0)]
    return [(_cell_rating(cells[0]), _cell_rating(cells[-1]))]


def _offer_panel(root: Node) -> Node | None:
    results = root.find("div", id="results")
    return results.find("div", "panel") if results is not None else None


def _seller(row: Node) -> str | None:
    imgs = list(row.iter("img"))
    return imgs[-1].attrs.get("alt") if imgs else None


OFFER_FIELDS = "seller string, offer_url string"


def first_offer(html: str, page_url: str) -> list[tuple]:
    """Seller and absolute offer link of the first offer row of a product page."""
    panel = _offer_panel(parse(html))
    row = panel.find("div", "row") if panel is not None else None
    if row is None:
        return []
    link = row.find("a", "price")
    href = link.attrs.get("href") if link is not None else None
    return [(_seller(row), absolute_url(page_url, href))]


OFFER_ROW_FIELDS = "seller string, linked boolean"


def offer_rows(html: str) -> list[tuple]:
    """Every offer row directly inside the first panel of div#results."""
    panel = _offer_panel(parse(html))
    if panel is None:
        return []
    return [(_seller(r), r.find("a", "price") is not None)
            for r in panel.children
            if isinstance(r, Node) and r.tag == "div" and "row" in r.classes()]


# ------------------------------------------------------------- Spark wrapper

# Extracted rows that a task holds before it hands them on.
BATCH_ROWS = 5_000


def _fields(spec: str) -> list[StructField]:
    return list(_parse_datatype_string(spec).fields)


def explode_html(
    df: DataFrame,
    extractor: Callable[..., list[tuple]],
    fields: str,
    keep: list[str],
    html_col: str = "html",
    args: tuple[str, ...] = (),
) -> DataFrame:
    """Run ``extractor(html, *args)`` on every page and emit one row per result.

    Output columns are ``keep`` followed by the extractor's ``fields``. Rows
    with a null body give no output.
    """
    extra = _fields(fields)
    schema = StructType([df.schema[c] for c in keep] + extra)
    names = [f.name for f in schema.fields]
    in_cols = list(dict.fromkeys([*keep, html_col, *args]))

    def run(batches):
        import pandas as pd

        rows = []
        for pdf in batches:
            kept = [pdf[c].tolist() for c in keep]
            extra_args = [pdf[a].tolist() for a in args]
            for i, page in enumerate(pdf[html_col]):
                if page is None:
                    continue
                head = tuple(k[i] for k in kept)
                rows += [head + rec for rec in extractor(page, *(a[i] for a in extra_args))]
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame.from_records(rows, columns=names)
                    rows = []
        yield pd.DataFrame.from_records(rows, columns=names)

    return df.select(*in_cols).mapInPandas(run, schema)
