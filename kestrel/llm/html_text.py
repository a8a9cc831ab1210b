"""Main text of web pages by smoothed text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one for each
block of text, with the number of tags that came with it. Menus, adverts,
forms and other parts that are marked as such keep a ratio of nought. The
ratios of the lines, characters per tag, are smoothed with a Gaussian over
their neighbours and split in two clusters by the threshold that separates
them best. The parts of the page (articles, or what else divides the body)
that hold the upper cluster are content, with their short lines too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
SLICE_BYTES = 8 << 20
TAG_START = re.compile("<[A-Za-z/!?]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr br td th".split())
# elements whose text is never part of an article
ASIDE = frozenset("nav footer aside form script style noscript template head title menu dialog button select "
                  "textarea svg iframe object canvas audio video".split())
# elements that divide a page into parts
PARTS = frozenset("article main section div body".split())
# elements of an article whose id names their subject
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
# elements that end an open paragraph, and those that hide it from them
BLOCKS = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary "
                   "table ul".split())
BLOCK = "#block"  # stands for every element that is not inline
SCOPES = frozenset("button caption object table td template th".split())
# items that end an open one of the same list
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
LISTS = SCOPES | frozenset("dl menu ol ul".split())
# class, id and role words of the same kinds of element
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disclaimer disqus footer form header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo promoted related respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo".split())


class _Lines(HTMLParser):
    """Collects (part, text, tags, marked) for each block of text, in page order.

    Where the open elements of each name stand is kept at hand, so that no tag has
    to search them and time grows in line with the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, bool]] = []
        self.open: list[tuple[str, bool, int]] = []  # element, marked, part
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # in ``open``, by element
        self.text: list[str] = []
        self.tags = 0
        self.parts = 0
        self.endless = False  # no comment ends in the rest of the page

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = -1 if self.endless else super().parse_comment(i, report)
        self.endless = end < 0
        return end

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section such as ``<![if x]>`` or ``<![CDATA[x]]>`` is a comment up to the next ``>`` on a page."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            _, marked, part = self.open[-1] if self.open else ("", False, 0)
            self.lines.append((part, text, self.tags, marked))
            self.tags = 0

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the last opened of these elements, -1 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def end_from(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            if tag not in INLINE:
                self.places[BLOCK].pop()

    def end_open(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        """Close the innermost of these elements, whose end tag may be left out."""
        at = self.innermost(tags)
        if at > self.innermost(scopes):
            self.end_from(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                self.text.append(" ")
        else:
            self.end_line()
        if tag in ITEMS:
            self.end_open(ITEMS[tag], LISTS)
        if tag in BLOCKS:
            self.end_open(("p",), SCOPES)
        self.tags += 1
        if tag in VOID:
            return
        _, marked, part = self.open[-1] if self.open else ("", False, 0)
        within = bool(self.places.get("article"))
        if not marked:
            telling = ("class", "role") if within and tag in TITLED else ("class", "id", "role")
            names = " ".join(v or "" for k, v in attrs if k in telling).lower()
            marked = (tag in ASIDE or tag == "header" and not within
                      or tag not in ("html", "body", "article", "main", "header")
                      and not MARKED.isdisjoint(re.split("[^a-z]+", names)))
        if tag in PARTS and not within:
            self.parts += 1
            part = self.parts
        for name in (tag,) if tag in INLINE else (tag, BLOCK):
            self.places[name].append(len(self.open))
        self.open.append((tag, marked, part))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        at = self.innermost((tag,))
        if tag not in INLINE or at > self.innermost((BLOCK,)):  # a stray end tag does not close blocks
            self.end_from(at if at >= 0 else len(self.open))

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def smoothed(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Gaussian average of each value and its neighbours."""
    reach = int(3 * deviation + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weight


def best_threshold(values: np.ndarray) -> float:
    """The cut that leaves the least variance inside its two clusters.

    The smallest value above the cut; the least of all if they are equal.
    """
    values = np.sort(values)
    n, total = len(values), values.sum()
    below = np.arange(1, n)
    mean_low = np.cumsum(values)[:-1] / below
    mean_high = (total - np.cumsum(values)[:-1]) / (n - below)
    between = below * (n - below) * (mean_high - mean_low) ** 2
    return float(values[between.argmax() + 1]) if n > 1 and between.max() > 0 else float(values[0])


def main_text(html: str) -> str:
    """The page's article: blocks in page order, joined by an empty line."""
    parser = _Lines()
    tail = html.rfind(">") + 1
    unfinished = TAG_START.search(html, tail)  # a tag that never ends has no text behind it
    parser.feed(html[:unfinished.start()] if unfinished else html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if all(marked for _, _, _, marked in lines):
        return ""
    ratio = smoothed(np.array([0.0 if marked else len(text) / (tags + 1) for _, text, tags, marked in lines]))
    free = np.array([not marked for _, _, _, marked in lines])
    cut = best_threshold(ratio[free])
    content = {part for (part, _, _, marked), r in zip(lines, ratio, strict=True) if not marked and r >= cut}
    return "\n\n".join(text for part, text, _, marked in lines if not marked and part in content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html", SLICE_BYTES):
            texts = [main_text(html or "") for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Main text of each page: (page_id, url, text, n_chars), one row per row.

    A null or empty page, and one with nothing but marked parts, has an empty text.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return rows.mapInArrow(_extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"), "page_id", "url", "html")
