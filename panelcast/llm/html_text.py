"""The article text of web pages, chosen by how much text their lines hold for each tag."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; all others begin and end lines.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text is never part of an article.
BOILERPLATE = frozenset("aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script select style svg template textarea title video".split())
# Elements that can stand in a page's head; any other ends it.
IN_HEAD = frozenset("base bgsound head link meta noscript script style template title".split())
# Elements that can hold a whole article.
CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
# An element that starts while one of these is open, with none of the fences between, ends it.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "tbody": ("tr", "td", "th", "thead", "tbody"),
}
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
FENCES = frozenset("article aside body button dl footer header main ol section table td th ul".split())
# Words of class names, ids and roles that mark an element as something else than the article.
NOISE_WORD = re.compile(
    r"ads?|advert\w*|adsense|alert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|cookies?|consent|dialog|discussion|disqus|footer|gdpr|login"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|outbrain|pagination|popup|promo\w*|recommend\w*|related|replies|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|taboola|toolbar|widget"
)
# Words that turn such a mark round: "with-sidebar" names a page that has one.
NEGATION = frozenset("has is no with without".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _is_noise(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    if tag in BOILERPLATE or "hidden" in attributes or attributes.get("aria-hidden") == "true" or HIDDEN.search((attributes.get("style") or "").lower()):
        return True
    if tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in " ".join(attributes.get(x) or "" for x in ("class", "id", "role")).split():
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if not NEGATION.intersection(words) and any(NOISE_WORD.fullmatch(w) or (w == "header" and not in_article) for w in words):
            return True
    return False


class Element:
    """An open or closed element: where its lines begin and what it may hold."""

    __slots__ = ("tag", "parent", "noise", "article", "first", "end")

    def __init__(self, tag: str, parent: Element | None, noise: bool, article: bool, first: int):
        self.tag, self.parent, self.noise, self.article, self.first, self.end = tag, parent, noise, article, first, None


class LineReader(HTMLParser):
    """Turns parser events into lines of text with their numbers of tags and of linked characters.

    A line ends wherever a block begins or ends. Unclosed elements are closed
    as browsers do it, so that a missing end tag costs no text.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.elements: list[Element] = []
        self.open = [Element("", None, False, False, 0)]
        self.held = Counter()  # open elements by name, so that stray tags in deep pages cost no search
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.linked))
            self.tags = self.linked = 0
        self.parts = []

    def _close(self, depth: int) -> None:
        """End all elements from the one at ``depth`` of the open ones on."""
        self.end_line()
        for element in self.open[depth:]:
            element.end = len(self.lines)
            self.held[element.tag] -= 1
        del self.open[depth:]

    def _end_implied(self, tag: str) -> None:
        ended = ENDS.get(tag, ()) + (("p",) if tag in ENDS_PARAGRAPH else ())
        if not any(self.held[x] for x in ended):
            return
        own = {"tr": {"table", "tbody"}, "td": {"table", "tbody", "tr"}, "th": {"table", "tbody", "tr"}, "tbody": {"table"}}.get(tag, FENCES - set(ended))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ended:
                self._close(depth)
                self._end_implied(tag)
                return
            if self.open[depth].tag in own:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.held["head"] and tag not in IN_HEAD:
            self._close(next(k for k, x in enumerate(self.open) if x.tag == "head"))
        self._end_implied(tag)
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        above, attributes = self.open[-1], dict(attrs)
        article = tag in ("article", "main") or attributes.get("role") in ("article", "main") or attributes.get("itemprop") == "articleBody"
        noise = above.noise or _is_noise(tag, attributes, above.article)
        element = Element(tag, above, noise, above.article or article, len(self.lines))
        self.open.append(element)
        self.held[tag] += 1
        if tag in CONTAINERS and not noise:
            self.elements.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the stroke of "<div/>"

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if not self.held[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                if tag not in INLINE:
                    self._close(depth)
                else:
                    self.held[tag] -= 1
                    del self.open[depth]
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].noise:
            self.parts.append(data)
            self.linked += len(data) if self.held["a"] else 0

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._close(0)


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian mean of each value and its neighbours; the ends repeat."""
    reach = int(3 * sigma)
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * sigma**2))
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def threshold(values: np.ndarray) -> float:
    """The middle between the two clusters of ``values``, found by two means."""
    low, high = values.min(), values.max()
    while True:
        middle = (low + high) / 2
        upper = values > middle
        if not upper.any() or upper.all():
            return low
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            return middle
        low, high = means


def _region(elements: list[Element], weight: np.ndarray, share: float = 0.6) -> tuple[int, int, bool]:
    """First and end line of the innermost element that holds most of the weight, and whether it is marked.

    An element marked as an article is taken whole; of several the heaviest.
    """
    before = np.concatenate([[0], np.cumsum(weight)])
    held = lambda e: before[e.end] - before[e.first]
    marked = [e for e in elements if e.article and not e.parent.article and e.end > e.first]
    if marked:
        best = max(marked, key=held)
        inner = [e for e in elements if e.tag == "article" and best.first <= e.first and e.end <= best.end and held(e) >= share * held(best)]
        best = inner[0] if inner else best
        return best.first, best.end, True
    first, end = 0, len(weight)
    for element in elements:  # outer ones come first
        if first <= element.first and element.end <= end and held(element) >= share * (before[end] - before[first]):
            first, end = element.first, element.end
    return first, end, False


def main_text(html: str) -> str:
    """The article of one page, a line for each block; empty if there is none.

    Menus, headers, footers, asides, forms, scripts and whatever is named as an
    advert, a notice or comments are left out as they are read. Each other line
    has a ratio of text to tags. The ratios are smoothed and fall into two
    clusters; the region that holds most of the text of the upper cluster is
    the article. All of its lines count, short ones too, except that outside a
    marked article, lines that are mostly links don't.
    """
    reader = LineReader()
    reader.read(html)
    if not reader.lines:
        return ""
    length = np.array([len(text) for text, _, _ in reader.lines], dtype=np.float64)
    plain = length - np.minimum(length, [linked for _, _, linked in reader.lines])
    ratio = smooth(plain / np.maximum([tags for _, tags, _ in reader.lines], 1))
    weight = np.where(ratio >= threshold(ratio), plain, 0)
    first, end, marked = _region(reader.elements, weight)
    return "\n".join(reader.lines[k][0] for k in range(first, end) if marked or 2 * plain[k] >= length[k])


def extract_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    One row per input row, with ids and addresses passed on as they are, null
    and repeated ones too. Null and empty pages, and pages without an article,
    have an empty text. ``n_chars`` counts code points. Other columns of
    ``pages`` are ignored. Each page is read whole, by itself, where it lies.
    """
    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(html.as_py()) for html in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of all ``pages``."""
    return extract_texts(read_table(spark, root, "pages"))
