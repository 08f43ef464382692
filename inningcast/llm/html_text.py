"""Main text of web pages by tag-path ratios.

Text that belongs together hangs on the same root-to-leaf tag path.  For each
path of a page the characters outside links and the punctuation marks of its
text are added up and set against how often the path occurs.  Ratios are
smoothed over neighbouring paths, fused, and compared with a threshold; paths
above it hold the content.  The elements around those blocks give the article,
so that its short headings and last lines stay.

Elements that are furniture by HTML's own meaning (menus, footers, forms) never
count.  Class names such as ``sidebar`` only hide an element that holds neither
an article nor most of the page's text.  Pages are read in one pass, in time
linear in their length, however broken their markup is.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import read_table

# HTML elements by what they mean for the text around them.
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody "
                   "td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside form head header button select menu dialog iframe template object".split())
FURNITURE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb comment comments complementary consent "
                            "contentinfo cookie cookies disclaimer disqus footer menu modal nav navbar navigation "
                            "newsletter notice pagination popup promo related share sharing sidebar social sponsor "
                            "sponsored subscribe widget".split())
# Words that say where an element is, not what it holds: "sidebar-left" is a sidebar, "has-sidebar" is not.
PLACES = frozenset("area bar block body bottom box container content global header inner item items left links list main "
                   "page post posts primary right secondary section site slot top wrap wrapper".split())
RAW = frozenset("script style noscript textarea svg title".split())
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
GROUPS = frozenset("div section ul ol dl table".split())
ARTICLE_WEIGHT = 3

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"""(?:[^>=]|=(?!\s*["'])|=\s*"[^"]*"|=\s*'[^']*')*+>""")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW}
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
_STRUCTURE = BLOCKS | FURNITURE
_CLOSES = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}}


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(text before, tag name with a leading / if it closes, attributes) of each tag; the last has no name."""
    at = text_from = 0
    parts: list[str] = []
    while (lt := page.find("<", at)) >= 0:
        name = _NAME.match(page, lt)
        if not name and page[lt + 1:lt + 2] not in ("!", "?", "/"):
            at = lt + 1
            continue
        parts.append(page[text_from:lt])
        tag = attributes = ""
        if name:
            whole = _ATTRIBUTES.match(page, name.end())
            end = whole.end() if whole else page.find(">", name.end()) + 1  # a quote that never ends isn't one
            tag, attributes = name[1].lower(), page[name.end():end]
            if end and tag in RAW and page[lt + 1] != "/" and not attributes.endswith("/>"):
                close = _RAW_END[tag].search(page, end)
                end, tag = close.end() if close else 0, ""
            elif page[lt + 1] == "/":
                tag = "/" + tag
        else:
            stop = "-->" if page.startswith("<!--", lt) else "]]>" if page.startswith("<![CDATA[", lt) else ">"
            found = page.find(stop, lt + 2)
            end = found + len(stop) if found >= 0 else 0
        if not end:  # markup that never ends takes the rest of the page
            text_from = len(page)
            break
        at = text_from = end
        if tag:
            yield "".join(parts), tag, attributes
            parts.clear()
    parts.append(page[text_from:])
    yield "".join(parts), "", ""


def _furniture_by_name(attributes: str) -> bool:
    for groups in _NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(groups).lower().split():
            found = set(_WORD.findall(name))
            if not FURNITURE_NAMES.isdisjoint(found) and found <= FURNITURE_NAMES | PLACES:
                return True
    return False


class _Page:
    """Elements of a page in the order they open, and its blocks of text.

    Element ``i`` holds the elements ``i`` to ``last[i]``.  ``kind`` numbers the
    tag paths, so that elements on equal paths share a number.
    """

    def __init__(self, page: str):
        self.tag, self.parent, self.last, self.kind, self.named = ["html"], [0], [0], [0], [False]
        self.article = [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._kinds: dict[tuple[int, str], int] = {}
        self._open = [("html", 0, False)]  # tag, element it lies in, hidden
        self._open_at: dict[str, list[int]] = {}
        self._structure = [0]  # places of structural elements in _open
        self._parts: list[str] = []
        self._linked = 0
        for text, tag, attributes in _tokens(page):
            if text and not self._open[-1][2]:
                self._parts.append(text)
                if self._open_at.get("a"):
                    self._linked += len(text)
            if tag[:1] == "/":
                self._end(tag[1:])
            elif tag:
                self._start(tag, attributes)
        self._finish()
        self._close(1)
        self.last[0] = len(self.tag) - 1

    def _finish(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            self.blocks.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._parts.clear()
        self._linked = 0

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            tag, element, _ = self._open.pop()
            self._open_at[tag].pop()
            if self._structure[-1] == len(self._open):
                self._structure.pop()
                self.last[element] = len(self.tag) - 1

    def _end(self, tag: str) -> None:
        if tag in _STRUCTURE:
            self._finish()
        places = self._open_at.get(tag)
        if places and (tag in _STRUCTURE or places[-1] > self._structure[-1]):
            self._close(places[-1])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID or tag in ("html", "body"):
            if tag == "br":
                self._parts.append(" ")
            elif tag in _STRUCTURE:
                self._finish()
            return
        if tag in _STRUCTURE:
            self._finish()
            while tag in _CLOSES.get(self._open[self._structure[-1]][0], ()):
                self._close(self._structure[-1])
        _, element, hidden = self._open[-1]
        named = _furniture_by_name(attributes)
        self._open_at.setdefault(tag, []).append(len(self._open))
        if tag in _STRUCTURE:
            self._structure.append(len(self._open))
            self.kind.append(self._kinds.setdefault((self.kind[element], tag), len(self._kinds) + 1))
            self.parent.append(element)
            self.tag.append(tag)
            self.last.append(0)
            self.named.append(named)
            hidden = hidden or tag in FURNITURE and not (tag == "header" and self.article[element])
            self.article.append(self.article[element] or tag in ARTICLES)
            element = len(self.tag) - 1
        else:
            hidden = hidden or named
        self._open.append((tag, element, hidden))

    def visible(self) -> list[tuple[int, str, int]]:
        """Blocks outside elements that their names call furniture."""
        chars, articles = [0] * len(self.tag), [tag in ARTICLES for tag in self.tag]
        for element, text, _ in self.blocks:
            chars[element] += len(text)
        for i in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[i]] += chars[i]
            articles[self.parent[i]] |= articles[i]
        hidden = [False] * len(self.tag)
        for i in range(1, len(self.tag)):
            holds = articles[i] if articles[0] else 2 * chars[i] > chars[0]
            hidden[i] = hidden[self.parent[i]] or self.named[i] and not holds
        return [block for block in self.blocks if not hidden[block[0]]]

    def holds(self, element: int, other: int) -> bool:
        return element <= other <= self.last[element]


def _content(page: _Page, blocks: list[tuple[int, str, int]], threshold: float) -> list[int]:
    """Elements whose tag paths have a ratio above the threshold."""
    sums: dict[int, list[int]] = {}
    for element, text, linked in blocks:
        path = sums.setdefault(page.kind[element], [0, 0, 0, ARTICLE_WEIGHT if page.article[element] else 1])
        path[0] += len(text) - linked
        path[1] += len(_PUNCTUATION.findall(text))
        path[2] += 1
    raw = [weight * (chars / n) * (1 + marks / n) for chars, marks, n, weight in sums.values()]
    around = [raw[0], *raw, raw[-1]]
    smooth = [(around[i] + 2 * around[i + 1] + around[i + 2]) / 4 for i in range(len(raw))]
    fused = {kind: (a * b) ** 0.5 for kind, a, b in zip(sums, raw, smooth)}
    least = threshold * sum(fused.values()) / len(fused)
    return [element for element, _, _ in blocks if fused[page.kind[element]] >= least]


def _containers(page: _Page, blocks: list[tuple[int, str, int]], content: list[int]) -> list[int]:
    """Elements that hold the content with its headings and short lines, in page order."""
    found: list[int] = []
    loose: list[int] = []
    for element in sorted(set(content)):
        if not page.article[element]:
            loose.append(element)
        elif not (found and page.holds(found[-1], element)):
            while page.tag[element] not in ARTICLES:
                element = page.parent[element]
            found.append(element)
    if not loose:
        return found
    places = sorted(element for element, _, _ in blocks)
    top = page.parent[loose[0]] if len(loose) == 1 else loose[0]
    while not page.holds(top, loose[-1]):
        top = page.parent[top]
    while top and page.parent[top]:  # headings beside the text belong to it
        up = page.parent[top]
        beside = (places[bisect_left(places, up):bisect_left(places, top)]
                  + places[bisect_right(places, page.last[top]):bisect_right(places, page.last[up])])
        if not all(page.tag[element] in HEADINGS for element in beside):
            break
        top = up
    if top:
        return sorted([*found, top])
    parts: list[int] = []  # only the page holds all of it: take its parts with content, and single lines beside them
    for element in loose:
        if not (parts and parts[-1] and page.holds(parts[-1], element)):
            while page.parent[element]:
                element = page.parent[element]
            parts.append(element)
    lines = [element for element in places if not page.parent[element] and page.tag[element] not in GROUPS]
    return sorted({*found, *parts, *lines})


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The article of one page: white space inside a block is one space, blocks are lines.

    ``threshold`` is the share of the mean path ratio from which a path counts as content.
    """
    read = _Page(page or "")
    blocks = read.visible()
    if not blocks:
        return ""
    starts, ends = [], []
    for element in _containers(read, blocks, _content(read, blocks, threshold)):
        starts.append(element)
        ends.append(max(read.last[element] if element else 0, ends[-1] if ends else 0))
    lines = []
    for element, text, _ in blocks:
        at = bisect_right(starts, element) - 1
        if at >= 0 and element <= ends[at]:
            lines.append(text)
    return "\n".join(lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 500):
            part = batch.slice(lo, 500)
            texts = [main_text(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """Main text of every row's page: (id, url, text, n_chars).

    Null or empty pages, and pages without content, have an empty text.
    Repeated rows stay; other columns are ignored.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    found = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
             .mapInArrow(_extract, f"id {kind}, url string, text string, n_chars long"))
    return found.withColumnsRenamed({"id": id_column, "url": url_column})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
