"""Extracts the main text of web pages from text-to-tag ratios.

A streaming parser turns the page into lines, one per block of text, and notes how much text
and how many tags each has. The ratios, smoothed along the page with a Gaussian, fall into
two clusters, text and surroundings. The smallest part of the page that holds all lines of
the text cluster is the article; all other lines in it belong to it, however short.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.tables import keeps_column_names
from tidemark.llm.words import text_slices

# Elements that begin and end a line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
HIDDEN = set("script style noscript template title select textarea button iframe object svg math".split())
# Elements that surround an article, unless they hold it.
AROUND = set("nav aside footer form menu dialog header".split())
# Elements that may stand in a page's head; any other begins its body.
HEAD = set("head title style script noscript template base link meta".split())


def _names(first: str, second: str) -> set[str]:
    return {f"{a}-{b}" for a in first.split() for b in second.split()}


# Whole class names, ids and roles of parts that surround an article.
SURROUNDINGS = (
    set(
        "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
        "cookies copyright disqus disqus_thread footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
        "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
    )
    | _names("site global", "header footer nav navigation menu")
    | _names("main top primary secondary footer header", "nav navigation menu")
    | _names("page main", "footer")
    | _names("left right primary secondary", "sidebar")
    | _names("sidebar footer", "widget widgets")
    | _names("widget comments sidebar", "area")
    | _names("cookie cookies consent gdpr", "notice banner bar popup consent message")
    | _names("related recommended", "posts articles stories links")
    | _names("share sharing social", "buttons links icons bar")
    | _names("comment comments", "list section form")
    | _names("ad ads advert", "container wrapper slot banner unit box")
    | _names("newsletter", "signup form box")
)
# Words that mark such a part in longer names too: user-comments, sidebar-right, cookie-banner-wrapper.
TELLING = set(
    "ad ads advert adverts advertisement comments cookie cookies disqus footer header modal navbar newsletter popup promo "
    "sidebar sponsor sponsored".split()
)
# A name with one of these tells what its element contains or lacks: has-sidebar, no-header.
CONTAINS = {"has", "with", "no", "without"}
NAME_WORD = re.compile(r"[a-z0-9]+")
CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
PARTS = {"article", "main", "section", "div", "table", "td", "body"}
HEADINGS = {"h1", "h2", "h3"}
# Elements that an opening tag of the same kind (or of a block, for p) closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "a"}
SPACE = re.compile(r"\s+")
SMOOTHING = 1.0


@dataclass
class Line:
    text: str
    tags: int
    part: int  # number of the innermost part of the page that holds it
    heading: bool
    linked: int  # characters inside links


@dataclass
class Part:
    parent: int
    tag: str
    surrounding: bool
    article: int  # number of the innermost article or main element, itself included; 0 for none
    leads: bool = False  # holds the first heading, article or main element of the page
    titled: bool = False  # holds the first heading of the article around it


def _surrounds(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's tag or attributes say that it stands around the article.

    That is a first guess: an element that turns out to hold the article stays.
    """
    if tag in AROUND and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    given = {name: (value or "").lower() for name, value in attrs}
    if "hidden" in given or CONCEALED.search(given.get("style", "")):
        return True
    for name in (n for key in ("class", "id", "role") for n in given.get(key, "").split()):
        if name in SURROUNDINGS:
            return True
        words = set(NAME_WORD.findall(name))
        telling = words & TELLING - ({"header", "footer"} if in_article else set())
        if telling and not words & CONTAINS and (tag in PARTS or tag in ("ul", "ol")):
            return True
    return False


class Open(NamedTuple):
    tag: str
    hidden: bool
    part: int
    linked: bool
    heading: bool


class _Lines(HTMLParser):
    """Collects a page's lines and parts from parser events, holding no tree of elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts = [Part(0, "html", False, 0)]
        self.open = [Open("", False, 0, False, False)]
        self.seen: set[tuple[str, int]] = set()
        self.text: list[str] = []
        self.title: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1].part, self.open[-1].heading, self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        at = next((i for i, element in enumerate(self.open[:3]) if element.tag == "head"), None)
        if at is not None:
            del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "body" or tag not in HEAD and not self.open[-1].hidden:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS and self.open[-1].tag == "p" or tag in SELF_CLOSING and self.open[-1].tag == tag:
            self.open.pop()
        _, hidden, part, linked, heading = self.open[-1]
        hidden = hidden or tag in HIDDEN
        article = self.parts[part].article
        surrounding = _surrounds(tag, attrs, article > 0)
        if not hidden and tag in ("h1", "article", "main"):
            self.note_first(tag, part)
        if not hidden and (surrounding or tag in PARTS):
            self.parts.append(Part(part, tag, surrounding, article))
            part = len(self.parts) - 1
            if tag in ("article", "main"):
                self.parts[part].article = part
        heading = tag in HEADINGS or heading and tag not in BLOCKS
        self.open.append(Open(tag, hidden, part, linked or tag == "a", heading))

    def note_first(self, tag: str, part: int) -> None:
        """Mark the parts around the page's first element of this kind, and around an article's first heading."""
        article = self.parts[part].article
        first, titles = (tag, 0) not in self.seen, tag == "h1" and article and (tag, article) not in self.seen
        self.seen |= {(tag, 0), (tag, article)}
        while part and (first or titles):
            titles = titles and part != article
            self.parts[part].leads |= first
            self.parts[part].titled |= bool(titles)
            part = self.parts[part].parent

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        if self.open[-1].tag == "title":
            self.title.append(data)
        if self.open[-1].hidden:
            return
        if self.open[-1].tag == "head" and not data.isspace():
            self.end_head()
        self.text.append(data)
        if self.open[-1].linked:
            self.linked += len(data)


def _ratios(lines: list[Line]) -> np.ndarray:
    """Text per tag of each line, smoothed along the page."""
    ratio = np.array([len(line.text) / max(line.tags, 1) for line in lines], float)
    reach = np.arange(-3, 4)
    weights = np.exp(-((reach / SMOOTHING) ** 2) / 2)
    smooth = np.convolve(ratio, weights, "same")[: len(ratio)] if len(ratio) >= len(reach) else None
    if smooth is None:
        padded = np.pad(ratio, 3)
        smooth = np.convolve(padded, weights, "same")[3 : 3 + len(ratio)]
    present = np.convolve(np.pad(np.ones(len(ratio)), 3), weights, "same")[3 : 3 + len(ratio)]
    return smooth / present


def _threshold(values: np.ndarray) -> float:
    """Halfway between the centres of the two clusters that the values fall into."""
    low, high = values.min(), values.max()
    for _ in range(20):
        middle = (low + high) / 2
        upper = values >= middle
        if upper.all():
            break
        low, high = values[~upper].mean(), values[upper].mean()
    return (low + high) / 2


def _dense(lines: list[Line]) -> list[Line]:
    """The lines of the text cluster."""
    ratios = _ratios(lines)
    return [line for line, is_text in zip(lines, ratios >= _threshold(ratios)) if is_text]


def _sizes(parts: list[Part], lines: list[Line], size=lambda line: len(line.text)) -> list[int]:
    """The size of all lines in each part, those of inner parts included."""
    sizes = [0] * len(parts)
    for line in lines:
        sizes[line.part] += size(line)
    for number in range(len(parts) - 1, 0, -1):
        sizes[parts[number].parent] += sizes[number]
    return sizes


def _without_surroundings(parts: list[Part], lines: list[Line]) -> list[Line]:
    """The lines outside menus, sidebars and the like.

    A part that looks like surroundings but holds the article is a plain container: a form
    around the whole page, or the header of an article with its title.
    """
    dense = _dense(lines)
    sizes = _sizes(parts, dense)

    def outside(holds_article) -> list[bool]:
        kept = [True] * len(parts)
        for number, part in enumerate(parts[1:], 1):
            plain = not part.surrounding or part.titled or 2 * sizes[number] > sizes[0] and holds_article(part)
            kept[number] = kept[part.parent] and plain
        return kept

    kept = outside(lambda part: part.leads or part.tag == "form")
    if not any(kept[line.part] for line in dense):
        kept = outside(lambda part: part.tag not in ("nav", "menu"))
    left, tags = [], 0
    for line in lines:
        tags += line.tags
        if kept[line.part]:
            left.append(replace(line, tags=tags))
            tags = 0
    return left


def _article(parts: list[Part], lines: list[Line]) -> tuple[int, int]:
    """The first and last number of the parts that make up the article."""
    dense = _dense(lines)
    inside = [replace(line, part=parts[line.part].article) for line in dense if parts[line.part].article]
    if 2 * sum(len(line.text) for line in inside) > sum(len(line.text) for line in dense):
        dense = inside
    sizes = _sizes(parts, dense)
    # Parts are numbered as they open, so the last one that holds everything is the smallest.
    chosen = max(number for number, size in enumerate(sizes) if size == sizes[0])
    # Short sections beside the text belong to it, unless they are mostly links.
    linked, total = _sizes(parts, lines, lambda line: line.linked), _sizes(parts, lines)
    while chosen and parts[chosen].tag != "main":
        parent = parts[chosen].parent
        if parts[chosen].article and not parts[parent].article or 2 * (linked[parent] - linked[chosen]) > total[parent] - total[chosen]:
            break
        chosen = parent
    last = list(range(len(parts)))
    for number in range(len(parts) - 1, 0, -1):
        last[parts[number].parent] = max(last[parts[number].parent], last[number])
    return chosen, last[chosen]


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_surroundings(parser.parts, parser.lines) if parser.lines else []
    if not lines:
        return ""
    first, last = _article(parser.parts, lines)
    texts = [line.text for line in lines if first <= line.part <= last]
    # A heading that the page is named after is the article's title, wherever it stands.
    name = SPACE.sub(" ", "".join(parser.title)).strip()
    title = next((line.text for line in parser.lines if line.heading and name.startswith(line.text)), None)
    return "\n".join(texts if title is None or title in texts else [title, *texts])


def _extract(batches, columns):
    for batch in text_slices(batches, "html"):
        texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
        kept = [batch.column(c) for c in columns]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*columns, "text", "n_chars"]
        )


@keeps_column_names
def extract_main_text(pages: DataFrame) -> DataFrame:
    """pages with `text`, the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments, and n_chars, its length in characters.

    Character references are decoded and white space within a block becomes one space.
    Null and empty pages, and pages without text, give an empty text. The column html is
    dropped; input columns named text or n_chars are replaced.
    """
    columns = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*columns).schema)
    return pages.select(*columns, "html").mapInArrow(
        lambda batches: _extract(batches, columns), f"{schema}, text string, n_chars long"
    )
