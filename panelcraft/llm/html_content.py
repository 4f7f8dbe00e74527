"""Main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page's events. They are gathered to
lines, one for each block of text, with the tags met on the way. The ratio of
text to tags, smoothed over neighbouring lines by a Gaussian, is high in
running text and low in lists of links; two clusters of their logarithms give
the threshold between them. The smallest part of the page that holds all lines
above it is the content, or the page's article element if there is one. Inside
it every block stays, short ones too, except parts below the threshold that are
nothing but links, and elements that say by name or class that they are no
article text. A class is not believed if its element holds the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import without

# Elements that hold no article text.
SKIPPED = frozenset("""
    aside audio button canvas datalist dialog embed fieldset footer form head iframe input label map menu nav
    noframes noscript object script select style svg template textarea title video
""".split())
# Words in class, id or role that mark menus, adverts, notices and comments.
SURROUNDINGS = re.compile(
    r"ads?|adsby\w*|advert\w*|banners?|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|menu|nav\w*|breadcrumbs?|"
    r"sidebar|footer|masthead|comments?|disqus|newsletter|pagination|complementary|contentinfo|dialog", re.I)
# Words that do so only without others: a market share is no share button.
ALONE = re.compile(r"alert|respond|replies|share|sharing|social|related|subscribe|signup|login|search", re.I)
# Words that add nothing to these.
PLACES = re.compile(
    r"\d\w*|top|bottom|left|right|main|site|page|post|entry|global|primary|secondary|wp|js|box|bar|block|area|section|wrap|wrapper|"
    r"container|content|inner|outer|list|item|items|links?|widgets?|slot|unit|form|button|buttons|icons?|panel|overlay", re.I)
# Words that say what a page has or how it looks, not what the element is.
STATES = re.compile(r"has|no|not|with|without|is|show|hide|hidden|open|closed|enabled|disabled", re.I)
BLOCKS = frozenset("""
    address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header
    hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARTS = frozenset("body div section td".split())
CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")
# An opening of these ends an open element of the same kind.
NOT_NESTED = frozenset("li dt dd option tr td th".split())
# An opening of these ends an open paragraph.
END_PARAGRAPH = BLOCKS | frozenset("aside dialog fieldset footer form menu nav search".split())

SIGMA = 1.0
# Characters for each tag from which a line is running text; still longer lines are no more so.
RUNNING_TEXT = 50


def is_marked(names: str) -> bool:
    """Whether one of the names in class, id or role says that an element is no article text."""
    for name in names.split():
        words = [w for w in re.split(r"[\W_]+", CAMEL_CASE.sub("-", name)) if w]
        if any(map(STATES.fullmatch, words)):
            continue
        telling = [w for w in words if not PLACES.fullmatch(w)]
        clear = [bool(SURROUNDINGS.fullmatch(w)) for w in telling]
        if telling and (clear[-1] or all(c or ALONE.fullmatch(w) for c, w in zip(clear, telling))):
            return True
    return False


@dataclass
class _Open:
    """An open element: what it means for the text inside."""

    tag: str = ""
    skipped: bool = False
    part: int = 0
    article: int = 0
    link: bool = False
    mark: int = 0


@dataclass
class _Line:
    text: str
    tags: int
    part: int
    article: int
    all_links: bool
    mark: int


class _Lines(HTMLParser):
    """Gathers the blocks of text with the tags before each.

    part: the part of the page around a line; above: for each part the one
    around it, which always has a lower number. mark: the innermost element
    around a line with a telling name, 0 for none; marks: for each of these the
    one around it. article: the outermost article element around a line, 0 for none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[_Open] = [_Open()]
        self.pieces: list[str] = []
        self.tags = 0
        self.all_links = True
        self.above = [0]
        self.marks = [0]
        self.articles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            now = self.open[-1]
            self.lines.append(_Line(text, self.tags, now.part, now.article, self.all_links, now.mark))
            self.tags = 0
        self.pieces = []
        self.all_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag in END_PARAGRAPH:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == "p":
                    self.end_line()
                    del self.open[depth:]
                    break
                if self.open[depth].tag in END_PARAGRAPH:
                    break
        if tag == "hr":
            return
        if tag in NOT_NESTED and self.open[-1].tag == tag:
            self.open.pop()
        now = replace(self.open[-1], tag=tag)
        now.link |= tag == "a"
        now.skipped |= tag in SKIPPED or tag == "header" and not now.article
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if names and tag not in ("html", "body") and is_marked(names):
            if tag in BLOCKS:
                self.marks.append(now.mark)
                now.mark = len(self.marks) - 1
            else:
                # Within a line there is no room for an article.
                now.skipped = True
        if tag in ("article", "main") and not now.article:
            self.articles += 1
            now.article = self.articles
        if tag in PARTS or tag in ("article", "main"):
            self.above.append(now.part)
            now.part = len(self.above) - 1
        self.open.append(now)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in ("article", "body") and tag not in ("body", "html"):
                return

    def handle_data(self, data: str) -> None:
        now = self.open[-1]
        if not now.skipped:
            self.pieces.append(data)
            self.all_links = self.all_links and (now.link or not data.strip())


def _without_surroundings(lines: list[_Line], marks: list[int]) -> list[_Line]:
    """The lines outside marked elements.

    A mark is ignored if the page's only articles lie inside it, of which the
    one with most text counts, or on a page without any if most text does.
    """
    believed = [mark > 0 for mark in range(len(marks))]

    def chain(mark: int) -> Iterator[int]:
        while mark:
            yield mark
            mark = marks[mark]

    size = [0] * len(marks)
    articles: dict[int, int] = {}
    for line in lines:
        for mark in chain(line.mark):
            size[mark] += len(line.text)
        if line.article:
            articles[line.article] = articles.get(line.article, 0) + len(line.text)
    if articles:
        around = {a: set.intersection(*[set(chain(line.mark)) for line in lines if line.article == a]) for a in articles}
        if all(around.values()):
            for mark in around[max(articles, key=articles.get)]:
                believed[mark] = False
    else:
        total = sum(len(line.text) for line in lines)
        believed = [b and 2 * n <= total for b, n in zip(believed, size)]
    return [line for line in lines if not any(believed[mark] for mark in chain(line.mark))]


def _threshold(ratios: np.ndarray) -> float:
    """The middle between the centres of two clusters of the ratios."""
    low, high = ratios.min(), ratios.max()
    while True:
        middle = (low + high) / 2
        above = ratios >= middle
        if above.all():
            return middle
        new = ratios[~above].mean(), ratios[above].mean()
        if new == (low, high):
            return middle
        low, high = new


def _inside_common_part(content: set[int], above: list[int]) -> list[bool]:
    """For each part, whether it lies in the smallest one that holds all of ``content``."""
    joint = set(content)
    while len(joint) > 1:
        last = max(joint)
        joint.remove(last)
        joint.add(above[last])
    inside: list[bool] = []
    for part, around in enumerate(above):
        inside.append(part in joint or part > 0 and inside[around])
    return inside


def main_text(html: str | None) -> str:
    """The page's article, one block to a line; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _without_surroundings(parser.lines, parser.marks)
    in_article = any(line.article for line in lines)
    if in_article:
        lines = [line for line in lines if line.article]
    if not lines:
        return ""
    ratios = np.log([min(len(line.text) / max(line.tags, 1), RUNNING_TEXT) for line in lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 3, "edge"), weights / weights.sum(), "valid")
    # Equal ratios may differ by rounding after the smoothing.
    least = _threshold(smooth) - 1e-9
    content = {line.part for line, ratio in zip(lines, smooth) if ratio >= least}
    worded = content | {line.part for line in lines if not line.all_links}
    if not in_article:
        inside = _inside_common_part(content, parser.above)
        lines = [line for line in lines if inside[line.part]]
    return "\n".join(line.text for line in lines if line.part in worded)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``: the main text of the whole ``html``.

    White space inside a block becomes one space. A NULL or empty page, or one
    without article text, gives an empty text. An input column text is replaced.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html], pa.string())

    return without(pages, ["text"]).withColumn("text", extract("html"))
