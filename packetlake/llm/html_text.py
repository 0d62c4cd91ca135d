"""Main text of web pages by tag-path ratios.

A page's text blocks are grouped by their path of tags from the root.  Paths of running
text have long blocks with much punctuation, paths of menus have short ones without.  Both
ratios are smoothed over the blocks in page order and multiplied into a weight per path.
Paths of great weight are running text; the page's text is the whole article around them,
with its headings and short parts.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
RAW = ("script", "style", "title", "textarea", "noscript", "iframe", "svg", "template", "select", "button", "object")
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a following element of the same group ends if their end tag is missing.
SIBLINGS = ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})
#: Elements that hold text beside the article, and words in class, id and role attributes that hint at it.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
               "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "pagination", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
#: Names of elements that hold readers' comments.
COMMENTS = re.compile(r"(?:\w*[-_])?(?:comments?|replies|disqus)(?:[-_]?(?:list|area|section|thread|wrap|wrapper|form|box|\d+))?")
#: Those of parts that may hold running text and still are no part of an article.
ADVERTS = {"ad", "ads", "advert", "adverts", "advertisement", "consent", "cookie", "cookies", "newsletter", "promo", "sponsored", "subscribe"}
#: Words that follow such a word in the names of parts beside the article, as in search-box; others, as in search-method, tell a topic.
FURNITURE = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "group", "header", "holder",
             "icon", "icons", "inner", "item", "items", "left", "link", "links", "list", "message", "module", "news", "outer", "overlay", "panel", "posts",
             "right", "section", "signup", "slot", "stories", "text", "title", "top", "topics", "unit", "widget", "wrap", "wrapper"}
#: Blocks of text proper, which are never the whole content.
LEAVES = {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr", "dt", "dd", "pre", "blockquote", "ul", "ol", "dl", "table", "tbody", "figure",
          "figcaption", "section"}
#: How much more a block counts within an article or main element.
ARTICLE = 2
#: The share of the greatest path's ratio from which a path counts as running text.
THRESHOLD = 0.1
#: The share of the running text's weight that the content element holds.
SHARE = 0.9

#: The attributes of a tag.  A tag without its end bracket ends where the next one starts.
ATTRIBUTES = r"""((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|(?=<)|\Z)"""
TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|(" + "|".join(RAW) + r")\b" + ATTRIBUTES + r".*?(?:</\1\s*>|\Z)|[!?][^<>]*(?:>|(?=<)|\Z)"
                 r"|(/?)([a-z][^\s/<>]*)" + ATTRIBUTES + ")", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?、。，]")


@dataclass(slots=True)
class Element:
    """An element of a page; ``above`` is the place of the nearest one around it that isn't inline, and ``path`` numbers its path of tags."""
    tag: str
    above: int
    path: int
    aside: bool
    article: bool
    linked: bool
    hint: str = ""


@dataclass(slots=True)
class Block:
    """A run of text and the place of the element that holds it."""
    text: str
    element: int
    aside: bool
    article: bool
    links: int


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool | str:
    """Whether an element is beside the article, or the word that hints at it, if its text must tell."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    if HIDDEN.search(attributes):
        return True
    # Ids of headings and sections are targets of links and tell their topic.
    heading = re.fullmatch("h[1-6]", tag)
    names = [(name.lower(), x) for name, value in NAMED.findall(attributes) for x in value.strip("\"'").lower().split()]
    if not heading and any(COMMENTS.fullmatch(x) for _, x in names):
        return True
    hints = {_hint(x) for name, x in names if name != "id" or not heading and tag != "section"} - {""}
    return next(iter(sorted(hints & ADVERTS) or sorted(hints)), False)


def _hint(name: str) -> str:
    """The word by which a name such as share-buttons tells a part beside the article, if any."""
    words = re.findall("[a-z]+", name)
    last = words[next((i for i, x in enumerate(words) if x in ASIDE_WORDS), len(words)):]
    if not last or words[0] in ("has", "with", "no") or not all(x in ASIDE_WORDS or x in FURNITURE for x in last):
        return ""
    return next((x for x in last if x in ADVERTS), last[0])


def _sums(elements: list[Element], blocks: list[Block], value: Callable[[Block], float]) -> list[float]:
    """The sum of a value over all blocks within each element."""
    total = [0] * len(elements)
    for block in blocks:
        total[block.element] += value(block)
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i].above] += total[i]
    return total


def _within(elements: list[Element], chosen: set[int]) -> list[bool]:
    """Whether each element is one of the chosen ones or within one."""
    found = [0 in chosen] * len(elements)
    for i in range(1, len(elements)):
        found[i] = i in chosen or found[elements[i].above]
    return found


def _judge_hints(elements: list[Element], blocks: list[Block]) -> None:
    """Marks the blocks of hinted elements that are beside the article.

    These hold links, or at most half of the article's text.  Within an article, text that
    runs at least half as well as the article on average stays unless it is an advert.
    Without article and main elements the whole page counts as the article.
    """
    open_ = [x for x in blocks if not x.aside]
    for tag in ("article", "main", ""):
        inside = _within(elements, {i for i, x in enumerate(elements) if x.tag == tag})
        if any(inside[x.element] for x in open_):
            break
    size, links, number, marks = (_sums(elements, open_, x) for x in (
        lambda x: len(x.text), lambda x: x.links, lambda x: 1, lambda x: len(PUNCTUATION.findall(x.text))))
    own = _sums(elements, open_, lambda x: len(x.text) * inside[x.element])
    runs = lambda i: size[i] * (marks[i] + 0.1 * number[i]) / max(number[i], 1) ** 2

    def is_beside(i: int, x: Element) -> bool:
        if 2 * links[i] > size[i]:
            return True
        return 2 * own[i] <= own[0] and (not tag or not inside[i] or x.hint in ADVERTS or 2 * runs(i) < runs(0))

    beside = _within(elements, {i for i, x in enumerate(elements) if x.hint and is_beside(i, x)})
    for block in open_:
        block.aside = beside[block.element]


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page and its text blocks in order, with character references decoded and white space made single.

    Takes time in proportion to the page's length, however broken its tags are.
    """
    elements, found, held, at, links = [Element("", 0, 0, False, False, False)], [], [], 0, 0
    paths: dict[tuple[int, str], int] = {}
    open_, count = [0], Counter()

    def hold(text: str) -> None:
        nonlocal links
        held.append(text)
        if elements[open_[-1]].linked:
            links += len(" ".join(html.unescape(text).split()))

    def holder() -> int:
        return elements[open_[-1]].above if elements[open_[-1]].tag in INLINE else open_[-1]

    def close_block() -> None:
        nonlocal links
        text, linked, links = " ".join(html.unescape("".join(held)).split()), links, 0
        held.clear()
        if text:
            last = elements[open_[-1]]
            found.append(Block(text, holder(), last.aside, last.article, linked))

    def close(place: int) -> None:
        """Ends the open element at a place and all within it."""
        while open_[-1] != place:
            count[elements[open_.pop()].tag] -= 1
        count[elements[open_.pop()].tag] -= 1

    for match in TAG.finditer(page):
        if match.start() > at:
            hold(page[at:match.start()])
        at = match.end()
        tag = (match[4] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            held.append(" ")
        if match[3]:
            if count[tag]:
                while elements[open_[-1]].tag != tag:
                    close(open_[-1])
                close(open_[-1])
        elif tag not in VOID:
            around = holder()
            if tag not in INLINE and elements[around].tag in next((x for x in SIBLINGS if tag in x), {"p"}):
                close(around)
                around = holder()
            last = elements[open_[-1]]
            own = _is_aside(tag, match[5], last.article)
            path = elements[around].path if tag in INLINE else paths.setdefault((elements[around].path, tag), len(paths) + 1)
            elements.append(Element(tag, around, path, last.aside or own is True, last.article or tag in ("article", "main"), last.linked or tag == "a",
                                    own if isinstance(own, str) and tag not in INLINE else ""))
            open_.append(len(elements) - 1)
            count[tag] += 1
    hold(page[at:])
    close_block()
    _judge_hints(elements, found)
    return elements, found


def _smoothed(values: list[float]) -> list[float]:
    """Each value with half the weight of its neighbours."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _article_around(elements: list[Element], content: int, kept: list[Block]) -> list[Block]:
    """The blocks of the article that the element ``content`` belongs to.

    That is all of the innermost article element around it.  Without one it is the main
    element or the page, less other articles and, on a page, less parts that are mostly links.
    """
    outer, place = {0}, content
    while place:
        outer.add(place)
        place = elements[place].above
    for tag in ("article", "main"):
        around = max((x for x in outer if elements[x].tag == tag), default=0)
        if around:
            break
    inside = _within(elements, {around or content})
    if around and elements[around].tag == "article" or not content:
        return [x for x in kept if inside[x.element]]
    own, articles = _within(elements, {content}), _within(elements, {i for i, x in enumerate(elements) if x.tag == "article"})
    # The outermost element of each one that doesn't hold the content.
    part = [0] * len(elements)
    for i in range(1, len(elements)):
        part[i] = part[elements[i].above] or (i if i not in outer else 0)
    size, links = defaultdict(int), defaultdict(int)
    for block in kept:
        size[part[block.element]] += len(block.text)
        links[part[block.element]] += block.links
    beside = lambda x: 2 * links[part[x.element]] > size[part[x.element]] if not around else not inside[x.element]
    return [x for x in kept if own[x.element] or not articles[x.element] and not beside(x)]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Of several article elements it is the one with nine tenths of the running text, or all if
    none has that much.
    """
    elements, every = parse(page or "")
    kept = [x for x in every if not x.aside] or [x for x in every if x.article]
    if not kept:
        return ""
    path = [elements[x.element].path for x in kept]
    number = Counter(path)
    length, marks, ratio = defaultdict(float), defaultdict(float), defaultdict(float)
    for x, own in zip(kept, path):
        length[own] += len(x.text) / number[own]
        marks[own] += len(PUNCTUATION.findall(x.text)) / number[own]
    fused = [a * (b + 0.1) * (ARTICLE if x.article else 1)
             for x, a, b in zip(kept, _smoothed([length[x] for x in path]), _smoothed([marks[x] for x in path]))]
    for own, value in zip(path, fused):
        ratio[own] += value / number[own]
    least = THRESHOLD * max(ratio.values())
    weights = {id(x): value * len(x.text) for x, own, value in zip(kept, path, fused) if ratio[own] >= least}
    weight = _sums(elements, kept, lambda x: weights.get(id(x), 0))
    content = max(i for i, x in enumerate(elements) if x.tag not in LEAVES and x.tag not in INLINE and weight[i] >= SHARE * weight[0])
    return "\n\n".join(x.text for x in _article_around(elements, content, kept))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(``key``, ``url``, text, n_chars) for every row of ``pages``.

    ``text`` is the article without menus, page headers and footers, sidebars, notices,
    adverts, forms and comments; it is empty for a null or empty page or one without text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((main_text(x.as_py()) for x in batch.column(2)), pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(read, f"id {kind}, url string, text string").toDF(key, url, "text")
            .withColumn("n_chars", F.length("text").cast("bigint")))
