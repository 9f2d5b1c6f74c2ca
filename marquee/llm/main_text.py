"""The main text of web pages, by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORD = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")

#: Elements whose content is text as it stands, up to their end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "noscript", "iframe", "noembed", "noframes", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements that never hold main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "option", "datalist", "menu", "dialog", "svg", "math", "canvas",
         "audio", "video", "object", "map", "applet", *RAW}
#: Words in an element's class, id or role that speak against it: it is no part of the article unless it holds the article.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "header",
               "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
               "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
               "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Those of them that mark what readers wrote, which may be longer than the article.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
#: An open element that a start tag closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}
BLOCKS_IN = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "blockquote", "body"}
CLOSE_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
           "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3"}
#: What holds all of a page.
PAGE = {"body", "html", ""}


@dataclass
class Element:
    tag: str
    path: str
    parent: Element | None
    aside: bool
    #: The words that speak against it.
    doubts: frozenset[str] = frozenset()
    article: Element | None = None

    def up(self) -> Iterator[Element]:
        at = self
        while at:
            yield at
            at = at.parent


@dataclass
class Block:
    """Text between two block boundaries, in the element where it began."""

    element: Element
    parts: list[str] = field(default_factory=list)


def _doubts(tag: str, attributes: str) -> frozenset[str]:
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return frozenset()
    hints = " ".join("".join(m) for m in HINT.findall(attributes))
    return frozenset(ASIDE_WORDS.intersection(WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", hints).lower())))


def _is_aside(tag: str, attributes: str, parent: Element) -> bool:
    if parent.aside or tag in ASIDE or tag == "header" and not parent.article:
        return True
    return bool(attributes) and tag not in ("html", "body", "article", "main") and bool(HIDDEN.search(attributes))


def blocks(page: str) -> list[Block]:
    """A page's text in blocks, without what can't be main text.  Unclosed and misplaced tags are taken as browsers do."""
    root = Element("", "", None, False)
    top, at, out = root, 0, [Block(root)]
    while at < len(page):
        tag = TAG.search(page, at)
        if not top.aside and (text := page[at : tag.start() if tag else len(page)]):
            out[-1].parts.append(html.unescape(text))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            out.append(Block(top))
        if tag[1] or tag[4]:
            closed = next((e for e in top.up() if e.tag == name or e.tag in ARTICLE and name in INLINE), None)
            if closed and closed.tag == name:
                top = closed.parent
                out[-1].element = top
            continue
        closes = {"p"} if name in CLOSE_P else CLOSES.get(name, ())
        for e in top.up() if closes else ():
            if e.tag in closes:
                top = e.parent
            elif e.tag in BLOCKS_IN:
                break
        if name in VOID:
            continue
        attributes = tag[3] or tag[6] or ""
        own = Element(name, f"{top.path}/{name}", top, _is_aside(name, attributes, top), _doubts(name, attributes))
        own.article = own if name in ARTICLE else top.article
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not attributes.endswith("/") or name not in ("svg", "path"):
            top = own
            if name not in INLINE:
                out[-1].element = own
    return _without_doubtful([b for b in out if not b.element.aside and any(not p.isspace() for p in b.parts)])


def _without_doubtful(found: list[Block]) -> list[Block]:
    """The blocks without elements that words speak against.

    An element stays if it holds the page's first article, or most of the text that scores as content; nearly all of it
    if the words are about comments.
    """
    if not any(e.doubts for b in found for e in b.element.up()):
        return found
    inside, total = _content_inside(found, _is_content(content_scores(found)))
    first = next((b.element.article for b in found if b.element.article and not b.element.article.doubts), None)
    holders = {id(e) for e in first.up()} if first else set()

    def stays(e: Element) -> bool:
        return not e.doubts or id(e) in holders or inside[id(e)] > (0.9 if e.doubts & COMMENT_WORDS else 0.5) * total

    return [b for b in found if all(map(stays, b.element.up()))]


def content_scores(found: list[Block]) -> np.ndarray:
    """Each block's score: text length and punctuation per block of its tag path, smoothed along the page and fused."""
    texts = ["".join(b.parts) for b in found]
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for b, text in zip(found, texts, strict=True):
        sums[b.element.path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([sums[b.element.path][:2] / sums[b.element.path][2] for b in found])
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    weight = np.convolve(np.ones(len(found)), kernel)[2:-2]
    length, marks = (np.convolve(r, kernel)[2:-2] / weight for r in ratios.T)
    return length * (1 + marks)


def _is_content(scores: np.ndarray) -> np.ndarray:
    return scores >= min(scores.std(), scores.mean())


def _content_inside(found: list[Block], content: np.ndarray) -> tuple[dict[int, int], int]:
    """How much text of the chosen blocks each element holds, by its ``id``, and how much there is."""
    inside: dict[int, int] = defaultdict(int)
    total = 0
    for b, chosen in zip(found, content, strict=True):
        size = sum(map(len, b.parts)) * bool(chosen)
        total += size
        for e in b.element.up():
            inside[id(e)] += size
    return inside, total


def _is_prose(block: Block) -> bool:
    """Whether a block is a heading or has a sentence, unlike menus and notices beside an article."""
    text = "".join(block.parts)
    return any(e.tag in HEADINGS for e in block.element.up()) or len(text.split()) >= 8 and bool(PUNCTUATION.search(text))


def _goes_with(block: Block, area: Element) -> bool:
    """Whether a block beside the area can be the article's: a heading, or a sentence in an element that holds the area too.

    An advert or a footer has a sentence as well, but stands in an element of its own right on the page.
    """
    if not _is_prose(block):
        return False
    holder = next(e for e in block.element.up() if e.tag in BLOCKS_IN or not e.parent)
    above = {id(e) for e in area.up()}
    within = holder.parent if holder.parent and holder.parent.tag not in PAGE else holder
    return id(holder) in above or id(within) in above or any(e.tag in HEADINGS for e in block.element.up())


def main_text(page: str | None) -> str:
    """The article's text: white space made single spaces, blocks joined by one.

    Blocks on paths whose score is above the threshold, the scores' standard deviation or their mean if that is less,
    show where the article is: around the path that scores highest in all, in the innermost element that holds nearly all of their text, and the headings and
    sentences among them or right beside it, however long the rest is.  All of that element's blocks are returned, short ones too, but for
    menus, notices, comments and the like.

    Where no tag or name tells what an element is for, an article shorter than what stands around it may come with that.
    """
    found = blocks(page or "")
    if not found:
        return ""
    scores = content_scores(found)
    content = _is_content(scores)
    inside, total = _content_inside(found, content)
    paths: dict[str, float] = defaultdict(float)
    for b, score in zip(found, scores, strict=True):
        paths[b.element.path] += score
    chosen = [b for b, chosen in zip(found, content, strict=True) if chosen]
    longest = max(chosen, key=lambda b: (paths[b.element.path], sum(map(len, b.parts))))
    article = longest.element.article
    if article and inside[id(article)] >= 0.5 * total:
        while article.parent.article and inside[id(article)] < 0.9 * inside[id(article.parent.article)]:
            article = article.parent.article
        area = article
    else:
        area = next(e for e in longest.element.up() if inside[id(e)] >= 0.9 * total)
        if area.tag in PAGE:  # a short article among adverts and the like
            area = next(e for e in longest.element.up() if inside[id(e)] > 0.5 * total)
        within = [i for i, b in enumerate(found) if any(e is area for e in b.element.up())]
        first, last = within[0], within[-1]
        while first and _goes_with(found[first - 1], area):
            first -= 1
        while last + 1 < len(found) and _goes_with(found[last + 1], area):
            last += 1
        beside = [b for i, b in enumerate(found) if first <= i <= last or content[i] and _goes_with(b, area)]
        holders = set.intersection(*({id(e) for e in b.element.up()} for b in beside))
        area = next(e for e in area.up() if id(e) in holders)
        while area.tag in INLINE or area.tag in CLOSE_P - BLOCKS_IN or area.tag in ("li", "td", "tr"):
            area = area.parent  # a page with one paragraph: its heading stands beside it
    kept = ("".join(b.parts) for b in found if any(e is area for e in b.element.up()))
    return " ".join(" ".join(kept).split())


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Every row with its page replaced by the columns ``text`` (empty if there is none) and ``n_chars``.

    Null, empty and broken pages give what text they hold.  Columns of those names are replaced, others pass.
    """
    rows = pages.select(*(f"`{c}`" for c in pages.columns if c not in ("text", "n_chars") or c == html_column))
    kept = [c for c in rows.columns if c != html_column]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html_column)]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  [*kept, "text", "n_chars"])

    from pyspark.sql.types import LongType, StringType, StructType

    schema = StructType([rows.schema[c] for c in kept]).add("text", StringType()).add("n_chars", LongType())
    return rows.mapInArrow(extract, schema)
