"""Extracting the main text of web pages by scoring their element trees.

Each paragraph gives points for its length and commas to the elements around it, fewer the
further out they are. An element's points are discounted by the share of its text that
stands in links. The article element around the best element is the article's container.
On pages without one it is the smallest element around the best that leaves no text out but
links, within the page's main element if that is marked. All of the container is kept except
parts marked as menus, adverts, comments and the like, and links alone before its first text.
Beside an article element, further articles, sections, lists, tables, figures and quotes are
kept unless they are mostly links; single lines there are notices.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.words import slices, with_fields

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>?""",
    re.DOTALL)
_LABEL = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold an article's text.
DROPPED = frozenset("""script style textarea title noscript template iframe nav footer aside form
    button select option svg canvas object audio video dialog menu head""".split())
#: Elements that start a block of text of their own.
BLOCKS = frozenset("""html body p div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td
    th blockquote pre section article main header footer aside nav form fieldset figure figcaption
    address hr details summary center dialog menu caption""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are scored: blocks and the page.
HOLDERS = BLOCKS | {"#page"}
#: Words in a class, id or role that mark other parts of a page than the article.
OTHER_PARTS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments complementary contentinfo cookie cookies consent disqus footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Class names with one of these words tell what a page has, not what the element is.
MODIFIERS = frozenset("has no with without".split())
#: Elements that hold more of the article when they stand beside it.
ARTICLE_PARTS = frozenset("article section div ul ol dl table figure blockquote pre details".split())
#: How many elements around a paragraph get points for it.
REACH = 5
#: Open elements that a new one of the same set closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(eq=False)
class Element:
    """One element of a page.

    ``other``: its tag, or ``labelled``: its class, marks another part of the page than the
    article. ``block`` is the innermost block that it is or stands in.
    """

    tag: str
    parent: Element | None
    other: bool = False
    labelled: bool = False
    dropped: bool = False
    nested: bool = False
    points: float = 0.0
    length: int = 0
    linked: int = 0
    texts: int = 0

    def __post_init__(self) -> None:
        above = self.parent
        self.inside = self.tag in ("article", "main") or bool(above and above.inside)
        self.block: Element | None = self if self.tag in HOLDERS else above and above.block

    @property
    def link_share(self) -> float:
        return self.linked / self.length if self.length else 0.0

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_share)

    def around(self) -> Iterator[Element]:
        element: Element | None = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    """A run of text between two block boundaries, and the element that holds it.

    ``own``: it has words outside links, or is a heading.
    """

    element: Element
    parts: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    own: bool = False


def _other_part(tag: str, attributes: str, parent: Element) -> bool:
    """Whether the tag, or being hidden, rules an element out."""
    # An article's own header holds its title.
    return tag in DROPPED or tag == "header" and not parent.inside or (
        tag not in ("html", "body", "article", "main") and bool(_HIDDEN.search(attributes)))


def _labelled(tag: str, attributes: str, parent: Element) -> bool:
    """Whether a class, id or role names another part of the page."""
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    other = OTHER_PARTS - {"header"} if parent.inside else OTHER_PARTS
    for name in " ".join("".join(m) + " " for m in _LABEL.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & other and not words & MODIFIERS:
            return True
    return False


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, outer ones first, and its blocks of text in order."""
    root = Element("#page", None)
    elements, opened = [root], Counter()
    current, link = root, 0
    blocks = [Block(root)]

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if link:
                blocks[-1].linked += len("".join(text.split()))
            elif not blocks[-1].own:
                blocks[-1].own = any(map(str.isalnum, text))

    def close(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            opened[current.tag] -= 1
            current = current.parent

    at = 0
    while found := _TOKEN.search(page, at):
        add(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "a":
                link = max(0, link - 1)
            if opened[tag]:
                close(next(e for e in current.around() if e.tag == tag))
            if tag in BLOCKS:
                blocks.append(Block(current))
            continue
        if tag == "br":
            add(" ")
        if tag in VOID and tag != "hr":
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in BLOCKS:
            link = 0
            closes = _CLOSES.get(tag, set()) | {"p"}
            while current.block.tag in closes:
                close(current.block)
            current.block.nested = True
        if tag != "hr":
            current = Element(tag, current, _other_part(tag, found[3], current),
                              _labelled(tag, found[3], current))
            elements.append(current)
            opened[tag] += 1
        if tag == "a":
            link += 1
        if tag in BLOCKS:
            blocks.append(Block(current))
    add(html.unescape(page[at:]))
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
        block.own |= block.element.tag in HEADINGS
    _drop(elements)
    return elements, [b for b in blocks if b.text and not b.element.dropped]


def _drop(elements: list[Element]) -> None:
    """Drop other parts of the page with all that they hold, but not its only articles."""
    def spread() -> bool:
        for element in elements[1:]:
            element.dropped = element.other or element.labelled or element.parent.dropped
        return all(e.dropped for e in articles)

    articles = [e for e in elements if e.tag in ("article", "main")]
    if spread() and articles:
        seen = set()
        for article in articles:
            for element in article.around():
                if element in seen:
                    break
                seen.add(element)
                element.labelled = False
        spread()


def _within(elements: list[Element], chosen: Element) -> set[Element]:
    """``chosen`` and all elements in it."""
    found = {chosen}
    for element in elements:
        if element.parent in found:
            found.add(element)
    return found


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, with an empty line between them."""
    elements, blocks = parse(page or "")
    if not blocks:
        return ""
    for block in blocks:
        points = 1 + block.text.count(",") + min(len(block.text) / 100, 3)
        if block.element.tag in HEADINGS | {"li", "td", "th"}:
            points /= 2
        holder = block.element.block
        holder.length += len(block.text)
        holder.linked += block.linked
        holder.texts += block.own
        for level in range(1, REACH + 1):
            if not holder.parent:
                break
            holder = holder.parent.block
            holder.points += points / (1, 2, 3 * level)[min(level, 3) - 1]
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.linked += element.linked
        element.parent.texts += element.texts
    best = max((e for e in reversed(elements) if e.length), key=lambda e: e.score)
    article = next((e for e in best.around() if e.tag == "article"), None)
    if not article:
        # Many short lines around an article can outscore it, but not outweigh it.
        held = _within(elements, best)
        article = next((e for e in elements if e.tag == "article" and e in held
                        and 2 * (e.length - e.linked) > best.length - best.linked), None)
    if not article:
        texts = sum(b.own for b in blocks)
        whole = next(e for e in best.around() if e.tag == "main" or e.tag in HOLDERS and e.texts == texts)
        held = _within(elements, whole)
        inside = [b for b in blocks if not texts or b.element in held]
        first = next((i for i, b in enumerate(inside) if b.own), 0)
        return "\n\n".join(b.text for b in inside[first:])
    kept = set()
    for element in elements:
        beside = element.parent is article.parent and element.tag in ARTICLE_PARTS
        # A div without blocks in it is a single line.
        if element is article or element.parent in kept or beside and element.link_share < 0.5 and (
                element.nested or element.tag != "div"):
            kept.add(element)
    return "\n\n".join(b.text for b in blocks if b.element in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``: the main text of each page.

    Character references are decoded and white space within a block becomes one space. Null
    or empty pages, and pages without text of their own, have an empty text. Other columns
    stay, but a column ``text`` that is there already is replaced.
    """
    rest = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "html"):
            texts = [main_text(page) for page in rows["html"].to_pylist()]
            yield pa.record_batch([rows[c] for c in rest] + [pa.array(texts, pa.string())],
                                  [*rest, "text"])

    return pages.select(*rest, "html").mapInArrow(
        extract, with_fields(pages.select(rest).schema, "text string"))
