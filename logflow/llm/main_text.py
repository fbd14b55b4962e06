"""Main text of web pages, found by scoring the elements that hold paragraphs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments and declarations, or a tag: its slash, name and attributes.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Class, id and role names of page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Names that open with these stand for reader comments even where they hold most of a page.
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus)", re.I)
# Elements whose content is not markup, elements never part of a text, and elements without content.
_RAW = frozenset("script style textarea title xmp noscript template".split())
_NEVER = frozenset("nav footer aside form button select dialog iframe object svg canvas audio video menu".split()) | _RAW
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# What an opening tag closes if it is still open, up to the nearest element of the second set.
_ITEMS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_SCOPE = {"table", "td", "th", "button", "object"}
_PARAGRAPHS = frozenset("p pre td blockquote".split())


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    dropped: bool = False
    wrapper_from: float = 1.0  # keep it after all with more than this share of the page's paragraph text
    prose: int = 0
    score: float = 0.0
    length: int = 0
    linked: int = 0
    commas: int = 0
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Build a page's tree; tags left open or closed wrongly are mended as browsers do."""
    root = node = Element("html", None)
    end = 0

    def close(tags: set[str], scope: set[str]) -> None:
        nonlocal node
        at = node
        while at.parent is not None and at.tag not in scope:
            if at.tag in tags:
                node = at.parent
                return
            at = at.parent

    tags = _MARKUP.finditer(html)
    for match in tags:
        if match.start() < end:
            continue
        if match.start() > end:
            node.children.append(html[end : match.start()])
        end = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            close({tag}, _SCOPE - {tag} if tag in ("p", *_INLINE) else set())
            continue
        if tag in _VOID:
            if tag in ("br", "hr"):
                node.children.append(" ")
            continue
        if tag in _ITEMS:
            close(*_ITEMS[tag])
        elif tag not in _INLINE and tag not in _RAW:
            close({"p"}, _SCOPE)
        names = " ".join("".join(x) for x in _NAMES.findall(match[3])) if "=" in match[3] else ""
        inside_article = tag == "header" and _within(node, "article")
        dropped = tag in _NEVER or tag == "header" and not inside_article or tag not in ("html", "body", "article", "main") and bool(_FURNITURE.search(names))
        child = Element(tag, node, dropped)
        if tag == "form" or tag not in _NEVER and tag != "header":
            child.wrapper_from = 0.95 if _COMMENTS.search(names) else 0.5
        node.children.append(child)
        if tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, end)
            end = closing.end() if closing else len(html)
        elif not match[3].endswith("/") or tag not in ("path", "g", "use"):
            node = child
    if end < len(html):
        node.children.append(html[end:])
    _keep_wrappers(root)
    return root


def _keep_wrappers(root: Element) -> None:
    """Keep elements named like furniture (``content has-sidebar``) and forms that wrap most of the page's paragraph text."""
    found, in_paragraph = [root], set()
    for node in found:
        if node.tag in _PARAGRAPHS or node.tag in _INLINE and node.parent in in_paragraph:
            in_paragraph.add(node)
        found += [x for x in node.children if isinstance(x, Element) and x.tag not in _RAW]
    for node in reversed(found):
        if node in in_paragraph:
            node.prose += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.parent is not None:
            node.parent.prose += node.prose
    for node in found:
        if node.dropped and node.prose > node.wrapper_from * root.prose:
            node.dropped = False


def _within(node: Element | None, tag: str) -> bool:
    while node is not None and node.tag != tag:
        node = node.parent
    return node is not None


def _elements(root: Element) -> list[Element]:
    """All elements kept, parents first."""
    found, at = [root], 0
    while at < len(found):
        found += [x for x in found[at].children if isinstance(x, Element) and not x.dropped]
        at += 1
    return found


def main_element(root: Element) -> list[Element]:
    """The best container and those of its siblings that belong to the text.

    Every paragraph gives points for its length and commas to its parent and
    half of them to its grandparent; a container's points are discounted by the
    share of its text that is in links.
    """
    elements = _elements(root)
    for node in reversed(elements):
        for child in node.children:
            if isinstance(child, str):
                size = len(child.strip())
                node.length, node.commas = node.length + size, node.commas + child.count(",")
            elif not child.dropped:
                node.length, node.linked, node.commas = node.length + child.length, node.linked + child.linked, node.commas + child.commas
        if node.tag == "a":
            node.linked = node.length
    for node in elements:
        if node.tag in _PARAGRAPHS and node.length and node.parent is not None:
            points = 1 + node.commas + node.length / 100
            node.parent.score += points
            if node.parent.parent is not None:
                node.parent.parent.score += points / 2
    worth = {node: node.score * (1 - node.linked / max(node.length, 1)) for node in elements}
    best = max(elements, key=worth.get)
    if worth[best] <= 0:
        return [root]
    while best.parent is not None and best.tag not in ("article", "main") and _within(best.parent, "article"):
        best = best.parent
    if best.parent is None or best.tag == "body":
        return [best]

    def belongs(node: Element) -> bool:
        if node is best or worth[node] >= 0.2 * worth[best]:
            return True
        return node.tag == "p" and node.length > 80 and node.linked < 0.25 * node.length

    return [x for x in best.parent.children if isinstance(x, Element) and not x.dropped and belongs(x)]


def main_text(html: str | None) -> str:
    """Text of a page's main element, blocks in order and joined by one space."""
    if not html:
        return ""
    pieces: list[str] = []
    waiting: list[Element | str] = main_element(parse(html))[::-1]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            pieces.append(node)
        elif not node.dropped:
            gap = [] if node.tag in _INLINE else [" "]
            waiting += gap + node.children[::-1] + gap
    return " ".join(unescape("".join(pieces)).split())


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to the rows of ``pages``.

    Left out are menus, page headers and footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments.  Character references are
    decoded and white space becomes one space.  An element named like one of these
    stays if most of the page's paragraphs are in it.  A null or empty page has an
    empty text; a page without paragraphs gives all its text that is no
    furniture.  Columns of these names in ``pages`` are replaced.
    """

    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in pages:
            yield html.map(main_text, na_action=None).astype(object)

    text = F.pandas_udf(extract, "string")(F.col(html_column))
    return pages.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
