"""Main text of web pages by scoring the document tree.

Paragraphs give points for their length and commas to the elements around them, fewer the
farther away and fewer the more of their text is links.  The element with most points is
the article's container; it is kept with those of its siblings that read like text.  Menus,
headers, footers, sidebars, notices, adverts, forms, scripts and comments never count; an element
that only has the name of one, or is a form around the page, counts if it holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.llm.common import map_batches

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[/!?]", re.S)
_QUOTE_OR_END = re.compile("""[>"']""")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is no markup: it ends at their own end tag only.
_RAW = frozenset("script style textarea title noscript template iframe svg math xmp noembed noframes".split())
# Elements that stand for other things than an article's text.
_OTHER = frozenset("nav header footer aside dialog menu head".split())
# Those that may stand in the middle of a sentence.
_CONTROLS = frozenset(("button", "select"))
# Words in an element's class, id or role that mark it as such.
_OTHER_NAMES = frozenset("""
    ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted
    related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
# Those that other people's texts go by, which can be longer than the article.
_ANSWERS = frozenset("comment comments disqus related replies reply respond".split())
_ADVERTS = frozenset("ad ads advert advertisement adverts advertising promo promoted sponsor sponsored".split())
# First parts of names that tell what an element has around or in it, not what it is.
_HAS = frozenset("has with no without".split())
_BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_EMPTY = frozenset(("hr",))
# Start tags that end an open element of these kinds, up to the list or table they are in.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset(("ul", "ol", "dl", "table", "menu"))
# Elements that hold an article whatever their names say.
_WHOLE = frozenset("html body article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_READS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())


class _Node:
    __slots__ = ("tag", "parent", "skipped", "in_article", "points", "chars", "linked", "doubt", "leads", "marked", "outside")

    def __init__(self, tag: str, parent: _Node | None, skipped: bool, doubt: int = 0):
        self.tag, self.parent, self.skipped, self.doubt, self.leads = tag, parent, skipped, doubt, False
        self.in_article = tag == "article" or parent is not None and parent.in_article
        # How many elements of each kind were open around the list or table that this one is in.
        self.outside = parent.outside if parent else Counter()
        self.points = self.chars = self.linked = 0


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    blocks, nodes = _blocks(html)
    _mark(nodes, lambda n: n.doubt == 2 and not n.leads)
    blocks = [b for b in blocks if not b[0].marked]
    best = _score(blocks, nodes)
    if any(n.doubt for n in nodes):
        around = {id(n) for n in _upwards(best)}
        _mark(nodes, lambda n: n.doubt and id(n) not in around)
        blocks = [b for b in blocks if not b[0].marked]
        best = _score(blocks, nodes)
    if not best:
        return ""
    article = next((n for n in _upwards(best) if n.tag == "article"), None)
    whole = article or best
    _mark(nodes, lambda n: n is whole or not article and best.parent and n.parent is best.parent and 3 * n.linked < n.chars)
    return "\n".join(text for node, text, _ in blocks if node.marked)


def _mark(nodes: list[_Node], chosen: Callable[[_Node], bool]) -> None:
    """Mark the chosen elements and all inside them; parents come before their children."""
    for node in nodes:
        node.marked = bool(node.parent and node.parent.marked or chosen(node))


def _score(blocks: list[tuple[_Node, str, int]], nodes: list[_Node]) -> _Node | None:
    """The element with most points, the inner one of equals, if any has some."""
    for node in nodes:
        node.points = node.chars = node.linked = 0
    for node, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        node.chars += len(text)
        node.linked += linked
        share, near = 1.0, node if node.tag not in _READS else node.parent
        while near and share > 0.1:
            near.points += points * share
            share /= 2
            near = near.parent
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    return max((n for n in nodes if n.points > 0), key=lambda n: (n.points * (1 - n.linked / n.chars), -n.chars), default=None)


def _upwards(node: _Node | None) -> Iterator[_Node]:
    while node:
        yield node
        node = node.parent


def _tag_end(html: str, at: int) -> int:
    """Place of the ``>`` that ends a tag, not counting those in quotes; -1 if there is none."""
    while found := _QUOTE_OR_END.search(html, at):
        if found[0] == ">":
            return found.start()
        at = html.find(found[0], found.end()) + 1
        if not at:
            return -1
    return -1


def _blocks(html: str) -> tuple[list[tuple[_Node, str, int]], list[_Node]]:
    """(element, text, characters in links) of each block of text outside skipped elements, and
    all elements in page order.

    Each part of a page is looked at a fixed number of times, however damaged or nested it is.
    """
    top = here = _Node("", None, False)
    nodes, opened = [top], Counter()
    out: list[tuple[_Node, str, int]] = []
    held: list[str] = []
    linked, in_link, at = 0, False, 0
    muted, depth = "", 0
    quotes_close = True

    def flush() -> None:
        nonlocal held, linked, muted
        muted = ""
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                out.append((here, text, min(linked, len(text))))
            held, linked = [], 0

    def close(outer: _Node) -> None:
        """Leave ``outer`` and all that is open in it."""
        nonlocal here
        while here is not outer:
            opened[here.tag] -= 1
            here = here.parent
        opened[outer.tag] -= 1
        here = outer.parent

    def keep(text: str) -> None:
        nonlocal linked
        if text and not here.skipped and not muted:
            held.append(text)
            if in_link:
                linked += len(" ".join(text.split()))

    while True:
        found = _TAG.search(html, at)
        end = found.end() if found else len(html)
        if found and not found[0].startswith("<!--"):
            end = _tag_end(html, found.end()) if quotes_close else -1
            if end < 0:
                # A quote is left open somewhere; from here on quotes hide nothing.
                quotes_close = False
                end = html.find(">", found.end())
            if end < 0:
                found = None
            end += 1
        keep(html[at:found.start()] if found else html[at:])
        if not found:
            flush()
            return out, nodes
        at = end
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if muted and tag == muted:
            depth += -1 if closing else 1
            if not depth:
                muted = ""
        elif tag in _RAW and not closing:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = stop.end() if stop else len(html)
        elif tag == "a" and not muted:
            in_link = not closing
        elif tag == "br":
            keep(" ")
        elif tag in _BLOCKS or tag in _OTHER:
            flush()
            in_link = False
            if closing:
                if opened[tag] > 0:
                    close(next(n for n in _upwards(here) if n.tag == tag))
            else:
                if here.tag == "p":
                    close(here)
                if tag in _ENDS:
                    inside = sum(opened[t] - here.outside[t] for t in _ENDS[tag])
                    node = here
                    while inside:
                        inside -= node.tag in _ENDS[tag]
                        last, node = node, node.parent
                        if not inside:
                            close(last)
                if tag not in _EMPTY:
                    doubt = _doubt(tag, html[found.end():end], here.in_article)
                    here = _Node(tag, here, here.skipped or tag in _OTHER, 0 if tag in _WHOLE else doubt)
                    if tag in _SCOPES:
                        here.outside = opened.copy()
                    nodes.append(here)
                    opened[tag] += 1
                    if tag in ("h1", "main") or tag == "article" and not doubt:
                        for node in _upwards(here):
                            if node.leads:
                                break
                            node.leads = True
        elif not closing and not muted and (tag in _CONTROLS or _is_advert(html[found.end():end])):
            muted, depth = tag, 1


def _names(attributes: str) -> Iterator[tuple[str, list[str]]]:
    """(attribute, parts) of each name in an element's class, id and role."""
    for attribute, names in _NAMED.findall(attributes) if attributes else ():
        for name in names.strip("\"'").lower().split():
            yield attribute.lower(), [p for p in re.split(r"[^a-z0-9]+", name) if p]


def _is_advert(attributes: str) -> bool:
    return any(parts and parts[-1] in _ADVERTS and parts[0] not in _HAS for attribute, parts in _names(attributes) if attribute != "id")


def _doubt(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element looks like something other than article text.

    0: no; 1: it may also be what the article is in; 2: only if it holds the page's heading or article.
    In an article, the id of a heading or section is a place to link to and says nothing, unless
    it is where readers answer.
    """
    doubt = int(tag == "form")
    for attribute, parts in _names(attributes):
        if not _OTHER_NAMES.isdisjoint(parts):
            answers = not _ANSWERS.isdisjoint(parts)
            if in_article and attribute == "id" and (tag in _HEADINGS or tag == "section" and (not answers or "related" in parts)):
                continue
            own = parts[-1] in _OTHER_NAMES and parts[0] not in _HAS or answers
            doubt = max(doubt, 2 if own else 1)
    return doubt


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in ``into`` instead of the markup; a null page gives an empty text.

    Time and memory grow with a page's length, whatever is in it; a very long page costs its
    task that much, nothing is cut off.
    All other columns stay, repeated rows too; one named like ``into`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, into)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x or "") for x in batch[html_col].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), texts], [*rest, into])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in rest]
    return map_batches(pages.select(*rest, F.col(html_col)), extract, ", ".join([*fields, f"`{into}` string"]))
