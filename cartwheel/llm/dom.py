"""A small tree of the block elements of an HTML page, with the text each block shows."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose content is never shown as text of the page.
_HIDDEN = "script|style|noscript|template|iframe|svg|object|textarea|select|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_HIDDEN})\b[^>]*(?<!/)>.*?(?:</(?:{_HIDDEN})\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd table thead tbody tfoot tr td th caption "
    "form fieldset button label nav header footer aside blockquote pre figure figcaption address details summary hr center".split()
)
#: A start tag closes an open element of these kinds right above it.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_EMPTY = frozenset({"hr"})


class Node(NamedTuple):
    tag: str
    parent: int
    depth: int
    names: tuple[str, ...]


class Segment(NamedTuple):
    """Text between two block boundaries: the node it stands in, and how many of its characters are links."""

    node: int
    text: str
    linked: int


def parse(html: str) -> tuple[list[Node], list[Segment]]:
    """Block elements in page order (the first is the page itself) and the segments of text.

    Character references are decoded and white space becomes single spaces.
    Broken markup is taken as browsers take it: open paragraphs end where the
    next block begins, and end tags without a start are passed over.
    """
    nodes, segments = [Node("page", -1, 0, ())], []
    path = [0]
    pieces: list[str] = []
    link = linked = position = 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                segments.append(Segment(path[-1], text, min(linked, len(text))))
            pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if link:
                linked += len(text)

    for token in _TOKEN.finditer(html):
        add(html[position : token.start()])
        position = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not token["end"]
        elif tag == "br":
            finish()
        elif tag in BLOCKS:
            finish()
            link = 0
            if token["end"]:
                for place in range(len(path) - 1, 0, -1):
                    if nodes[path[place]].tag == tag:
                        del path[place:]
                        break
                continue
            closed = _CLOSES.get(tag, ("p",))
            while len(path) > 1 and nodes[path[-1]].tag in closed:
                path.pop()
            attributes = token["attributes"]
            names = ()
            if "=" in attributes:
                names = tuple(part.lower() for value in _ATTRIBUTE.findall(attributes) for part in _NAME_PART.findall(value))
            nodes.append(Node(tag, path[-1], len(path), names))
            if tag not in _EMPTY:
                path.append(len(nodes) - 1)
    add(html[position:])
    finish()
    return nodes, segments
