"""A small, forgiving HTML tree: elements, their labels and the text they show."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!][^<>]*\Z"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

_DEEPEST = 200  # levels of elements told apart
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a block of their own.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu "
                   "nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end with the next one of the given kinds.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table td th div section article main aside nav body".split())
#: Elements that never belong to an article's text.
_FURNITURE = frozenset("head nav footer aside form menu button select dialog".split())
#: Words in a class, id or role that mark an element as furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


@dataclass(slots=True)
class Element:
    tag: str
    names: str = ""
    items: list[Element | str] = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.tag}.{self.names}" if self.names else self.tag


def _furniture(element: Element, inside: list[Element]) -> bool:
    if element.tag in _FURNITURE:
        return True
    if element.tag == "header":
        return not any(e.tag in ("article", "main") for e in inside)
    return element.tag not in ("html", "body", "article", "main") and not _FURNITURE_NAMES.isdisjoint(
        re.split(r"[^a-z]+", element.names))


def parse(source: str) -> Element:
    """The tree of a page without its furniture, scripts and comments. Never fails."""
    root = Element("")
    open_elements, hidden = [root], 0  # hidden: open elements from the outermost furniture on
    for token in _TOKEN.finditer(source):
        text = token["text"]
        if text is not None:
            if not hidden:
                open_elements[-1].items.append(html.unescape(text))
            continue
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if token["close"]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1)
                          if open_elements[i].tag == tag), 0)
            if depth:
                del open_elements[depth:]
                hidden = hidden if hidden and hidden < depth else 0
            continue
        ends = {"p"} if tag in BLOCKS else set()
        for i in range(len(open_elements) - 1, 0, -1):
            name = open_elements[i].tag
            if name in ends or tag in _ENDED_BY.get(name, ()):
                del open_elements[i:]
                hidden = hidden if hidden and hidden < i else 0
                break
            if name in _SCOPES:
                break
        names = " ".join(m.strip("\"'") for m in _NAMES.findall(token["attributes"])).lower()
        element = Element(tag, names)
        if len(open_elements) > _DEEPEST:  # what lies deeper shows its text where the limit is
            element.items = open_elements[-1].items
            if not hidden and tag not in _VOID and _furniture(element, open_elements):
                hidden = len(open_elements)
            if tag not in _VOID:
                open_elements.append(element)
            continue
        if not hidden:
            if tag not in _VOID and _furniture(element, open_elements):
                hidden = len(open_elements)
            else:
                open_elements[-1].items.append(element)
        if tag not in _VOID:
            open_elements.append(element)
    return root


def blocks(element: Element, path: str = "") -> Iterator[tuple[str, str]]:
    """(path of labels, text) of each block with text, in page order, white space as one space."""
    waiting: list[str] = []

    def flushed() -> Iterator[tuple[str, str]]:
        text = " ".join("".join(waiting).split())
        waiting.clear()
        if text:
            yield path, text

    stack = [iter(element.items)]
    while stack:  # inline elements are walked in place, block elements by recursion
        item = next(stack[-1], None)
        if item is None:
            stack.pop()
        elif isinstance(item, str):
            waiting.append(item)
        elif item.tag in BLOCKS:
            yield from flushed()
            yield from blocks(item, f"{path}/{item.label}")
        elif item.tag in ("br", "wbr"):
            waiting.append(" " if item.tag == "br" else "")
        else:
            stack.append(iter(item.items))
    yield from flushed()
