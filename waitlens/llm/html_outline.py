"""A small reader of HTML markup: text blocks with the elements that hold them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                  "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
                  "section summary table tbody td tfoot th thead title tr ul".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
ENDED_BY_PEER = {"li": "li", "td": "td th", "th": "td th", "tr": "tr", "dt": "dt dd", "dd": "dt dd",
                 "option": "option"}
# Elements that never hold an article's text, by tag, role attribute, or a word of class or id.
SKIPPED_TAGS = frozenset("nav footer aside form button select menu dialog head".split()) | RAW
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form".split())
SKIPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu sidebar "
    "breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices alert popup modal newsletter "
    "subscribe signup share sharing social comment comments respond replies disqus related recommended widget "
    "pagination pager toolbar".split())

MOST_TEXT = 0.8  # what a wrapper without an article element holds of its page, at least

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PARTS = re.compile(r"[a-z]+|[^a-z]+")


def furniture_kind(tag: str, attributes: str, in_article: bool) -> str | None:
    """``always`` for furniture, ``unless wrapper`` for what can also enclose a page's article.

    A header inside an article is that article's own.
    """
    if tag == "form":
        return "unless wrapper"
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return "always"
    kind = None
    for name, *values in _NAMED.findall(attributes) if "=" in attributes else ():
        value = re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(values)).lower()
        if name.lower() == "role":
            if value.strip() in SKIPPED_ROLES:
                return "always"
        elif not SKIPPED_WORDS.isdisjoint(_PARTS.findall(value)) and tag not in ("html", "body", "article", "main"):
            kind = "unless wrapper"
    return kind


def label(tag: str, attributes: str) -> str:
    """The element's tag with its first class or id."""
    if "=" in attributes:
        for name, *values in _NAMED.findall(attributes):
            words = "".join(values).split()
            if words and name.lower() != "role":
                return f"{tag}.{re.sub(r'[0-9]+', '0', words[0])[:40]}"
    return tag


class Furniture(NamedTuple):
    """One element that looks like furniture."""
    number: int
    depth: int  # elements of the path around it
    kind: str


Block = tuple[tuple[str, ...], tuple[Furniture, ...], str]


def in_article(path: tuple[str, ...]) -> bool:
    return any(label.partition(".")[0] in ("article", "main") for label in path)


def blocks(source: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """``(path, skipped, text)`` for every text block in page order.

    ``path`` names the open elements from the outermost, without inline ones; ``skipped``
    tells whether one of them is furniture.  An element that only looks like furniture by its
    name, or a form, is none if it encloses the page's article: if no article stands outside
    furniture, and it holds one longer than all text there, or most of the page's text.
    """
    found = list(_marked_blocks(source))
    wrappers: set[int] = set()
    while True:
        outside, held, articles = 0, Counter(), Counter()
        for path, furniture, text in found:
            outer = next((f for f in furniture if f.number not in wrappers), None)
            if outer is None:
                if in_article(path):
                    break
                outside += len(text)
            else:
                held[outer] += len(text)
                if furniture[-1].kind != "always" and in_article(path[outer.depth:]):
                    articles[outer] += len(text)
        else:
            most = MOST_TEXT * (outside + held.total())
            around = [f for f, size in held.items() if f.kind != "always" and (articles[f] > outside or size >= most)]
            if around:
                wrappers.add(max(around, key=lambda f: (articles[f], held[f])).number)
                continue
        return [(path, any(f.number not in wrappers for f in furniture), text) for path, furniture, text in found]


def _marked_blocks(source: str) -> Iterator[Block]:
    """Every text block with its path and the furniture around it, from the outermost.

    Character references are decoded and white space is one space.  Paragraphs and list items
    left open end where HTML ends them.
    """
    stack: list[tuple[str, str, tuple[Furniture, ...]]] = []  # tag, label, furniture
    text: list[str] = []
    at = 0

    def flush() -> Iterator[Block]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield tuple(l for t, l, _ in stack if t in BLOCK and t != "p"), stack[-1][2] if stack else (), joined

    while True:
        m = _MARKUP.search(source, at)
        text.append(source[at:m.start()] if m else source[at:])
        if not m:
            yield from flush()
            return
        at = m.end()
        if not m[2]:
            continue
        tag, attributes = m[2].lower(), m[3] or ""
        if m[1]:
            if tag in BLOCK or any(t == tag and s != (stack[k - 1][2] if k else ())
                                   for k, (t, _, s) in enumerate(stack)):
                yield from flush()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in BLOCK and stack[k][0] != "p" and tag not in BLOCK:
                    break
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            if tag in BLOCK:
                yield from flush()
            continue
        inside = any(t in ("article", "main") for t, _, _ in stack)
        if tag in BLOCK:
            yield from flush()
            peers = ENDED_BY_PEER.get(tag, "").split()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == "p" or stack[k][0] in peers:
                    del stack[k:]
                    break
                if stack[k][0] in BLOCK:
                    break
        around = own = stack[-1][2] if stack else ()
        kind = furniture_kind(tag, attributes, inside)
        if kind and not (around and around[-1].kind == "always"):
            own = (*around, Furniture(at, sum(t in BLOCK and t != "p" for t, _, _ in stack), kind))
            if tag not in BLOCK:
                yield from flush()
        if tag not in VOID and not attributes.endswith("/"):
            stack.append((tag, label(tag, attributes), own))
