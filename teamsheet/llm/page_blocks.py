"""Splits a page into blocks of text, each with the path of elements that it stands in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*'|["'])*+"""
#: What a page doesn't show as text. Only comments, scripts and styles run to the end of the page if nothing ends them.
_UNSEEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|<(?P<close>/?)(?P<tag>noscript|template|textarea|select|svg|title)(?=[\s/>]){_ATTRIBUTES}(?P<empty>(?<=/))?>",
    re.I | re.S,
)
#: A tag that the page breaks off in runs to the end.
_TOKEN = re.compile(
    rf"<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>{_ATTRIBUTES})(?:>|\Z)|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    link_share: float


def seen(page: str) -> str:
    """The page without comments, scripts, styles, form fields, pictures and other elements that show no text.

    Of an empty element, or one that nothing ends, only the tag is left out.
    """
    cuts: list[tuple[int, int]] = []
    opened: dict[str, list[int]] = {}
    for found in _UNSEEN.finditer(page):
        start, tag = found.start(), (found["tag"] or "").lower()
        if found["close"] and opened.get(tag):
            # The cuts since the start tag, and what was opened since, lie within this one.
            at = opened[tag][-1]
            start = cuts[at][0]
            del cuts[at:]
            opened = {name: [place for place in places if place < at] for name, places in opened.items()}
        elif tag and not found["close"] and found["empty"] is None:
            opened.setdefault(tag, []).append(len(cuts))
        cuts.append((start, found.end()))
    ends = [0, *(end for _, end in cuts)]
    return "".join(page[end:start] for end, start in zip(ends, [*(start for start, _ in cuts), len(page)]))


def blocks(page: str) -> list[Block]:
    """The page's blocks in order. Scripts, styles, comments, markup and form fields are left out.

    Inline elements don't end a block. White space within a block becomes one space. An end tag closes
    everything that was opened after its start tag; one without a start tag counts for nothing.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(name for _, names in stack for name in names), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(seen(page)):
        if token["text"]:
            parts.append(token["text"])
            linked += len(token["text"]) if in_link else 0
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["close"]
        if not tag or tag in INLINE:
            continue
        finish()
        if tag in VOID:
            continue
        if token["close"]:
            places = [i for i, (name, _) in enumerate(stack) if name == tag]
            if places:
                del stack[places[-1] :]
        else:
            in_link = False
            if tag == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            names = " ".join("".join(m) for m in _NAMES.findall(token["rest"])).lower()
            stack.append((tag, (f"<{tag}>", *re.findall(r"[a-z]+", names))))
    finish()
    return found
