"""Split raw HTML into its blocks of text, each with what the markup says about it."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Elements that never break a line of text, and elements whose content isn't text at all.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
HIDDEN = "script|style|template|noscript|svg|iframe|textarea|title"
VOID = frozenset("area base col embed hr input link meta param source track".split())
# An element that ends when one of these begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"}, "head": {"body"},
}
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PATH_SIZE, WORD_SIZE = 96, 32
# Every hashed name or word stands for one of these random directions.
_random = np.random.default_rng(11)
PATH_TABLE = _random.normal(size=(8192, PATH_SIZE)).astype(np.float32) / np.sqrt(PATH_SIZE)
WORD_TABLE = _random.normal(size=(8192, WORD_SIZE)).astype(np.float32) / np.sqrt(WORD_SIZE)


class Block(NamedTuple):
    text: str
    path: np.ndarray
    link_share: float


@lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> np.ndarray:
    """The vector of one element: its tag and the words in its class, id and role."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    parts = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    return PATH_TABLE[[crc32(x.encode()) % 8192 for x in {f"<{tag}>", *parts}]].sum(0)


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order: white space made single, character references decoded."""
    found: list[Block] = []
    open_elements: list[tuple[str, np.ndarray]] = [("", np.zeros(PATH_SIZE, np.float32))]
    pieces: list[str] = []
    links, in_link = 0, False

    def close_block() -> None:
        nonlocal links
        if pieces:
            if text := " ".join("".join(pieces).split()):
                found.append(Block(text, open_elements[-1][1], min(1.0, links / len(text))))
            pieces.clear()
        links = 0

    html, place = html or "", 0
    for mark in MARKUP.finditer(html):
        if mark.start() > place:
            pieces.append(unescape(html[place : mark.start()]))
            links += len(pieces[-1]) if in_link else 0
        place = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not mark[2]
            continue
        close_block()
        if mark[2]:
            if tag in (name for name, _ in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            top = open_elements[-1][0]
            if top == "p" or tag in ENDED_BY.get(top, ()):
                open_elements.pop()
                if open_elements[-1][0] == "tr" == tag:
                    open_elements.pop()
            open_elements.append((tag, open_elements[-1][1] + _element(tag, mark[4])))
    if place < len(html):
        pieces.append(unescape(html[place:]))
    close_block()
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row per block: its tag-path vector, its mean word vector, and a few measures."""
    rows = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 5), np.float32)
    for i, block in enumerate(page):
        words = block.text.lower().split()
        rows[i, :PATH_SIZE] = block.path
        rows[i, PATH_SIZE:-5] = WORD_TABLE[[crc32(w.encode("utf-8", "surrogatepass")) & 8191 for w in words]].mean(0)
        rows[i, -5:] = np.log1p(len(words)) / 3, block.link_share, block.text[-1] in ".!?…", i / len(page), 1.0
    return rows
