"""Made-up web pages with known main text, to train the block labeller on.

Real pages come without labels.  These are laid out like common page templates, with
the usual elements and class names, and filled with words from real pages.  Many elements
bear invented names as well, so that the labeller doesn't lean on names it has never seen.
"""

from __future__ import annotations

from html import escape

import numpy as np

ARTICLE = [
    "article", "main", "div class=content", "div id=content", "div class='post-body'", "div class='entry-content'",
    "div class='article-text'", "section class=story", "div class=main", "div role=main", "div id=main-content",
    "div class='blog post'", "div", "section", "body", "td class=text", "div itemprop=articleBody class=page",
]
ASIDE = [
    "aside", "div class=sidebar", "div id=sidebar", "div class='widget'", "div class='related posts'", "div class='more-stories'",
    "section class=recommended", "div class='tags'", "div class='share social'", "div class=popular", "div class='author-bio'",
]
NOTICE = [
    "div class='cookie-notice'", "div id=cookies", "div class='notice'", "div class='banner'", "div class='alert'",
    "div role=alert", "div class='gdpr consent'", "div class='newsletter signup'", "div class='popup modal'", "div class=paywall",
    "div class=disclaimer",
]
ADVERT = [
    "div class=ad", "div class=ads", "div id=advert", "div class='advertisement'", "div class='sponsored'", "div class='promo'",
    "aside class='ad-slot'", "section class='sponsor'", "p class=ad", "div class='ad-container banner'",
]
COMMENTS = [
    "section class=comments", "div id=comments", "div class='comment-list'", "ol class='commentlist'", "div class='discussion'",
    "div class='responses'", "div class='user-comments'", "section id=reader-comments", "div class='replies'",
]
MENU = ["nav", "div class=menu", "ul class=nav", "div id=navigation", "div class='navbar'", "div class='breadcrumbs'", "div role=navigation"]
HEADER = ["header", "div class=header", "div id=header", "div class='site-header top'", "div class='masthead'", "div class=logo"]
FOOTER = ["footer", "div class=footer", "div id=footer", "div class='site-footer'", "div class='copyright'", "div class='legal bottom'"]


# The elements an article consists of besides its headline, and how often they come.
PARTS = {"p": 10, "h2": 2, "blockquote": 1, "pre": 1, "div": 2, "ul": 2, "ol": 1, "table": 1, "dl": 1.5, "figure": 2}
# Those that hold others, with the elements around their texts in turn.
ITEMS = {"ul": ["li"], "ol": ["li"], "table": ["tr><td", "tr><th"], "dl": ["dt", "dd"], "figure": ["figcaption"]}


class PageWriter:
    """Writes one page after another; ``write`` returns the HTML and the texts of its main blocks."""

    def __init__(self, words: list[str], seed: int = 0):
        self.words = words or ["word"]
        self.random = np.random.default_rng(seed)

    def _text(self, low: int, high: int) -> str:
        start, n = self.random.integers(0, len(self.words)), int(np.exp(self.random.uniform(np.log(low), np.log(high))))
        picked = [self.words[(start + i) % len(self.words)] for i in range(n)]
        return " ".join(picked) + self.random.choice(["", ".", "."])

    def _chance(self, share: float) -> bool:
        return bool(self.random.random() < share)

    def _in(self, places: list[str], inner: str) -> str:
        place = str(self.random.choice(places))
        if self._chance(0.4):
            place += self._name("id" if "class" in place else "class")
        return f"<{place}>{inner}</{place.split()[0]}>"

    def _name(self, attribute: str = "class") -> str:
        """An attribute with one to three invented names."""
        names = ("".join(self.random.choice(list("abcdefghiklmnoprstuwz"), self.random.integers(2, 8))) for _ in range(self.random.integers(1, 4)))
        return f" {attribute}='{' '.join(names)}'"

    def _line(self, low: int = 1, high: int = 30) -> str:
        return f"<{(t := self.random.choice(['p', 'p', 'div', 'span', 'h3', 'li']))}>{escape(self._text(low, high))}</{t}>"

    def _links(self, low: int, high: int) -> str:
        items = "".join(f"<li><a href='/{i}'>{escape(self._text(1, 5))}</a></li>" for i in range(self.random.integers(low, high)))
        return f"<ul>{items}</ul>"

    def _lines(self, most: int) -> str:
        return "".join(self._line() for _ in range(self.random.integers(1, most + 1)))

    def _form(self) -> str:
        return f"<form><label>{self._text(1, 4)}</label><input name=q><button>{self._text(1, 2)}</button>{self._line(1, 9)}</form>"

    def _comments(self) -> str:
        one = lambda: self._in(["div class=comment", "li", "article class=comment", "div"], f"<h4>{self._text(1, 3)}</h4>" + self._lines(3))
        return self._in(COMMENTS, "<h3>Comments</h3>" * self._chance(0.5) + "".join(one() for _ in range(self.random.integers(1, 6))))

    def _extra(self) -> str:
        """Something that is not main text, anywhere on a page."""
        kind = self.random.integers(0, 5)
        if kind == 0:
            return self._in(ASIDE, f"<h3>{self._text(1, 4)}</h3>" + (self._links(1, 7) if self._chance(0.6) else self._lines(3)))
        if kind == 1:
            return self._in(NOTICE, self._lines(2) + "<button>OK</button>" * self._chance(0.4))
        if kind == 2:
            return self._in(ADVERT, self._text(2, 25) if self._chance(0.5) else self._lines(2))
        return self._form() if kind == 3 else self._in(MENU, self._links(1, 8))

    def _main(self) -> tuple[str, list[str]]:
        """The main text as HTML, and its blocks."""
        parts, texts = [], []

        def block(tag: str, low: int, high: int) -> str:
            text = self._text(low, high)
            texts.append(text)
            shown = escape(text)
            if self._chance(0.12):  # a link, as a whole or in part
                linked = shown if self._chance(0.7) else shown.split(" ")[0]
                shown = f"<a href='/{len(text)}'>{linked}</a>{shown[len(linked):]}"
            elif self._chance(0.15):
                shown = f"<b>{shown}<br></b>"
            named = tag + self._name() * self._chance(0.2)
            closed = "" if tag == "p" and self._chance(0.1) else "".join(f"</{t}>" for t in reversed(tag.split("><")))
            return f"<{named}>{shown}{closed}"

        if self._chance(0.8):
            parts.append(block("h1", 1, 20))
        weights = np.array([*PARTS.values()])
        for part in self.random.choice([*PARTS], self.random.integers(0 if parts else 1, 14), p=weights / weights.sum()):
            if items := ITEMS.get(part):
                n = 1 if part == "figure" else self.random.integers(1, 5)
                inner = "".join(block(items[i % len(items)], 1, 40) for i in range(n))
                parts.append(f"<{part}{self._name() * self._chance(0.3)}>{inner}</{part}>")
            else:
                parts.append(block(part, 1, 20 if part == "h2" else 120))
            if self._chance(0.06):
                parts.append(self._extra())
        return "".join(parts), texts

    def write(self) -> tuple[str, list[str]]:
        main, texts = self._main()
        if self._chance(0.05):  # a fragment, or a page without any layout
            return (main if self._chance(0.5) else f"<html><body>{main}</body></html>"), texts
        before = [self._in(HEADER, self._line(1, 8) + self._links(0, 5)) if self._chance(0.5) else "", self._in(MENU, self._links(2, 10)) if self._chance(0.7) else ""]
        before += [self._extra() for _ in range(self.random.integers(0, 3))]
        after = [self._extra() for _ in range(self.random.integers(0, 3))]
        after += [self._comments()] * self._chance(0.35)
        after += [self._in(FOOTER, f"&copy; {self._text(1, 25)}" if self._chance(0.6) else self._lines(3))] * self._chance(0.8)
        article = self._in(ARTICLE, main + (self._comments() if self._chance(0.1) else ""))
        if self._chance(0.4):  # next to a sidebar, or on its own
            article = self._in(["main", "section", "div"], article + self._in(ASIDE, self._links(2, 9)) * self._chance(0.5))
        body = "".join(before) + article + "".join(after)
        if self._chance(0.3):
            body = self._in(["div class=wrapper", "div id=page", "div class=container"], body)
        return f"<!DOCTYPE html><html><head><title>{self._text(1, 9)}</title></head><body>{body}</body></html>", texts
