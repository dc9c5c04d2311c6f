"""Synthetic pages with varied layouts and known main text, for training the block labeller.

Training on a crawl's own markup only covers the layouts in that crawl. These pages add others, from
fully semantic markup to generic ``div`` elements, where content and context are the only signals.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from cardvigil.llm.html_blocks import (
    BOILERPLATE_TERMS,
    CONTENT_TERMS,
    HEADER_TERMS,
    HEADINGS,
)

# Phrases commonly found in page boilerplate.
BOILERPLATE_PHRASES = [
    "All rights reserved.",
    "We use cookies to improve this site.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Share this article",
    "Log in or sign up",
    "Privacy policy and terms of use",
    "Leave a reply",
]


class _SyntheticPage:
    """Builds one random page and records the text of its article blocks in ``main_text``."""

    def __init__(self, rng: Random) -> None:
        self._random, self.main_text = rng, set()
        self._names_article, self._names_clutter = self._chance(0.75), self._chance(
            0.85
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _word(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=6))

    def _words(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(self._word() for _ in range(count)) + "." * self._chance(
            period_prob
        )

    def _element(self, terms: list[str], inner_html: str) -> str:
        """Build an element that uses a randomly chosen term as its tag or CSS class."""
        tag = self._random.choice(terms)
        classes = [self._word() for _ in self._some(-2, 2)]
        if tag.startswith("."):
            tag, classes = self._random.choice(["div", "div", "div", "section"]), [
                tag[1:],
                *classes,
            ]
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        for _ in self._some(-2, 2):
            inner_html = self._element(["div", "div", "section"], inner_html)
        return inner_html

    def _kept(
        self, tag: str, min_words: int, max_words: int, period_prob: float = 0.1
    ) -> str:
        text = self._words(min_words, max_words, period_prob)
        self.main_text.add(text)
        first_word, space, rest = text.partition(" ")
        if rest and self._chance(0.2):
            text = f"<a>{first_word}</a>{space}{rest}"
        elif self._chance(0.15):
            text = self._element(
                ["b", "em", "span", "code", *["a"] * self._names_article], text
            )
        return self._element([tag], text)

    def _links(self) -> str:
        links = [f"<a>{self._words(1, 6)}</a> " for _ in self._some(2, 6)]
        if self._chance(0.3):
            return self._element(["div", "p"], "".join(links))
        return self._element(
            ["ul", "ol"], "".join(f"<li>{link}</li>" for link in links)
        )

    def _notice(self) -> str:
        text = self._random.choice(
            [*BOILERPLATE_PHRASES, *[self._words(1, 60, 0.7)] * 12]
        )
        return self._element(
            ["p", "p", "div", "span", "li", "blockquote", *HEADINGS], text
        )

    def _clutter(self, terms: list[str] = BOILERPLATE_TERMS) -> str:
        if not self._names_clutter:
            phrase_html = self._element(
                ["div", "p"], self._random.choice(BOILERPLATE_PHRASES)
            )
            return self._wrapped(self._links() if self._chance(0.7) else phrase_html)
        parts = [
            self._links() if self._chance(0.25) else self._notice()
            for _ in self._some(1, 2)
        ]
        inner_html = self._wrapped("".join(parts))
        if self._chance(0.15):
            inner_html = self._element(
                ["article", "header", ".content", ".post", *BOILERPLATE_TERMS],
                inner_html,
            )
        return self._element(terms, inner_html)

    def _article_part(self) -> str:
        kind = self._random.choices(
            range(6), [12, 2, 1, 1, 1, 3 * self._names_clutter]
        )[0]
        if kind == 0:
            return self._kept("p", 1 if self._names_article else 10, 120, 0.9)
        if kind == 1:
            return self._kept(self._random.choice(HEADINGS), 1, 10)
        if kind == 2:
            list_tag, item_tag = self._random.choice(
                ["ul li", "ol li", "dl dd", "dl dt"]
            ).split()
            items = [self._kept(item_tag, 1, 20) for _ in self._some(2, 4)]
            return self._element([list_tag], "".join(items))
        if kind == 3:
            cells = "".join(self._kept(tag, 1, 8) for tag in ("th", "td", "td"))
            return f"<table>{self._element(['tbody', 'thead', 'tr'], f'<tr>{cells}</tr>')}</table>"
        if kind == 4:
            tag = self._random.choice(
                ["blockquote", "pre", "div", "figcaption", "caption", "p"]
            )
            return self._element(
                ["blockquote", "figure", "div"], self._kept(tag, 3, 60, 0.7)
            )
        return self._clutter()

    def _article(self) -> str:
        title = self._kept("h1", 1, 14) if self._chance(0.85) else ""
        if self._names_article and self._chance(0.15):
            title = self._element(HEADER_TERMS, title)
        body = title + self._wrapped(
            "".join(self._article_part() for _ in self._some(0, 10))
        )
        if not self._names_article:
            return self._wrapped(body)
        body = self._element(["article"] * 5 + CONTENT_TERMS, body)
        if self._names_clutter and self._chance(0.35):
            body = self._element(CONTENT_TERMS[1:], body + self._clutter())
        return self._wrapped(body)

    def page(self) -> str:
        def generate_boilerplate(preferred_terms: list[str]) -> str:
            terms = preferred_terms * 4 + BOILERPLATE_TERMS
            return "".join(self._clutter(terms) for _ in self._some(0, 4))

        header = generate_boilerplate(["nav", *HEADER_TERMS])
        footer = generate_boilerplate(["footer", "aside", ".comments"])
        body = self._wrapped(
            header + (self._article() if self._chance(0.95) else "") + footer
        )
        return f"<html><body>{body}</body></html>" if self._chance(0.85) else body


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, set[str]]]:
    """Yield each page's HTML with the set of its article block texts."""
    rng = Random(seed)
    for _ in range(num_pages):
        builder = _SyntheticPage(rng)
        yield builder.page(), builder.main_text
