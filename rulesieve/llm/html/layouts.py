"""Synthetic pages with known main text, built from an unlabelled crawl's vocabulary for self-supervised training.

Layouts vary as real sites do: semantic tags, descriptive class names or neither; boilerplate placement,
including inside the article; paragraph markup; and misleading class names.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from rulesieve.llm.html.dom import ATTRIBUTE_WORDS

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "masthead": ("header",),
    "colophon": ("footer",),
    "sidebar": ("aside",),
    "signup": ("form",),
    "teasers": ("aside", "nav", "footer"),
}
_PARAGRAPH_FORMS = {
    "<p>{}</p>": 6,
    "<div>{}</div>": 2,
    "<p>{}": 1,
    "<div><p>{}</p></div>": 1,
    "{}<br>": 1,
}
_STYLES = ("semantic", "semantic", "named", "named", "opaque")


class SyntheticPageBuilder:
    """Builder for a single synthetic page. ``page`` returns its HTML and main text."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words
        self._random = random.Random(seed)
        self._style = self._random.choice(_STYLES)
        self._inconsistency = self._random.choice((0.0, 0.1, 0.4))
        self._clutter = self._random.choice((0.4, 1.0, 1.5))
        self._paragraph_words = self._random.choice((4, 12, 30, 70, 150))
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        header = self._some(
            {
                self._notice: 0.3,
                self._masthead: 0.7,
                self._menu: 0.7,
                self._advert: 0.4,
            },
            shuffle=True,
        )
        left_column = self._some({self._sidebar: 0.25, self._menu: 0.1})
        before_article = self._some(
            {self._menu: 0.1, self._advert: 0.1, self._notice: 0.05}
        )
        article = self._article()
        after_article = self._some(
            {
                self._teasers: 0.25,
                self._advert: 0.15,
                self._comments: 0.45,
                self._signup: 0.15,
            },
            True,
        )
        columns = [
            left_column,
            self._wrapped(before_article + article + after_article, 0.35),
            self._some({self._sidebar: 0.4}),
        ]
        footer = self._some(
            {
                self._advert: 0.15,
                self._signup: 0.15,
                self._colophon: 1.5,
                self._notice: 0.2,
            }
        )
        if self._chance(0.3 if self._style == "opaque" else 0.05):
            body = self._grid(header, columns, footer)
        else:
            body = (
                header
                + self._wrapped("".join(columns), 0.35)
                + self._some({self._menu: 0.2})
                + footer
            )
        return f"<html><body>{self._wrapped(body, 0.3)}</body></html>", "\n".join(
            self._main
        )

    def _grid(self, header: str, columns: list[str], footer: str) -> str:
        """Render a table-based layout whose cells may contain boilerplate as plain text."""

        def render_cell(boilerplate: str) -> str:
            return f"<td>{self._prose(20) if self._chance(0.4) else boilerplate}</td>"

        content_row = f"<tr>{render_cell(columns[0])}<td>{columns[1]}</td>{render_cell(columns[2])}</tr>"
        if self._chance(0.4):
            return f"{header}<table>{content_row}</table>{footer}"
        return f"<table><tr>{render_cell(header)}</tr>{content_row}<tr>{render_cell(footer)}</tr></table>"

    def _article(self) -> str:
        tag = "h1" if self._chance(0.8) else "h2"
        title = f"<{tag}>{self._kept(14)}</{tag}>" if self._chance(0.88) else ""
        if title and self._chance(0.2):
            title = self._box("masthead", title)
        (template,) = self._random.choices(
            list(_PARAGRAPH_FORMS), _PARAGRAPH_FORMS.values()
        )
        has_rich_text = self._chance(0.5)
        has_boilerplate = self._chance(0.5)
        has_sections = self._chance(0.2)
        sections = []
        for _ in range(self._random.randint(2, 4) if has_sections else 1):
            parts = []
            for _ in range(self._count(6 if has_sections else 24)):
                max_words = (
                    600
                    if self._chance(0.06)
                    else self._random.choice((10, *[self._paragraph_words] * 4))
                )
                parts.append(
                    template.format(self._kept(max_words, inline=has_rich_text))
                )
                parts.append(
                    self._insert() if has_rich_text and self._chance(0.25) else ""
                )
                boilerplate_probs = {
                    self._advert: 0.1,
                    self._teasers: 0.04,
                    self._signup: 0.02,
                    self._notice: 0.02,
                }
                parts.append(
                    self._some(boilerplate_probs | {self._sidebar: 0.01})
                    if has_boilerplate
                    else ""
                )
            sections.append(
                self._wrapped(
                    "".join(parts), 1.0 if has_sections else 0.3, around_all=False
                )
            )
            sections.append(self._some({self._advert: 0.3}) if has_sections else "")
        body = "".join(sections) + self._some(
            {self._teasers: 0.15, self._colophon: 0.05, self._comments: 0.12}
        )
        if self._chance(0.1):
            return title + body
        return (
            title + self._box("content", body)
            if self._chance(0.1)
            else self._box("content", title + body)
        )

    def _insert(self) -> str:
        """Render main text other than a plain paragraph, such as a heading, list, quote or table."""
        outer_template, item_template, max_items, max_words = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("<ul>{}</ul>", "<li>{}</li>", 6, 30),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 60),
                ("{}", "<blockquote>{}</blockquote>", 1, 60),
                ("{}", "<pre>{}</pre>", 1, 40),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 15),
                ("<table>{}</table>", "<tr><td>{}</td></tr>", 4, 20),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4, 6),
            ]
        )
        return outer_template.format(
            "".join(
                item_template.format(self._kept(max_words))
                for _ in range(self._count(max_items))
            )
        )

    def _menu(self) -> str:
        return (
            self._links(2) + "<hr>"
            if self._chance(0.2)
            else self._box("menu", self._links(2))
        )

    def _masthead(self) -> str:
        site_name_template = self._random.choice(
            [
                "<a href=/>{}</a>",
                "<div>{}</div>",
                "<h1><a href=/>{}</a></h1>",
                "<h1>{}</h1>",
            ]
        )
        extras = self._some({self._blurb: 0.4, self._menu: 0.5, self._signup: 0.15})
        return self._box("masthead", site_name_template.format(self._prose(4)) + extras)

    def _colophon(self) -> str:
        return self._box(
            "colophon", self._blurb() + self._some({self._blurb: 0.3, self._menu: 0.3})
        )

    def _sidebar(self) -> str:
        component_probs = {
            self._blurb: 0.6,
            self._teasers: 0.6,
            self._advert: 0.3,
            self._signup: 0.15,
        }
        return self._box(
            "sidebar",
            self._heading()
            + (self._some(component_probs, shuffle=True) or self._blurb()),
        )

    def _notice(self) -> str:
        action_template = self._random.choice(
            ["", "<button>{}</button>", "<a href=/>{}</a>"]
        )
        return self._box(
            "notice", self._blurb() + action_template.format(self._prose(2))
        )

    def _advert(self) -> str:
        is_link = self._chance(0.7 if self._style == "opaque" else 0.3)
        if self._chance(0.1):
            return f'<p class="{self._name("advert")}">{self._prose(30)}</p>'
        return self._box(
            "advert", f"<a href=/>{self._prose(20)}</a>" if is_link else self._blurb()
        )

    def _signup(self) -> str:
        return self._box(
            "signup", self._heading() + self._blurb() + "<input><button></button>"
        )

    def _teasers(self) -> str:
        if self._chance(0.7):
            return self._box("teasers", self._heading() + self._links(10))
        tag = self._random.choice(["div", "article", "li"])
        cards = (
            f"<h3><a href=/>{self._prose(9)}</a></h3>{self._blurb()}"
            for _ in range(self._count(4))
        )
        return self._box(
            "teasers",
            self._heading() + "".join(f"<{tag}>{card}</{tag}>" for card in cards),
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        class_attr = (
            ""
            if self._style == "opaque" or self._chance(0.5)
            else f' class="{self._name("comments")}"'
        )
        author_template = self._random.choice(
            ["", "<b>{}</b>", "<div>{}</div>", "<h4>{}</h4>", "<p><a href=/>{}</a></p>"]
        )
        body_template = self._random.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "<div>{}</div>",
                '<div class="text"><p>{}</p></div>',
            ]
        )
        max_words = self._random.choice((20, 60, 150))
        comments = (
            author_template.format(self._prose(3))
            + body_template.format(self._prose(max_words))
            for _ in range(self._count(8))
        )
        comments_html = "".join(
            f"<{tag}{class_attr}>{comment}</{tag}>" for comment in comments
        )
        if class_attr and self._chance(0.15):
            return comments_html
        return self._box(
            "comments",
            self._heading() + comments_html + self._some({self._signup: 0.3}),
        )

    def _box(self, role: str, inner_html: str) -> str:
        """Render a container element that may indicate ``role`` through its tag or class name."""
        style = (
            self._random.choice(sorted(set(_STYLES)))
            if self._chance(self._inconsistency)
            else self._style
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        if style == "semantic" and role in _SEMANTIC_TAGS:
            tag = self._random.choice(_SEMANTIC_TAGS[role])
            style = "named" if self._chance(0.3) else "opaque"
        class_name = (
            ""
            if style == "opaque"
            else self._name(role) + f"-{self._name('content')}" * self._chance(0.1)
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapped(
        self, inner_html: str, probability: float, around_all: bool = True
    ) -> str:
        """Randomly wrap main text. Wrappers around all of it may have misleading classes such as ``with-sidebar``."""
        while self._chance(probability):
            class_name = (
                self._random.choice(["", "", self._name("content")])
                if self._style != "opaque"
                else ""
            )
            if around_all and self._chance(0.15):
                class_name = (
                    f"with-{self._name(self._random.choice(list(ATTRIBUTE_WORDS)))}"
                )
            tag = self._random.choices(
                ["div", "section", "main", "form"], [20, 4, 5, 2 * around_all]
            )[0]
            inner_html = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            probability = min(probability, 0.3)
        return inner_html

    def _some(
        self, component_probs: dict[Callable[[], str], float], shuffle: bool = False
    ) -> str:
        fragments = [
            render()
            for render, probability in component_probs.items()
            if self._chance(probability * self._clutter)
        ]
        return "".join(
            self._random.sample(fragments, len(fragments)) if shuffle else fragments
        )

    def _links(self, max_words: int) -> str:
        templates = [("<ul>{}</ul>", "<li>{}</li>")] * 3 + [
            ("{}", "{} | "),
            ("<p>{}</p>", "{} "),
        ]
        outer_template, item_template = self._random.choice(templates)
        links = (
            f"<a href=/>{self._prose(max_words)}</a>" for _ in range(1 + self._count(7))
        )
        return outer_template.format("".join(map(item_template.format, links)))

    def _heading(self) -> str:
        return f"<h3>{self._prose(4)}</h3>" if self._chance(0.5) else ""

    def _blurb(self) -> str:
        return self._random.choice(["{} ", "<p>{}</p>"]).format(
            self._prose(self._random.choice((15, 40, 80)))
        )

    def _kept(self, max_words: int, inline: bool = False) -> str:
        words = self._prose(max_words).split(" ")
        self._main.append(html.unescape(" ".join(words)))
        if inline and len(words) > 3 and self._chance(0.4):
            start = self._random.randrange(len(words))
            template = self._random.choice(["<a href=/>{}</a>", "<em>{}</em>"])
            end = start + self._count(len(words) // 2)
            words[start:end] = [template.format(" ".join(words[start:end]))]
        return " ".join(words)

    def _prose(self, max_words: int) -> str:
        words = self._random.choices(self._words, k=self._random.randint(1, max_words))
        # Append a random number to short lines to avoid collisions between article text and boilerplate.
        return html.escape(" ".join(words)) + str(self._random.randrange(1_000)) * (
            len(words) < 3
        )

    def _name(self, role: str) -> str:
        return self._random.choice(ATTRIBUTE_WORDS[role].split())

    def _count(self, max_count: int) -> int:
        """Sample an integer log-uniformly from 1 to ``max_count``, favouring small values."""
        return int((max_count + 1) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
