"""Synthetic training pages, built by arranging corpus words in a variety of common site layouts.

Crawled pages are unlabelled, and only the easy cases can be labelled from their markup. Synthetic
pages have a ground-truth label for every block, even when the markup is sparse or misleading.
"""

from __future__ import annotations

import random
from html import escape

from bomcast.llm.html_blocks import CUE_KEYWORDS

# Private-use character prepended to every main content block.
MAIN_CONTENT_MARKER = "\ue000"

# Markup styles: "semantic" uses semantic tags and falls back to class names, "named" uses only class
# names, "tagged" uses only semantic tags, "mixed" varies by section, and "bare" uses neither.
_WELL_MARKED_STYLES = ["semantic", "named"]
_STYLES = [*_WELL_MARKED_STYLES * 2, "tagged", "mixed", "bare"]

# HTML tags for each section type on sites with semantic markup.
_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "masthead": ["header"],
    "colophon": ["footer"],
    "sidebar": ["aside"],
    "signup": ["form"],
}
# Common boilerplate phrases by section type.
_BOILERPLATE_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Privacy policy",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "signup": ["Subscribe to our newsletter", "Sign up", "Log in", "Search"],
    "sidebar": ["Related articles", "Share this", "Most read", "Read more"],
    "comments": ["Comments", "Reply", "Leave a comment", "wrote:"],
    "colophon": ["&copy;", "All rights reserved.", "Copyright", "Terms of use"],
}


class SyntheticPageGenerator:
    """Generates HTML pages from a word list. Output is deterministic given the words and seed."""

    def __init__(self, words: list[str], seed: int) -> None:
        self.words = [
            escape(word.replace(MAIN_CONTENT_MARKER, "?")) for word in words
        ] or ["word", "end."]
        self.random = random.Random(seed)
        self.style, self.paragraph_tag = "semantic", "p"

    def page(self) -> str:
        """Generate a page in a random markup style, or occasionally just an article fragment."""
        self.style = self.random.choice(_STYLES)
        self.paragraph_tag = "div" if self._chance(0.15) else "p"
        if self._chance(0.06):
            return (
                self._article_body()
                if self._chance(0.6)
                else self._prose(MAIN_CONTENT_MARKER)
            )
        if self.style == "bare" and self._chance(0.3):
            return self._table_page()
        header = self._some(notice=0.3, masthead=0.6, menu=0.7) + self._some(
            advert=0.4, signup=0.1
        )
        article = (
            self._article()
            if self.style not in _WELL_MARKED_STYLES or self._chance(0.95)
            else ""
        )
        after_article = self._some(sidebar=0.2, advert=0.2, comments=0.45, signup=0.15)
        columns = [self._some(notice=0.15, menu=0.1) + article + after_article]
        if self._chance(0.4):
            columns[0] = self._box("content", columns[0], ["main"])
        columns.insert(self.random.randrange(2), self._some(sidebar=0.45))
        if self.style in ("named", "bare") and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        page = (
            header
            + self._wrapped("".join(columns))
            + self._some(colophon=0.9, notice=0.25)
        )
        return self._wrapped(page)

    def _table_page(self) -> str:
        def render_cell(section: str) -> str:
            is_plain_text = section != "menu" and self._chance(0.5)
            return (
                f"<td>{self._text(20) if is_plain_text else self._clutter(section)}"
                * self._chance(0.8)
            )

        right_cell = render_cell(self.random.choice(["advert", "sidebar"]))
        middle_row = f"{render_cell('menu')}<td>{self._title()}{self._article_body()}</td>{right_cell}"
        return f"<table><tr>{render_cell('advert')}<tr>{middle_row}<tr>{render_cell('colophon')}</table>"

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _several(self, generate, max_count: int) -> str:
        return "".join(generate() for _ in range(self.random.randint(1, max_count)))

    def _text(self, max_words: int, section: str = "") -> str:
        start = self.random.randrange(len(self.words))
        text = " ".join(self.words[start : start + self.random.randint(1, max_words)])
        add_phrase = section in _BOILERPLATE_PHRASES and self._chance(0.4)
        return (
            f"{self.random.choice(_BOILERPLATE_PHRASES[section])} {text}"
            if add_phrase
            else text
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._text(max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._link(max_words) + self._several(
                lambda: self._link(max_words), 5
            )
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 5)}</ul>"
        )

    def _prose(self, marker: str = "") -> str:
        text = marker + self._text(self.random.choice([3, 25, 60, 60, 200]))
        text += f" {self._link(5)}{self._text(20)}" if self._chance(0.2) else ""
        return text + "." * self._chance(0.7)

    def _wrapped(self, inner_html: str) -> str:
        """Randomly add a wrapper, whose class may suggest boilerplate even around main content."""
        if self._chance(0.03):
            return f"<form>{inner_html}</form>"
        class_name = self.random.choice(
            ["has-sidebar", "content-sidebar", "with-nav", *["wrap"] * 12]
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(0.4)
            else inner_html
        )

    def _box(self, section: str, inner_html: str, tags: list[str] | None = None) -> str:
        style = self.style
        if style == "mixed":
            style = self.random.choice([*_WELL_MARKED_STYLES * 2, "bare"])
        tag = self.random.choice(["div", "div", "div", "section"])
        class_name = (
            self.random.choice(CUE_KEYWORDS[section].split())
            if style in _WELL_MARKED_STYLES
            else ""
        )
        if style in ("semantic", "tagged") and section in _SEMANTIC_TAGS:
            tag = self.random.choice(tags or _SEMANTIC_TAGS[section])
            class_name = class_name * self._chance(0.3)
        elif style == "semantic" and section == "notice" and self._chance(0.3):
            tag, class_name = "dialog", ""
        elif class_name and "<" not in inner_html and self._chance(0.3):
            tag = "p"
        class_name += "-content" * (bool(class_name) and self._chance(0.15))
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _some(self, **probabilities: float) -> str:
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        self.random.shuffle(sections)
        return "".join(
            self._box(section, self._clutter(section)) for section in sections
        )

    def _clutter(self, section: str) -> str:
        heading = f"<h3>{self._text(3, section)}</h3>" * self._chance(0.5)
        line = self._text(20 if self.style in ("bare", "mixed") else 70, section)
        line += "." * self._chance(0.5)
        paragraph = f"<p>{line}</p>"
        if section == "menu":
            return self._links()
        if section == "masthead":
            tag = self.random.choice(["h1", "div"])
            site_name = self._link(3) if self._chance(0.5) else self._text(3)
            return (
                f"<{tag}>{site_name}</{tag}>"
                + paragraph * self._chance(0.3)
                + self._some(menu=0.3)
            )
        if section == "comments":
            return heading + self._several(self._comment, 4)
        if section == "sidebar":
            links = self._links(9) * (self.style == "bare" or self._chance(0.7))
            wrap_teaser = self._chance(0.2)
            teaser = (
                self._box("content", paragraph, ["article"])
                if wrap_teaser
                else paragraph
            )
            return heading + teaser * (not links or self._chance(0.3)) + links
        button = f"<button>{self._text(2, section)}</button>"
        if section == "signup":
            fields = f"<label>{self._text(3)}</label>{button}"
            return self.random.choice([paragraph, fields, paragraph + fields])
        suffix = self.random.choice(
            ["", "", self._link(), button if section == "notice" else ""]
        )
        footer_links = (
            self._links() if section == "colophon" and self._chance(0.3) else ""
        )
        return self.random.choice([line, paragraph]) + suffix + footer_links

    def _comment(self) -> str:
        author = f"<div>{self._link() if self._chance(0.5) else self._text(3, 'comments')}</div>"
        body = f"<p>{self._prose()}</p>"
        if self.style not in _WELL_MARKED_STYLES:
            return self._box("comments", author + body)
        body = self._box("content", body, ["article"]) if self._chance(0.3) else body
        body = author * self._chance(0.6) + body
        list_html = f"<ol><li>{body}</li></ol>"
        variants = [self._box("comments", body), f"<div>{body}</div>", list_html, body]
        return self.random.choice(variants)

    def _title(self) -> str:
        tag = "h2" if self._chance(0.15) else "h1"
        return f"<{tag}>{MAIN_CONTENT_MARKER}{self._text(12)}</{tag}>" * self._chance(
            0.85
        )

    def _article(self) -> str:
        title, body = self._title(), self._article_body()
        if self._chance(0.25):
            body = self._box("content", body, ["section", "div"])
        if self.style in ("bare", "mixed"):
            return (
                self._box("content", title + body)
                if self._chance(0.85)
                else title + body
            )
        if self._chance(0.2):
            title = self._box("masthead", title)
        if self.style == "tagged":
            return self._box("content", title + body + self._some(colophon=0.15))
        if self._chance(0.1):
            continuation = self._some(advert=0.8) + self._box(
                "content", self._article_body()
            )
            return self._box("content", title + body) + continuation
        footer = self._some(colophon=0.15, comments=0.25, signup=0.1)
        return self._box("content", title + body + footer)

    def _article_body(self) -> str:
        if self._chance(0.2):
            tag = self.random.choice(["section", "div"])
            return self._several(
                lambda: f"<{tag}>{self._several(self._passage, 3)}</{tag}>", 4
            )
        return self._several(self._passage, self.random.choice([2, 6, 6, 16]))

    def _passage(self) -> str:
        def render_block(tag: str, max_words: int) -> str:
            return f"<{tag}>{MAIN_CONTENT_MARKER}{self._text(max_words)}</{tag}>"

        paragraph = f"<{self.paragraph_tag}>{self._prose(MAIN_CONTENT_MARKER)}</{self.paragraph_tag}>"
        if self._chance(0.65):
            return paragraph
        if self._chance(0.3) and self.style in _WELL_MARKED_STYLES:
            section = self.random.choice(
                ["advert", "advert", "sidebar", "signup", "notice", "menu"]
            )
            return self._some(**{section: 1}) + paragraph * self._chance(0.7)
        return self.random.choice(
            [
                render_block("h2", 8) + paragraph,
                f"{paragraph}<ul>{self._several(lambda: render_block('li', 14), 4)}</ul>",
                f"{paragraph}<table><tr>{self._several(lambda: render_block('td', 4), 4)}</tr></table>",
                f"{paragraph}<figure>{render_block('figcaption', 12)}</figure>",
                f"{paragraph}<div>{self._links(6)}</div>",
                f"<blockquote>{paragraph}</blockquote>",
                render_block("pre", 40),
                f"<div>{self._prose(MAIN_CONTENT_MARKER)}</div>",
                f"{self._prose(MAIN_CONTENT_MARKER)}<br>",
            ]
        )
