"""Synthetic labeled pages for training the extractor on common web layouts before any crawl data is available.

Filler text is placed in randomly combined page components, in three styles: with semantic elements, with descriptive
class names, and with neither, where only the page structure identifies the article.
"""

import random
from collections.abc import Callable, Iterator

from tallyworks.llm.dom import HINT_KEYWORDS, TOPICAL_WORDS

STYLES = ("semantic", "named", "bare")


class _SyntheticPageBuilder:
    """Generates one HTML page and records the text blocks of its article."""

    def __init__(self, rng: random.Random, style: str):
        self.draw = rng
        self.style = style
        self.article_blocks = []
        self.serial = 0
        self.is_bare, self.has_story, self.has_headline = (
            style == "bare",
            self.maybe(0.96),
            self.maybe(0.85),
        )

    def maybe(self, probability: float) -> bool:
        return self.draw.random() < probability

    def filler(self, min_words: int, max_words: int) -> str:
        """Generate filler text that is unique within the page, with a log-uniform word count."""
        self.serial += 1
        return f"w{self.serial}" + " lorem" * (
            round(min_words * (max_words / min_words) ** self.draw.random()) - 1
        )

    def several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.draw.randint(min_count, max_count))
        )

    def one_of(self, *templates: str, around: str) -> str:
        return self.draw.choice(templates).format(around)

    def word_of(self, *hints: str) -> str:
        return self.draw.choice(HINT_KEYWORDS[self.draw.choice(hints)].split())

    def box(self, hint: str, inner: str, tag: str = "div") -> str:
        """Wrap ``inner`` in a container, using a semantic tag or a class/id hint as the page style allows."""
        attribute = f' {"id" if self.maybe(0.25) else "class"}="{self.word_of(hint)}{"-content" * self.maybe(0.1)}"'
        if self.style == "semantic":
            return (
                f"<{tag}{attribute * (tag == 'div' or self.maybe(0.3))}>{inner}</{tag}>"
            )
        return f"<div{attribute * (self.style == 'named')}>{inner}</div>"

    def margin(self, hint: str, inner: str, tag: str = "div") -> str:
        """Wrap boilerplate outside the article, sometimes without hints, as even well-structured pages omit them."""
        return (
            f"<div>{inner}</div>"
            if self.has_story and self.maybe(0.25)
            else self.box(hint, inner, tag)
        )

    def links(self, max_words: int) -> str:
        if self.maybe(0.3):
            return self.several(2, 7, lambda: f"<a>{self.filler(1, max_words)}</a> | ")
        return f"<ul>{self.several(2, 8, lambda: f'<li><a>{self.filler(1, max_words)}</a></li>')}</ul>"

    def blurb(self) -> str:
        text = self.filler(2, 30 if self.is_bare else 100)
        return self.one_of(
            "{}", "<p>{}</p>", "<a>{}</a>", "<p>{}</p><button>OK</button>", around=text
        )

    def block(
        self, tag: str, min_words: int, max_words: int, attributes: str = ""
    ) -> str:
        """Generate an article block and record its text as main content."""
        text = self.filler(min_words, max_words)
        self.article_blocks.append(text)
        if self.maybe(0.25):
            anchor_text = " lorem" * self.draw.randint(
                0, text.count(" ") // (2 if self.is_bare else 1)
            )
            text = text.replace(anchor_text, f"<a>{anchor_text}</a>", 1)
        if not self.is_bare and self.maybe(0.15):
            text = text.replace(" lorem", self.inline_part(), 1)
        return f"<{tag}{attributes}>{text}</{tag}>"

    def inline_part(self) -> str:
        """Generate an article word that is styled, as in highlighted code, or followed by inline boilerplate."""
        if self.maybe(0.4):
            return f'<span class="{self.word_of("menu", "frame", "sidebar", "comments")}"> lorem</span>'
        hinted_span = f'<span class="{self.word_of("advert", "notice", "action", "control")}">{{}}</span>'
        templates = [hinted_span] * 4 + [
            "<span hidden>{}</span>",
            "<button>{}</button>",
            "<svg><text>{}</text></svg>",
        ]
        return " lorem" + self.one_of(*templates, around=self.filler(1, 12))

    def slug(self) -> str:
        """Generate an id attribute that resembles a slugified heading."""
        word = self.draw.choice(TOPICAL_WORDS) if self.maybe(0.7) else "lorem"
        return f' id="{self.one_of("{}", "{}-lorem", "lorem-{}", around=word)}"'

    def section(self) -> str:
        inner = (
            self.block("h2", 1, 9)
            + self.block("p", 10, 200)
            + self.several(0, 2, self.passage)
        )
        return f"<section{self.slug() * self.maybe(0.7)}>{inner}</section>"

    def references(self) -> str:
        """Generate a list of citation links. Without markup hints, it would be indistinguishable from a menu."""

        def build_item() -> str:
            self.article_blocks.append(self.filler(1, 14))
            return f"<li><a>{self.article_blocks[-1]}</a></li>"

        heading = self.block("h2", 1, 3) if self.maybe(0.7) else ""
        return heading + self.one_of(
            "<ul>{}</ul>", "<ol>{}</ol>", around=self.several(1, 6, build_item)
        )

    def interruption(self) -> str:
        """Generate boilerplate that appears between article paragraphs."""
        if self.maybe(0.25):
            return f"<form><p>{self.filler(2, 20)}</p><input><button>{self.filler(1, 2)}</button></form>"
        if self.is_bare or self.maybe(0.3):
            return self.box(
                "sidebar",
                f"<h3>{self.filler(1, 3)}</h3>" * self.maybe(0.6) + self.links(9),
                "aside",
            )
        hint = self.draw.choice(
            ["advert", "notice", "action", "hidden", "frame", "sidebar"]
        )
        if self.maybe(0.3):
            tag = self.draw.choice(["p", "span"])
            return f'<hr><{tag} class="{HINT_KEYWORDS[hint].split()[0]}">{self.filler(1, 60)}</{tag}>'
        return self.box(
            hint, self.blurb(), self.draw.choice(["div", "div", "aside", "footer"])
        )

    def passage(self) -> str:
        builder_weights = {
            lambda: self.block("p", 15, 300): 9,
            lambda: self.block("p", 1, 15): 3,
            lambda: self.block("h2", 1, 9, self.slug() * self.maybe(0.5))
            + self.block("p", 15, 200): 2,
            self.interruption: 2,
            lambda: self.block("div", 5, 300): 1,
            self.section: 2,
            self.references: 0 if self.is_bare else 1,
            lambda: f"<blockquote>{self.block('p', 2, 60)}</blockquote>": 1,
            lambda: f"<ul>{self.several(2, 5, lambda: self.block('li', 1, 25))}</ul>": 1,
            lambda: f"<table><tr>{self.several(2, 4, lambda: self.block('td', 1, 6))}</table>": 1,
        }
        return self.draw.choices(list(builder_weights), list(builder_weights.values()))[
            0
        ]()

    def comments(self, wrap: Callable[[str, str], str]) -> str:
        tag = self.draw.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )
        author_template = self.draw.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>"]
        )

        def build_comment() -> str:
            return f"<{tag}>{author_template.format(self.filler(1, 4))}<p>{self.filler(3, 120)}</p></{tag}>"

        return wrap(
            "comments",
            f"<h3>{self.filler(1, 3)}</h3>" * self.maybe(0.7)
            + self.several(1, 6, build_comment),
        )

    def story(self) -> str:
        headline = self.block("h1", 1, 14) if self.has_headline else ""
        if headline and not self.is_bare and self.maybe(0.25):
            headline = self.box(
                "frame",
                headline + f"<p>{self.filler(2, 8)}</p>" * self.maybe(0.7),
                "header",
            )
            prefix = ""
        else:
            prefix, headline = (
                (headline, "")
                if not self.is_bare and self.maybe(0.1)
                else ("", headline)
            )
        body = self.block("p", 40 if self.is_bare else 1, 300)
        body += self.several(
            0,
            self.draw.choice([1, 6, 14]),
            self.section if self.maybe(0.1) else self.passage,
        )
        body = headline + (self.box("content", body) if self.maybe(0.3) else body)
        if not self.is_bare and self.maybe(0.15):
            body += self.comments(self.box)
        article = self.box(
            "content", body, self.draw.choice(["article", "article", "main"])
        )
        return (
            prefix + article + (self.comments(self.margin) if self.maybe(0.35) else "")
        )

    def html(self) -> str:
        menu = self.margin("menu", self.links(2), "nav")
        title = self.one_of(
            "<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>", around=self.filler(1, 5)
        )
        if not self.is_bare and self.maybe(0.3):
            title = f"<h1>{self.filler(1, 5)}</h1>"
        top = [
            menu if self.maybe(0.5) else self.box("frame", title + menu, "header")
        ] * self.maybe(0.9)
        top += [
            self.margin(hint, self.blurb())
            for hint in ("notice", "advert")
            if self.has_story and self.maybe(0.4)
        ]
        middle = [
            self.story() if self.has_story else "",
            self.several(0, 1, self.interruption),
        ]
        if self.maybe(0.5):
            middle.append(
                self.margin(
                    "sidebar", self.blurb() * self.maybe(0.6) + self.links(8), "aside"
                )
            )
        for parts in (top, middle):
            self.draw.shuffle(parts)

        plain = ["{}", "{}", "<div>{}</div>", "<div><div>{}</div></div>"]
        hinted = {
            "semantic": ["<main>{}</main>"],
            "named": ['<div id="main">{}</div>'],
            "bare": [],
        }[self.style]
        page = "".join(top) + self.one_of(
            *plain, *hinted, "<table><tr><td>{}</table>", around="".join(middle)
        )
        page += self.margin(
            "frame", self.blurb() + self.links(3) * self.maybe(0.5), "footer"
        ) * self.maybe(0.9)
        if (
            self.has_story
            and self.has_headline
            and not self.is_bare
            and self.maybe(0.15)
        ):
            return self.one_of(
                "<form>{}</form>",
                '<div class="with-sidebar no-ads">{}</div>',
                around=page,
            )
        return self.one_of(*plain, around=page)


def generate_layout_examples(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs for ``count`` synthetic pages, cycling through ``STYLES``."""
    rng = random.Random(seed)
    for index in range(count):
        builder = _SyntheticPageBuilder(rng, STYLES[index % len(STYLES)])
        yield builder.html(), "\n\n".join(builder.article_blocks)
