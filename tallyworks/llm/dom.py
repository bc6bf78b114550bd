"""Parse possibly malformed HTML into flat arrays of block elements and the text runs between them.

An inline element becomes a node only if its attributes distinguish it from the surrounding text run. The parser is
single-pass and non-recursive, so it handles very large and deeply nested pages.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import numpy as np

# HTML block tags by node type. A text run is a "text" node and may have "inline" children.
NODE_TYPE_TAGS = {
    "text": "",
    "inline": "",
    "paragraph": "p blockquote pre address figure figcaption caption summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "division": "div section center details",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav aside footer menu dialog",
    "form": "form fieldset",
    "control": "button select label svg template object canvas video audio",
}

# Keywords in class, id and role attributes, grouped by the page component they usually indicate.
HINT_KEYWORDS = {
    "content": "article content main post entry story text body",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc tags skip",
    "frame": "header masthead topbar footer foot contentinfo copyright legal byline meta",
    "sidebar": "sidebar side aside widget rail complementary related recommended popular trending teaser",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo",
    "comments": "comment comments reply replies discussion responses",
    "action": "share sharing social newsletter subscribe signup login search",
    "hidden": "hidden",
    "control": "button btn icon",
}
# Hint keywords that are also common topics, so they may appear in an id generated from a heading.
TOPICAL_WORDS = (
    "navigation foot copyright legal meta side rail complementary related recommended popular consent notice alert "
    "advertising discussion responses share sharing social search hidden"
).split()
# Set on nodes whose only boilerplate hint is a topical word in the id.
TOPICAL_ID_FLAG = 1 << len(HINT_KEYWORDS)

_TAG_TO_NODE_TYPE = {
    tag: type_id
    for type_id, tags in enumerate(NODE_TYPE_TAGS.values())
    for tag in tags.split()
}
_KEYWORD_TO_HINT_FLAG = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Elements whose content is neither markup nor visible text.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
# Open elements that each start tag implicitly closes, innermost first. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NEXT_TAG_PATTERN = re.compile(r"\s*</?[a-zA-Z]")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True)
class DomForest:
    """DOM nodes of multiple pages in document order. A subtree is the index range from a node to its ``end``."""

    parent: np.ndarray
    """Index of each node's parent. A page's root is its own parent."""
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    """Bitmask with one bit per ``HINT_KEYWORDS`` group."""
    chars: np.ndarray
    link_chars: np.ndarray
    texts: list[str]
    roots: np.ndarray
    pieces: dict[int, list[tuple[int, str]]]
    """Maps each text run with inline children to its (node index, raw text) fragments."""

    def text_of(self, run_idx: int, keep_mask: np.ndarray) -> str:
        """Return the text of a run, omitting inline children not selected by ``keep_mask``."""
        if run_idx not in self.pieces:
            return self.texts[run_idx]
        return _normalize_whitespace(
            fragment
            for node_idx, fragment in self.pieces[run_idx]
            if keep_mask[node_idx]
        )


def _normalize_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


def _parse_hint_flags(attributes: str) -> int:
    hint_flags = topical_flags = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        normalized_value = value.lower().replace(" ", "")
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, _NAME_PART_PATTERN.findall(value)):
                if name == "id" and word in TOPICAL_WORDS:
                    topical_flags |= _KEYWORD_TO_HINT_FLAG[word]
                else:
                    hint_flags |= _KEYWORD_TO_HINT_FLAG.get(word, 0)
        elif (
            name == "hidden"
            or (name == "aria-hidden" and "true" in normalized_value)
            or "display:none" in normalized_value
        ):
            hint_flags |= _KEYWORD_TO_HINT_FLAG["hidden"]
    return (
        hint_flags
        | topical_flags
        | (
            TOPICAL_ID_FLAG
            if topical_flags and hint_flags <= _KEYWORD_TO_HINT_FLAG["content"]
            else 0
        )
    )


class _DomForestBuilder:
    """Accumulates nodes page by page. Each node is a list of the first seven :class:`DomForest` fields."""

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.blocks: list[tuple[str, int]] = []
        self.open_blocks: Counter[str] = Counter()
        # Open inline elements and the current run's fragments are stored with their own and inherited hint flags.
        self.inline: list[tuple[str, int]] = []
        self.open_inline: Counter[str] = Counter()
        self.run: list[tuple[str, int]] = []
        self.pieces: dict[int, list[tuple[int, str]]] = {}
        # run_cues holds the hint flags shared by all visible fragments of the run, or -1 if there are no such fragments.
        self.link_chars, self.run_cues = 0, -1

    def add_page(self, html: str) -> None:
        self._open("", _TAG_TO_NODE_TYPE["div"], 0)
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                # Treat the tag as self-closing only if another tag immediately follows.
                if not (
                    attributes.endswith("/") and _NEXT_TAG_PATTERN.match(html, position)
                ):
                    position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._end_run()
        while self.blocks:
            self._close()

    def _add_text(self, raw: str) -> None:
        fragment = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw))
            if "&" in raw
            else raw
        )
        hint_flags = self.inline[-1][1] if self.inline else 0
        self.run.append((fragment, hint_flags))
        if fragment and not fragment.isspace():
            self.run_cues &= hint_flags
            self.link_chars += len(fragment) * (self.open_inline.get("a", 0) > 0)

    def _end_run(self) -> None:
        if self.run_cues >= 0:
            run_idx = len(self.nodes)
            text = _normalize_whitespace(fragment for fragment, _ in self.run)
            tree_fields = [self.blocks[-1][1], run_idx + 1, len(self.blocks)]
            self.nodes.append(
                [
                    *tree_fields,
                    0,
                    self.run_cues,
                    len(text),
                    min(self.link_chars, len(text)),
                ]
            )
            self.texts.append(text)
            if any((hint_flags & ~self.run_cues) >> 1 for _, hint_flags in self.run):
                self._add_inline_parts(run_idx)
        self.run, self.link_chars, self.run_cues = [], 0, -1

    def _add_inline_parts(self, run_idx: int) -> None:
        self.pieces[run_idx] = []
        for hint_flags, group in groupby(
            self.run, lambda entry: entry[1] & ~self.run_cues
        ):
            raw = "".join(fragment for fragment, _ in group)
            node_idx = run_idx
            if hint_flags >> 1 and (text := _normalize_whitespace([raw])):
                node_idx = len(self.nodes)
                self.nodes.append(
                    [run_idx, node_idx + 1, len(self.blocks) + 1, 1, hint_flags, 0, 0]
                )
                self.texts.append(text)
            self.pieces[run_idx].append((node_idx, raw))
        self.nodes[run_idx][1] = len(self.nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_control = _TAG_TO_NODE_TYPE.get(tag) == _TAG_TO_NODE_TYPE["button"]
        if tag == "svg" and attributes.endswith("/"):
            return
        # An icon or button in the middle of a sentence does not end the text run.
        if tag in _TAG_TO_NODE_TYPE and not (is_control and self.run_cues >= 0):
            self._end_run()
            for implied_end_tag in (
                () if is_control else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            ):
                if self.blocks[-1][0] == implied_end_tag:
                    self._close()
            self._open(
                tag,
                _TAG_TO_NODE_TYPE[tag],
                _parse_hint_flags(attributes) if attributes else 0,
            )
        elif tag == "br":
            self.run.append((" ", 0))
        elif tag == "hr":
            self._end_run()
        elif tag not in _VOID_TAGS:
            hint_flags = (
                _parse_hint_flags(attributes) if attributes else 0
            ) | is_control * _KEYWORD_TO_HINT_FLAG["button"]
            self.inline.append(
                (tag, hint_flags | (self.inline[-1][1] if self.inline else 0))
            )
            self.open_inline[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self.open_inline.get(tag):
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self.inline.pop()
                self.open_inline[closed_tag] -= 1
        elif self.open_blocks.get(tag):
            self._end_run()
            while self._close() != tag:
                pass

    def _open(self, tag: str, node_type: int, hint_flags: int) -> None:
        node_idx = len(self.nodes)
        self.nodes.append(
            [
                self.blocks[-1][1] if self.blocks else node_idx,
                0,
                len(self.blocks),
                node_type,
                hint_flags,
                0,
                0,
            ]
        )
        self.texts.append("")
        self.blocks.append((tag, node_idx))
        self.open_blocks[tag] += 1

    def _close(self) -> str:
        tag, node_idx = self.blocks.pop()
        self.nodes[node_idx][1] = len(self.nodes)
        self.open_blocks[tag] -= 1
        self.inline.clear()
        self.open_inline.clear()
        return tag


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse HTML pages into a :class:`DomForest`. Skips scripts, styles, titles and HTML comments, decodes character
    references, and collapses whitespace within each text run."""
    builder = _DomForestBuilder()
    for html in pages:
        builder.add_page(html.lstrip("\N{BYTE ORDER MARK}"))
    fields = np.array(builder.nodes, np.int64).T
    return DomForest(
        *fields, builder.texts, np.flatnonzero(fields[2] == 0), builder.pieces
    )
