"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML block elements, grouped by their typical content.
TAG_KINDS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "aside": "aside dialog",
    "header": "header",
    "footer": "footer address",
    "form": "form fieldset legend search",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "quote": "blockquote pre figure figcaption",
    "box": "div section center details summary hgroup",
}
# Common keywords in class, id and role attributes, grouped by the page region they indicate.
ATTRIBUTE_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar",
    "masthead": "brand header logo masthead topbar",
    "colophon": "colophon copyright foot footer imprint legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adv advert advertisement advertising banner promo sponsor sponsored",
    "signup": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
    "teasers": "more popular recommended related share sharing social tags teaser trending",
}
NODE_FLAGS = {name: 1 << bit for bit, name in enumerate([*TAG_KINDS, *ATTRIBUTE_WORDS])}
CONTENT_FLAGS = NODE_FLAGS["article"] | NODE_FLAGS["main"] | NODE_FLAGS["content"]
BOILERPLATE_FLAGS = sum(
    NODE_FLAGS[name]
    for name in ("nav", "aside", "header", "footer", "form", *ATTRIBUTE_WORDS)
)
BOILERPLATE_FLAGS &= ~CONTENT_FLAGS

_TAG_FLAGS = {
    tag: NODE_FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_WORD_FLAGS = {
    word: NODE_FLAGS[kind]
    for kind, words in ATTRIBUTE_WORDS.items()
    for word in words.split()
}
# Words that set no flags but often form compounds with keywords, as in "cookiebar".
_NEUTRAL_WORDS = (
    "area bar block box container left link list page right site slot top user wrap"
)
_WORD_FLAGS |= dict.fromkeys(_NEUTRAL_WORDS.split(), 0)
_MAX_KEYWORD_LENGTH = max(map(len, _WORD_FLAGS))
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Void elements (no end tag), raw text elements, form controls, and elements that render no prose.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noembed",
    "noframes",
)
_FORM_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_IGNORED_TAGS = {
    *_RAW_TEXT_TAGS,
    *_FORM_CONTROL_TAGS,
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "datalist",
}
# Open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}


@dataclass(slots=True)
class Node:
    """A block element or text node. Nodes are indexed in document order; ``end`` is the subtree's exclusive end.

    ``content`` and ``chrome`` index the nearest ancestor-or-self flagged as content or boilerplate respectively,
    defaulting to the root. ``link_chars``, ``tags`` and ``controls`` count only the node's direct contents.
    """

    parent: int
    end: int
    depth: int = 0
    marks: int = 0
    inherited: int = 0
    content: int = 0
    chrome: int = 0
    text: str = ""
    link_chars: int = 0
    tags: int = 0
    controls: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse a full page into a list of nodes, root first. Blocks without visible text are omitted."""
    builder = _TreeBuilder()
    builder.feed((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    return builder.finish()


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements. ``block`` is the stack index of the nearest block ancestor-or-self."""

    tag: str
    node: int
    block: int
    in_link: bool = False
    unseen: bool = False
    inline_marks: int = 0


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self._nodes = [Node(0, 1)]
        self._open = [_OpenElement("", 0, 0)]
        self._open_tags = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def finish(self) -> list[Node]:
        # Drop a tag or comment truncated by the end of the input, as browsers do.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_from(0)
        return self._nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _TAG_FLAGS
        while is_block and self._open[self._open[-1].block].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._open[-1].block)
        parent = self._open[-1]
        self._nodes[parent.node].tags += 1
        self._nodes[parent.node].controls += tag in _FORM_CONTROL_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_run()
        if tag in _VOID_TAGS:
            return
        flags, is_hidden = _read_attributes(attrs)
        in_link = (
            parent.in_link or tag == "a" and any(name == "href" for name, _ in attrs)
        )
        is_ignored = parent.unseen or is_hidden or tag in _IGNORED_TAGS
        if is_block:
            self._add(parent.node, flags | _TAG_FLAGS[tag])
            self._open.append(
                _OpenElement(
                    tag, len(self._nodes) - 1, len(self._open), in_link, is_ignored
                )
            )
        else:
            self._open.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block,
                    in_link,
                    is_ignored,
                    parent.inline_marks | flags,
                )
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            # The end tag of an inline element never closes a block.
            stop_index = (
                0 if tag in _TAG_FLAGS or tag in _IGNORED_TAGS else self._open[-1].block
            )
            for stack_index in range(len(self._open) - 1, stop_index, -1):
                if self._open[stack_index].tag == tag:
                    return self._close_from(stack_index)
        elif tag in ("p", "br"):
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._run.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as HTML specifies. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _add(self, parent_index: int, flags: int) -> Node:
        index = len(self._nodes)
        parent = self._nodes[parent_index]
        content = index if flags & CONTENT_FLAGS else parent.content
        boilerplate = index if flags & BOILERPLATE_FLAGS else parent.chrome
        self._nodes.append(
            Node(
                parent_index,
                index + 1,
                parent.depth + 1,
                flags,
                parent.inherited | flags,
                content,
                boilerplate,
            )
        )
        return self._nodes[-1]

    def _end_run(self) -> None:
        if self._run and (
            text := " ".join("".join(data for data, _ in self._run).split())
        ):
            flags, link_chars = -1, 0
            for data, element in self._run:
                if not data.isspace():
                    flags &= element.inline_marks
                    link_chars += len(data) * element.in_link
            leaf = self._add(self._open[-1].node, flags)
            leaf.text, leaf.link_chars = text, min(link_chars, len(text))
        self._run.clear()

    def _close_from(self, stack_index: int) -> None:
        if stack_index <= self._open[-1].block:
            self._end_run()
        while len(self._open) > stack_index:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.block == len(self._open):
                node = self._nodes[element.node]
                node.end = len(self._nodes)
                if element.node and node is self._nodes[-1]:
                    self._nodes.pop()
                    self._nodes[node.parent].tags += node.tags
                    self._nodes[node.parent].controls += node.controls


def _read_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the flags implied by an element's attribute keywords, and whether the element is hidden."""
    flags, is_hidden = 0, False
    for name, value in attributes:
        if name in _NAMING_ATTRIBUTES:
            for word in _NAME_WORD.findall(value or ""):
                flags |= _get_word_flags(word.lower())
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return flags, is_hidden


def _get_word_flags(word: str) -> int:
    if word in _WORD_FLAGS:
        return _WORD_FLAGS[word]
    for split_index in range(2, min(len(word), _MAX_KEYWORD_LENGTH + 1)):
        if word[:split_index] in _WORD_FLAGS and word[split_index:] in _WORD_FLAGS:
            return _WORD_FLAGS[word[:split_index]] | _WORD_FLAGS[word[split_index:]]
    return 0
