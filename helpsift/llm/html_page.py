"""Parse a web page into text blocks within a tree of containers. Accepts any input and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain an article or a menu.
CONTAINER_TAGS = frozenset(
    "div section article main td ul ol table center form header footer nav aside".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """p li dl dt dd tr th caption blockquote pre figure figcaption address details summary fieldset hgroup
    menu dialog""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)

# Boilerplate is the content surrounding an article. It is detected by tag, or by a keyword in its class, id or role.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg template object video audio canvas".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pagination pager search skip
    masthead footer foot contentinfo copyright legal sidebar side aside rail complementary widget related recommended
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login share sharing social
    comment comments reply replies respond responses discussion byline meta tags""".split()
)
HEADER_WORDS = frozenset({"header", "head"})
ARTICLE_WORDS = frozenset("article articlebody main content post entry story".split())

# Elements that each start tag implicitly closes when they are at the top of the open-element stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Containers nested deeper than this keep their text but are not assigned a path.
_MAX_PATH_DEPTH = 40

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))"
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate to eight digits, already beyond the Unicode range, because Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a page's state or topic, and numbers that vary between pages.
_INCIDENTAL_NAME = re.compile(
    r"(?:has|with|no|is|tag|category|author)[-_]", re.IGNORECASE
)
_SERIAL_NUMBER = re.compile(r"\d{3,}|(?<=[-_])\d+")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagTraits(NamedTuple):
    """Element features derived from a start tag and its names (class, id, role and itemprop values).

    Attributes:
        step: The tag and classes, normalized for use as a path segment.
        is_furniture: The element has a boilerplate tag or is hidden.
        looks_like_furniture: The element is a form, or one of its names suggests boilerplate.
        is_header: The element is a page or article header.
        looks_like_article: The tag or one of the names contains an article keyword.
        has_article_name: A name contains an article keyword and no boilerplate keyword, unlike 'article-footer'.
    """

    step: str
    is_furniture: bool = False
    looks_like_furniture: bool = False
    is_header: bool = False
    looks_like_article: bool = False
    has_article_name: bool = False


class Element:
    """A container or a potential boilerplate element. Only containers have a ``path``, which is unique in the page."""

    def __init__(self, tag: str, traits: TagTraits, parent: Element | None):
        self.tag = tag
        self.traits = traits
        self.parent = parent
        self.depth = 0
        self.path = "body"
        self._steps = Counter()
        if parent:
            parent._steps[traits.step] += 1
            self.depth = parent.depth + 1
            has_path = (
                parent.path and tag in CONTAINER_TAGS and self.depth <= _MAX_PATH_DEPTH
            )
            self.path = (
                f"{parent.path}/{traits.step}[{parent._steps[traits.step]}]"
                if has_path
                else ""
            )


class Block(NamedTuple):
    """The text between two block boundaries, with its enclosing tag and link character count."""

    text: str
    linked: int
    tag: str
    element: Element


class Page:
    """A parsed page, with ``blocks`` in document order and ``elements`` in preorder (parents before children)."""

    def __init__(self, html: str):
        self.elements = [Element("body", TagTraits("body"), None)]
        self.blocks: list[Block] = []
        self._open = [("body", self.elements[0])]
        self._open_counts = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def with_descendants(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        result = set(elements)
        for element in self.elements:
            if element.parent in result:
                result.add(element)
        return result

    def _add_text(self, source: str) -> None:
        text = unescape(
            _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", source) if "&#" in source else source
        )
        self._pieces.append(text)
        self._linked += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        traits = _parse_tag_traits(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._is_ended_by(self._open[-1][0], tag):
                self._pop()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        may_be_boilerplate = traits.is_furniture or traits.looks_like_furniture
        if tag not in BLOCK_TAGS and (
            attributes.endswith("/")
            or not (may_be_boilerplate or self._open_counts[tag])
        ):
            return
        element = self._open[-1][1]
        if tag in CONTAINER_TAGS or may_be_boilerplate:
            self._end_block()
            self.elements.append(element := Element(tag, traits, element))
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or self._open_counts[tag]:
            self._end_block()
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        self._in_link = self._in_link and tag != "a" and tag not in CONTAINER_TAGS

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, min(self._linked, len(text)), *self._open[-1])
            )
        self._pieces, self._linked = [], 0

    @staticmethod
    def _is_ended_by(open_tag: str, tag: str) -> bool:
        return (
            open_tag == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        )


def _parse_tag_traits(tag: str, attributes: str) -> TagTraits:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _INCIDENTAL_NAME.match(name)
    ]
    # Ignore ids on headings and paragraphs: they are anchors named after the text's topic.
    names = [
        *classes,
        *(
            values[key]
            for key in ("id", "role", "itemprop")
            if key in values and tag in CONTAINER_TAGS
        ),
    ]
    word_sets = [
        set(map(str.lower, _NAME_WORD.findall(name)))
        for name in names
        if not _GENERATED_NAME.search(name)
    ]
    words = set().union(*word_sets)
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return TagTraits(
        step=".".join(
            [
                tag,
                *sorted(
                    {_SERIAL_NUMBER.sub("#", name.lower()) for name in classes or names}
                ),
            ]
        ),
        is_furniture=tag in BOILERPLATE_TAGS or bool(is_hidden),
        looks_like_furniture=tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS),
        is_header=tag == "header" or not words.isdisjoint(HEADER_WORDS),
        looks_like_article=tag in ARTICLE_WORDS or not words.isdisjoint(ARTICLE_WORDS),
        has_article_name=any(
            word_set & ARTICLE_WORDS and not word_set & BOILERPLATE_WORDS
            for word_set in word_sets
        ),
    )
