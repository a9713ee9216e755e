"""Separate page boilerplate, such as menus, ads and comments, from candidate article text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from helpsift.llm.html_page import HEADING_TAGS, Block, Element, Page

# A container is classified as a menu if its link density exceeds this threshold.
MENU_LINK_DENSITY = 0.75
# Maximum length of a comment byline (the author and date above the comment).
SIGNATURE_CHARS = 40

# Captions that identify a section as boilerplate.
_BOILERPLATE_CAPTION = re.compile(
    r"(\d+ )?((reader |user )?comments?|replies|responses)( \(\d+\))?|leave a (reply|comment)"
    r"|advertisement|sponsored|related (articles|posts|stories)",
    re.IGNORECASE,
)
_SECTION_TAGS = ("div", "section", "article")


@dataclass
class ContentStats:
    """An element's block and headline counts, and its total, link and prose character counts."""

    blocks: int = 0
    size: int = 0
    linked: int = 0
    prose: int = 0
    headlines: int = 0

    def add_block(self, block: Block) -> None:
        """Add a block's counts. Links in an h1 are ignored so that a self-linking headline is not classified as a menu."""
        self.blocks += 1
        self.size += len(block.text)
        self.linked += 0 if block.tag == "h1" else block.linked
        self.prose += 0 if block.tag in HEADING_TAGS else len(block.text) - block.linked
        self.headlines += block.tag == "h1"

    def add(self, child_stats: ContentStats) -> None:
        """Add a child element's counts."""
        for name, count in vars(child_stats).items():
            vars(self)[name] += count


def compute_content_stats(
    page: Page, blocks: Iterable[Block]
) -> dict[Element, ContentStats]:
    """Aggregate statistics over ``blocks`` for each element, including its descendants."""
    stats = _compute_direct_content_stats(blocks)
    for element in reversed(page.elements[1:]):
        stats[element.parent].add(stats[element])
    return stats


def find_boilerplate(page: Page) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate elements (all text is dropped) and the article headers (only headings are kept).

    Elements are classified bottom-up, based on the text left after removing nested boilerplate. A form or a
    misleadingly named element may wrap the article, so it is kept if it contains most of the page's prose.
    """
    article_elements = page.with_descendants(
        node for node in page.elements if node.traits.looks_like_article
    )
    stats = _compute_direct_content_stats(page.blocks)
    flagged_by_text = _find_boilerplate_by_text(page)
    boilerplate, ambiguous = set(), set()
    for element in reversed(page.elements[1:]):
        traits = element.traits
        element_stats = stats[element]
        is_page_header = traits.is_header and element not in article_elements
        is_menu = element_stats.linked > MENU_LINK_DENSITY * element_stats.size
        if traits.is_furniture or (is_page_header and element.tag == "header"):
            boilerplate.add(element)
        elif (
            traits.looks_like_furniture
            or is_page_header
            or is_menu
            or element in flagged_by_text
        ):
            (
                ambiguous
                if element_stats.headlines or traits.has_article_name
                else boilerplate
            ).add(element)
        if element not in boilerplate:
            stats[element.parent].add(element_stats)

    low_prose_elements = [
        node
        for node in page.elements[1:]
        if 2 * stats[node].prose <= stats[page.elements[0]].prose
    ]
    headers = page.with_descendants(
        node for node in low_prose_elements if node.traits.is_header
    )
    return (
        page.with_descendants(boilerplate | ambiguous.intersection(low_prose_elements)),
        headers,
    )


def _compute_direct_content_stats(
    blocks: Iterable[Block],
) -> dict[Element, ContentStats]:
    stats = defaultdict(ContentStats)
    for block in blocks:
        stats[block.element].add_block(block)
    return stats


def _find_boilerplate_by_text(page: Page) -> set[Element]:
    """Find sections that start with a boilerplate caption, and repeated siblings that each start with a byline."""
    direct_blocks = defaultdict(list)
    for block in page.blocks:
        direct_blocks[block.element].append(block)
    sections = {
        element: blocks
        for element, blocks in direct_blocks.items()
        if element.tag in _SECTION_TAGS
    }
    first_blocks = {}
    for block in page.blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent

    def has_byline(section: Element) -> bool:
        first = first_blocks[section]
        return (
            first is not sections[section][-1]
            and first.tag in _SECTION_TAGS
            and len(first.text) <= SIGNATURE_CHARS
        )

    with_byline = list(filter(has_byline, sections))
    sibling_counts = Counter((node.parent, node.traits.step) for node in with_byline)
    with_caption = (
        node
        for node, (first, *_) in sections.items()
        if first is first_blocks[node] and _is_boilerplate_caption(first)
    )
    return {
        *with_caption,
        *(
            node
            for node in with_byline
            if sibling_counts[node.parent, node.traits.step] > 1
        ),
    }


def _is_boilerplate_caption(block: Block) -> bool:
    return block.tag != "h1" and bool(_BOILERPLATE_CAPTION.fullmatch(block.text))
