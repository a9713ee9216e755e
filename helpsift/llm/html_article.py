"""Score a page's containers and extract the article text from the selected one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from helpsift.llm.html_furniture import compute_content_stats, find_boilerplate
from helpsift.llm.html_page import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page

# Fraction of a block's score propagated to its container's parent, grandparent and so on.
ANCESTOR_WEIGHTS = (0.5, 0.25, 0.125)
# A container with bare text may be acting as a paragraph, so it contributes more to its parent.
BARE_TEXT_WEIGHTS = (0.75, 0.375, 0.125)
HEADLINE_FACTOR = 3.0
ARTICLE_NAME_FACTOR = 1.5

_PATH_INDEX_PATTERN = re.compile(r"\[\d+\]")


class ScoredPage:
    """A page with boilerplate removed, whose containers are scored as article candidates."""

    def __init__(self, html: str):
        self._page = Page(html)
        self._furniture, headers = find_boilerplate(self._page)
        self._blocks = [
            block
            for block in self._page.blocks
            if block.element not in self._furniture
            and (block.tag in HEADING_TAGS or block.element not in headers)
        ]
        self._held = compute_content_stats(self._page, self._blocks)
        with_headline = {
            element
            for element, stats in self._held.items()
            if stats.headlines and stats.prose
        }
        # The innermost elements that contain both a headline and prose.
        self._headlined = with_headline - {element.parent for element in with_headline}

    def best_path(self) -> str | None:
        """Return the best container's path based on this page alone, or None if the page is all boilerplate."""
        best = self._best_container()
        return best.path if best else None

    def article(self, consensus_paths: Sequence[str] = ()) -> tuple[str, str | None]:
        """Return the text and path for the first matching consensus path, falling back to the page's best container."""
        by_path = {
            element.path: element
            for element in self._page.elements
            if element not in self._furniture
        }
        matched = next(
            (by_path[path] for path in consensus_paths if path in by_path), None
        )
        container = (
            self._allowing_for_shift(matched) if matched else self._best_container()
        )
        if not container:
            return "", None
        return (
            " ".join(block.text for block in self._blocks_in(container)),
            container.path,
        )

    def _allowing_for_shift(self, matched: Element) -> Element:
        """Locate the article by its headline when an extra or missing element before it shifts its path indices."""
        unindexed_path = _PATH_INDEX_PATTERN.sub("", matched.path)
        shifted = [
            element
            for element in self._headlined
            if _PATH_INDEX_PATTERN.sub("", element.path) == unindexed_path
        ]
        return (
            shifted[0]
            if len(shifted) == 1
            and shifted[0] is not matched
            and shifted[0] is self._best_container()
            else matched
        )

    def _blocks_in(self, container: Element) -> list[Block]:
        if not container.parent:
            # When <body> is the article container, trim leading and trailing blocks that belong to a div or section.
            body_indices = [
                i
                for i, block in enumerate(self._blocks)
                if block.element.tag not in ("div", "section")
            ]
            return (
                self._blocks[body_indices[0] : body_indices[-1] + 1]
                if len(body_indices) > 1
                else self._blocks
            )
        sibling_key = container.parent, container.traits.step
        siblings = [
            element
            for element in self._page.elements
            if (element.parent, element.traits.step) == sibling_key
        ]
        # An article may span siblings with the same class, unless one of them is boilerplate.
        can_merge = (
            "." in sibling_key[1]
            and "#" not in sibling_key[1]
            and self._furniture.isdisjoint(siblings)
        )
        article_elements = self._page.with_descendants(
            siblings if can_merge and container.tag != "article" else [container]
        )
        return [block for block in self._blocks if block.element in article_elements]

    def _best_container(self) -> Element | None:
        scores = Counter()
        for block in self._blocks:
            element, unlinked_chars = block.element, len(block.text) - block.linked
            weights = (
                BARE_TEXT_WEIGHTS if block.tag in CONTAINER_TAGS else ANCESTOR_WEIGHTS
            )
            for weight in (1.0, *weights[: element.depth]):
                scores[element] += weight * unlinked_chars
                element = element.parent
        with_direct_prose = {
            block.element for block in self._blocks if block.tag not in HEADING_TAGS
        }

        def score(element: Element) -> float:
            has_headline = element in self._headlined and (
                element.parent or element in with_direct_prose
            )
            name_factor = (
                ARTICLE_NAME_FACTOR if element.traits.looks_like_article else 1
            )
            return (
                scores[element] * name_factor * (HEADLINE_FACTOR if has_headline else 1)
            )

        return self._widened(max(scores, key=score)) if any(scores.values()) else None

    def _widened(self, candidate: Element) -> Element:
        """Expand the top candidate, which may be only the article body or one section, to the full article."""
        ancestors, stats = [candidate], self._held
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        if article := next(
            (
                element
                for element in ancestors
                if element.tag == "article" and element.path
            ),
            None,
        ):
            return article

        sibling_prose, article_root = Counter(), candidate
        for element in self._page.elements:
            sibling_prose[element.parent, element.traits.step] += stats[element].prose
        for child, parent in pairwise(ancestors):
            section_prose = (
                stats[child].prose
                if child.traits.step in ("div", "td")
                else sibling_prose[parent, child.traits.step]
            )
            is_fragment = not child.path or (
                child is article_root and child.tag in ("ul", "ol")
            )
            adds_headline = (
                parent.traits.looks_like_article and parent in self._headlined
            )
            if not (
                is_fragment
                or adds_headline
                or (parent.parent and stats[parent].prose == section_prose)
            ):
                break
            if is_fragment or stats[parent].blocks > stats[child].blocks:
                article_root = parent
        return article_root
