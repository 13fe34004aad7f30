"""Fit a host's template to a page and select the slots that contain its article.

The template's equivalence classes form a tree whose gaps are slots for page-specific content. The
template alone cannot distinguish an article from an ad, so slots are ranked by their mean prose
(non-link text) length across the host, which lets a one-line article be extracted like any other,
and by markup hints: ``article``, ``nav``, a class named ``comments`` and the headline position.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh32_intdigest

from assayer.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Block,
    Element,
    Page,
)

# Text shared by fewer pages than this may match by coincidence, so it is kept.
MIN_TEMPLATE_TEXT_PAGES = 5

# Score multiplier for the prose in the slot that follows the headline.
_HEADLINE_WEIGHT = 4

# A region whose prose-to-text ratio is below this is a menu. Pages whose articles have less than
# this fraction outside the template are duplicates, and their shared text is the article itself.
_MIN_SHARE = 0.2


class TokenStats(NamedTuple):
    """The number of a host's pages that contain a token, and its mean prose length on those pages."""

    pages: int
    prose: float


class Layout:
    """A page's text blocks, excluding those marked as boilerplate, and the container of each."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.holder: dict[Element, Element] = {page.root: page.root}
        self.declared: dict[Element, Element | None] = {page.root: None}
        excluded = {page.root: False}
        in_article_header = {page.root: False}
        wrappers = _find_content_wrappers(page)
        containers = _find_containers(page)
        for element in page.elements[1:]:
            parent = element.parent
            self.holder[element] = (
                element if element in containers else self.holder[parent]
            )
            self.declared[element] = (
                element if element.content else self.declared[parent]
            )
            excluded[element] = excluded[parent] or (
                element.furniture and element not in wrappers
            )
            # Within an article's own header, keep the headings and drop the bylines.
            in_article = not excluded[parent] and bool(
                self.declared[parent] or parent.editorial
            )
            inherits_header = in_article_header[parent] and not element.furniture
            in_article_header[element] = inherits_header or (
                in_article and element.header
            )
            if in_article_header[element] and element.tag in (*HEADING_TAGS, "header"):
                excluded[element] = element.tag == "header"
        self.blocks = [block for block in page.blocks if not excluded[block.element]]
        self.prose: Counter[Element] = Counter()
        for block in self.blocks:
            self.prose[self.holder[block.element]] += block.prose


def extract_article(html: str, classes: Sequence[Mapping]) -> str:
    """Extract a page's article text using its host's equivalence classes, which may be empty."""
    layout = Layout(Page(html))
    if not layout.blocks:
        return ""
    blocks = _TemplateSlots(layout, fit_template(layout.page.tokens, classes)).article()
    return "\n".join(block.text for block in blocks)


def article_hash(layout: Layout) -> int:
    """Return a hash for deduplicating articles, so duplicates are not mistaken for template text.

    It covers the headings and the main slot if a heading introduces that slot, otherwise all text.
    """
    blocks = layout.blocks
    if blocks:
        slot = _TemplateSlots(layout, {}).main_slot()
        slot_mask = [layout.holder[block.element] is slot for block in blocks]
        first = slot_mask.index(True)
        if any(
            block.element.tag in HEADING_TAGS
            for block in blocks[max(first - 1, 0) : first + 1]
        ):
            blocks = [
                b
                for b, in_slot in zip(blocks, slot_mask)
                if in_slot or b.element.tag in HEADING_TAGS
            ]
    return xxh32_intdigest("\n".join(block.text for block in blocks).encode())


def fit_template(
    tokens: Sequence[int], classes: Sequence[Mapping]
) -> dict[int, TokenStats]:
    """Map each position that matches the template to the host-level statistics of its token.

    Classes must be sorted outermost first. A class is valid on a page if its tokens occur in the
    same order in every repetition, and each repetition nests within one slot of the previously
    accepted classes. It may enclose a class that occurs on more pages, since that class is a
    component shared with other layouts.
    """
    token_positions = defaultdict(list)
    for position, token in enumerate(tokens):
        token_positions[token].append(position)

    template: dict[int, TokenStats] = {}
    accepted: list[int] = []
    for eq_class in classes:
        pattern = eq_class["tokens"]
        matches = sorted(
            position for token in pattern for position in token_positions.get(token, ())
        )
        if not matches or [tokens[pos] for pos in matches] != pattern * (
            len(matches) // len(pattern)
        ):
            continue
        repetitions = zip(
            matches[:: len(pattern)], matches[len(pattern) - 1 :: len(pattern)]
        )
        spans = (
            slice(bisect_left(accepted, start), bisect_left(accepted, end))
            for start, end in repetitions
        )
        if all(
            template[pos].pages > eq_class["pages"]
            for span in spans
            for pos in accepted[span]
        ):
            accepted = sorted(accepted + matches)
            for index, position in enumerate(matches):
                template[position] = TokenStats(
                    eq_class["pages"], eq_class["prose"][index % len(pattern)]
                )
    return template


class _TemplateSlots:
    """Selects the article content from the template slots of a single page."""

    def __init__(self, layout: Layout, template: Mapping[int, TokenStats]) -> None:
        self._layout, self._template = layout, template
        self._wording = {
            block.position
            for block in layout.blocks
            if block.position in template
            and template[block.position].pages >= MIN_TEMPLATE_TEXT_PAGES
        }
        self._filled = [
            block for block in layout.blocks if block.position not in self._wording
        ]
        # An h1 that contains only a link is the site name, not a headline.
        self._headlines = [b for b in self._filled if b.element.tag == "h1" and b.prose]

        # Prose length per container, excluding template text.
        self._varying = {
            container: self._usual_prose(container) for container in layout.prose
        }
        for block in layout.blocks:
            if block.position in self._wording:
                self._varying[layout.holder[block.element]] -= block.prose

    def article(self) -> list[Block]:
        """Return the blocks of the main slot and its related elements, preceded by the headline."""
        layout, slot = self._layout, self.main_slot()
        region = self._region(slot)
        excluded = self._menus(slot) | self._neighbours(region, slot)
        in_article = {None: False}
        for element in layout.page.elements:
            is_included = in_article[element.parent] and element not in excluded
            in_article[element] = is_included or element is region

        is_duplicate = self._varying[slot] < _MIN_SHARE * self._usual_prose(slot)
        blocks = [
            b
            for b in (layout.blocks if is_duplicate else self._filled)
            if in_article[b.element]
        ]
        if blocks and not any(block.element.tag == "h1" for block in blocks):
            return [b for b in self._headlines if b.position < blocks[0].position][
                -1:
            ] + blocks
        return blocks

    def _usual_prose(self, container: Element) -> float:
        stats = self._template.get(container.start)
        return stats.prose if stats else self._layout.prose[container]

    def main_slot(self) -> Element:
        """Return the container with the most non-template prose, preferring the declared article."""
        layout = self._layout
        headline_pos = self._headlines[0].position if self._headlines else None
        following_blocks = (
            b
            for b in self._filled
            if headline_pos and b.position > headline_pos and b.prose
        )
        lead_slot = next(
            (layout.holder[block.element] for block in following_blocks), None
        )

        def score(container: Element) -> tuple:
            # Teasers and comments are also marked up as articles, but do not follow the headline.
            declared = layout.declared[container]
            trusted = declared and (
                not headline_pos or declared is layout.declared.get(lead_slot, declared)
            )
            weight = _HEADLINE_WEIGHT if container is lead_slot else 1
            return (
                bool(trusted),
                weight * self._varying[container],
                layout.prose[container],
            )

        return max(self._varying, key=score)

    def _region(self, slot: Element) -> Element:
        """Return the enclosing ``article``, else the parent if it has other article parts, else the slot."""
        declared = self._layout.declared[slot]
        parent = slot.parent
        if declared and declared.content == "article":
            return declared
        if parent is None:
            return slot
        is_named = slot.tag == "section" or not slot.name.endswith(".")
        has_matching_siblings = is_named and parent.children[slot.name] > 1
        return (
            parent if has_matching_siblings or self._is_titled_by_parent(slot) else slot
        )

    def _is_titled_by_parent(self, slot: Element) -> bool:
        """Return whether the slot's headline is outside the slot but inside its parent container."""
        parent = slot.parent
        headlines = [block for block in self._headlines if block.position < slot.end]
        if (
            not headlines
            or slot.holds(headlines[-1].position)
            or parent.tag not in CONTAINER_TAGS
        ):
            return False
        is_sibling = self._layout.holder[headlines[-1].element] is parent
        return is_sibling or (parent.editorial and parent.holds(headlines[-1].position))

    def _neighbours(self, region: Element, slot: Element) -> set[Element]:
        """Return the slots before or after the article text, unless the region is a declared article."""
        layout = self._layout
        if region.content == "article":
            return set()
        first_blocks = {
            layout.holder[block.element]: block for block in reversed(self._filled)
        }
        article_parts = {region, slot}

        def is_article_part(container: Element) -> bool:
            parent = container.parent
            has_paragraphs = container.children["p."] > 0
            is_section = (
                container.editorial
                or first_blocks[container].element.tag in HEADING_TAGS
            )
            is_cell = (
                layout.holder[parent] is not parent
                and layout.holder[parent] in article_parts
            )
            matches_slot = container.name == slot.name and (
                has_paragraphs or container.name != "div."
            )
            is_matching_sibling = matches_slot and parent is region is slot.parent
            # The slot that follows the headline may be only the introduction to a longer body.
            is_longer = (
                has_paragraphs and self._varying[container] > self._varying[slot]
            )
            is_body = is_longer and parent is slot and slot is not layout.page.root
            return is_section or is_cell or is_matching_sibling or is_body

        for container in sorted(
            first_blocks.keys() - article_parts, key=attrgetter("start")
        ):
            if region.holds(container.start) and is_article_part(container):
                article_parts.add(container)
        positions = [
            block.position
            for block in self._filled
            if layout.holder[block.element] in article_parts
        ]
        return {
            e
            for e in layout.prose
            if positions and (e.end < positions[0] or positions[-1] < e.start)
        }

    def _menus(self, slot: Element) -> set[Element]:
        """Return link-dense lists and containers. If the slot is in the template, they must be too."""
        layout = self._layout
        text_lengths: Counter[Element] = Counter()
        prose_lengths: Counter[Element] = Counter()
        for block in layout.blocks:
            text_lengths[block.element] += len(block.text)
            prose_lengths[block.element] += block.prose
        for element in reversed(layout.page.elements):
            if element in text_lengths:
                text_lengths[element.parent] += text_lengths[element]
                prose_lengths[element.parent] += prose_lengths[element]
        return {
            element
            for element in layout.page.elements
            if prose_lengths[element] < _MIN_SHARE * text_lengths[element]
            and (element.tag in LIST_TAGS or layout.holder[element] is element)
            and (element.start in self._template or slot.start not in self._template)
            and not element.holds(slot.start)
        }


def _find_containers(page: Page) -> set[Element]:
    """Return the container elements, excluding repeated divs or cells that act as paragraphs."""
    groups_with_paragraphs = {
        (e.parent, e.name) for e in page.elements if e.children["p."]
    }

    def is_paragraph(element: Element) -> bool:
        is_single_block = element.end - element.start <= 2
        siblings = element.parent.children
        has_nearby_paragraphs = (
            siblings["p."] or (element.parent, element.name) in groups_with_paragraphs
        )
        return (
            is_single_block and siblings[element.name] > 1 and not has_nearby_paragraphs
        )

    return {e for e in page.elements if e.tag in CONTAINER_TAGS and not is_paragraph(e)}


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return elements marked as boilerplate that actually wrap the headline and most of the prose.

    A non-header ``div`` only needs more prose than the total outside all boilerplate, so that a long
    comment section next to it does not cause the article to be misclassified as a sidebar.
    """
    landmarks = [
        element.start for element in page.elements if element.tag in ("h1", "main")
    ]
    positions = [block.position for block in page.blocks]
    prefix_sums = [0]
    for block in page.blocks:
        prefix_sums.append(prefix_sums[-1] + block.prose)

    in_boilerplate = {None: False}
    for element in page.elements:
        in_boilerplate[element] = element.furniture or in_boilerplate[element.parent]
    content_prose = sum(
        block.prose for block in page.blocks if not in_boilerplate[block.element]
    )

    def is_wrapper(element: Element) -> bool:
        first, last = (
            bisect_left(positions, pos) for pos in (element.start, element.end)
        )
        has_landmark = bisect_left(landmarks, element.start) < bisect_left(
            landmarks, element.end
        )
        inner_prose = prefix_sums[last] - prefix_sums[first]
        threshold = (
            content_prose
            if element.tag == "div" and not element.header
            else prefix_sums[-1] - inner_prose
        )
        return has_landmark and inner_prose > threshold

    return {
        element
        for element in page.elements
        if element.furniture and is_wrapper(element)
    }
