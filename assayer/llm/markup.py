"""Parse real-world HTML into block elements and text blocks in a single linear pass.

Each element gets a ``role``, the hash of its path from the root, and each text block gets a hash of
its text seeded with that path hash. These tokens are used to compare pages from the same host.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by how they affect text extraction. Any other tag is treated as inline.
CONTAINER_TAGS = _word_set(
    "article aside center dialog div footer form header main menu nav section td"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _word_set("dl ol ul")
_OTHER_BLOCK_TAGS = _word_set(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup legend li p pre "
    "summary table tbody tfoot th thead tr"
)
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | LIST_TAGS | _OTHER_BLOCK_TAGS
_BREAK_TAGS = _word_set("br hr")
_UNCLOSED_TAGS = _word_set(
    "area base body col embed head html img input link meta source track wbr"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_PROSE_TAGS = _word_set(
    "audio button canvas datalist label object select svg template video"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")

# Maps a tag, ARIA role or itemprop to the content type it declares.
_CONTENT_ROLES = {"article": "article", "articlebody": "article", "main": "main"}

# The open elements that a start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": _word_set("li p"),
    "dd": _word_set("dd dt p"),
    "dt": _word_set("dd dt p"),
    "td": _word_set("td th p"),
    "th": _word_set("td th p"),
    "tr": _word_set("tr td th p"),
}

# Keywords in a class, id or ARIA role that indicate ads and other boilerplate.
_AD_KEYWORDS = _word_set(
    "ad ads adsense advert advertisement advertising promo sponsor sponsored"
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | _word_set(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup recommended related "
    "replies reply respond responses search share sharing sidebar signup social subscribe toolbar "
    "topbar trending"
)
# Keywords that indicate article content and the site header, respectively.
_ARTICLE_KEYWORDS = _word_set(
    "article body content entry intro lead post prose standfirst story text"
)
_HEADER_KEYWORDS = _word_set("header masthead topbar")
# Modifiers like "has-sidebar" and "tag-social" describe an element without identifying its purpose.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[0-9]{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})?[0-9]*+(?<=[0-9]{9})")


@dataclass(slots=True, eq=False)
class Element:
    """A block element, classified by its own tag and attributes.

    ``content`` is ``article``, ``main`` or empty, based on the tag or ARIA role. ``editorial`` means
    only that its name suggests an article, and ``header`` marks a site or article header.
    """

    tag: str
    name: str
    role: int
    parent: Element | None
    furniture: bool = False
    header: bool = False
    editorial: bool = False
    content: str = ""
    start: int = 0
    end: int = 0
    children: Counter[str] = field(default_factory=Counter)

    def holds(self, position: int) -> bool:
        return self.start <= position <= self.end


class Block(NamedTuple):
    """Text between two block boundaries. ``prose`` counts its characters outside links."""

    position: int
    element: Element
    text: str
    prose: int


class Page:
    """A parsed page: its ``tokens``, plus ``elements`` and ``blocks`` with their token positions.

    Scripts, styles, comments, controls and hidden elements produce no text. Character references are
    decoded and whitespace is collapsed. Missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str) -> None:
        self.root = Element("body", "body", 0, None)
        self.tokens: list[int] = [self.root.role]
        self.elements = [self.root]
        self.blocks: list[Block] = []
        self._current = self.root
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted, self._muted_depth = "", 0

        offset = 0
        while tag_match := _TAG.search(html, offset):
            self._add_text(html[offset : tag_match.start()])
            offset = tag_match.end()
            closing, tag, attributes = tag_match.groups("")
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END[tag].search(html, offset)
                offset = end_match.end() if end_match else len(html)
            elif tag and tag not in _UNCLOSED_TAGS:
                self._start_tag(tag, attributes)
        self._add_text(html[offset:])
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if text and not self._muted_depth:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
            self._pieces.append(text)
            self._linked += len(text) * self._in_link

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._muted_depth:
            if tag not in _BLOCK_TAGS or self._muted not in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._muted_depth += tag == self._muted
                return
            self._muted_depth = 0
        if tag in _BREAK_TAGS:
            self._end_block()
            return
        label, keywords, content_type, hidden = _parse_attributes(attributes)
        if (
            hidden
            or tag in _NON_PROSE_TAGS
            or (tag not in _BLOCK_TAGS and keywords & _AD_KEYWORDS)
        ):
            self._muted, self._muted_depth = tag, int(not attributes.endswith("/"))
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, f"{tag}.{label}", keywords, content_type)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _open_block(
        self, tag: str, name: str, keywords: frozenset[str], content_type: str
    ) -> None:
        self._end_block()
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        parent = self._current
        parent.children[name] += 1
        # Add the sibling index so same-named containers, such as bare divs, get distinct path hashes.
        path = f"{name}#{parent.children[name]}" if tag in CONTAINER_TAGS else name
        # By HTML convention, an article nested in another is a comment on it.
        is_reply = tag == "article" and self._open[tag] > 0
        self._current = Element(
            tag,
            name,
            _hash_token(path, parent.role),
            parent,
            furniture=is_reply
            or tag in _BOILERPLATE_TAGS
            or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
            header=tag == "header" or not keywords.isdisjoint(_HEADER_KEYWORDS),
            editorial=not keywords.isdisjoint(_ARTICLE_KEYWORDS),
            content=_CONTENT_ROLES.get(tag, content_type),
            start=len(self.tokens),
        )
        self.elements.append(self._current)
        self.tokens.append(self._current.role)
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._muted_depth:
            # Unclosed hidden content ends with its enclosing block.
            if (
                tag == self._muted
                or self._muted in CONTAINER_TAGS
                or not self._open[tag]
            ):
                self._muted_depth -= tag == self._muted
                return
            self._muted_depth = 0
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._close().tag != tag:
                continue
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close(self) -> Element:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.tokens)
        self.tokens.append(~closed.role)
        self._open[closed.tag] -= 1
        self._in_link = self._in_link and closed.tag in HEADING_TAGS
        return closed

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            prose_length = max(0, len(text) - self._linked)
            self.blocks.append(
                Block(len(self.tokens), self._current, text, prose_length)
            )
            self.tokens.append(_hash_token(f" {text}", self._current.role))
        self._pieces, self._linked = [], 0


def _hash_token(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], str, bool]:
    """Return a tag's label (first class, id or role), keywords, content type and hidden flag."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", frozenset(), "", False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    semantic_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    keywords = {
        part.lower() for name in semantic_names for part in _NAME_PART.findall(name)
    }
    content_type = _CONTENT_ROLES.get(
        (values.get("itemprop") or values.get("role", "")).lower(), ""
    )
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return (
        _SERIAL_NUMBER.sub("", names[0]) if names else "",
        frozenset(keywords),
        content_type,
        hidden,
    )
