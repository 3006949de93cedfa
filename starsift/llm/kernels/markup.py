"""Lenient HTML parser that extracts block-level elements and their text blocks."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML element categories. Unlisted tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p
    pre summary table th tr ul""".split()
)
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_LAYOUT_TAGS = frozenset("div table td tr".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Implied end tags propagate through any unclosed element except these.
_SCOPE_BOUNDARY_TAGS = _BLOCK_TAGS - {"address", "div", "p"}

# Keywords in classes, ids, ARIA roles and custom tag names that mark boilerplate. Only the advert
# keywords apply to inline elements, where `comment` is more likely to be part of a code listing.
_ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts publicidad publicite
    werbung""".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comentarios comment commentaires comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header
    kommentare login masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Matches classes that describe an element's state or topic rather than its purpose.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with)[-_]\S*"
    r"|\S*[-_](?:closed|disabled|enabled|free|open)(?!\S))"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![a-zA-Z\d])[a-zA-Z]*+\d++[a-zA-Z][a-zA-Z\d]*"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(\d{9,})")

# Every alternative can match to the end of the input, so unclosed markup is never rescanned.
# A trailing slash makes a tag self-closing, unless it is part of an unquoted value such as a URL.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>])
        (?:/>|[^>]*+(?<=[\s"']/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class ElementAttributes(NamedTuple):
    """Properties parsed from an element's start tag. `purposes` holds its boilerplate keywords."""

    name: str = ""
    hidden: bool = False
    purposes: frozenset[str] = frozenset()
    landmark: str = ""


@dataclass(eq=False)
class Element:
    """A DOM element. `token` hashes its path from the root, so equal tags on other paths differ."""

    parent: Element | None
    tag: str
    traits: ElementAttributes
    token: int
    children: Counter = field(default_factory=Counter)

    @property
    def is_around_article(self) -> bool:
        return self.tag in _BOILERPLATE_TAGS

    @property
    def is_just_header(self) -> bool:
        markers = self.traits.purposes | (_BOILERPLATE_TAGS | {"form"}) & {self.tag}
        return markers == {"header"} and not self.traits.hidden


class TextBlock(NamedTuple):
    """A block of text containing `n_links` links that cover `n_linked` of its characters."""

    element: Element
    text: str
    n_linked: int
    n_links: int
    token: int


def hash_token(parent_token: int, content: str) -> int:
    salt = parent_token.to_bytes(8, signed=True)
    digest = hashlib.blake2b(content.encode(), digest_size=8, salt=salt).digest()
    return int.from_bytes(digest, signed=True)


class Page:
    """A parsed page: `elements` (parents first), text `blocks`, and their `tokens` in page order.

    Character references are decoded and whitespace within a block is collapsed. A line break ends
    a block. Scripts, styles, comments and controls are dropped, as is inline text that is hidden
    or an advert. Blocks nested in a link, or in such an inline element, inherit its properties only
    once its end tag is seen, so a missing end tag can't cause the rest of the page to be discarded.
    """

    def __init__(self, html: str):
        root = Element(None, "body", ElementAttributes(), 0)
        self.elements = [root]
        self.blocks = []
        self.tokens = [root.token]
        self._open = root
        self._n_open = Counter()
        self._barriers = [root.tag]
        self._pieces = []
        self._n_linked = 0
        self._n_links = 0
        self._in_link = False
        self._link_parent, self._link_start = None, 0
        self._muted_by = None
        self._muted_depth = 0
        self._muted_traits = ElementAttributes()
        # Inline elements that wrap blocks, and counts of open inline tags that have the same tag
        # name as an open element.
        self._wrappers, self._n_namesakes = {}, Counter()
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        pos = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            closing_slash, tag, attributes = match.group("closes", "tag", "attributes")
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if not self._muted_depth:
            self._pieces.append(_unescape_html(raw) if "&" in raw else raw)
            if self._in_link:
                self._n_linked += len(" ".join(self._pieces[-1].split()))

    def _start(self, tag: str, attributes: str) -> None:
        if self._muted_depth and (
            self._muted_by in _NON_TEXT_TAGS or tag not in _BLOCK_TAGS
        ):
            self._muted_depth += tag == self._muted_by
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, _parse_attributes(attributes))
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _VOID_TAGS and tag not in ("head", "html"):
            self._start_other(tag, attributes)

    def _start_other(self, tag: str, attributes: str) -> None:
        """Handle a non-block start tag. Custom elements are inline unless marked as boilerplate."""
        if _SELF_CLOSING_PATTERN.search(attributes[-2:]):
            return
        traits = _parse_attributes(attributes)
        is_advert = not _ADVERT_WORDS.isdisjoint(traits.purposes)
        if "-" in tag and (keywords := _find_boilerplate_words(tag) | traits.purposes):
            self._start_element(tag, traits._replace(purposes=keywords))
        elif tag in _NON_TEXT_TAGS or tag == "label" or traits.hidden or is_advert:
            self._muted_by, self._muted_depth = tag, 1
            self._muted_traits = ElementAttributes(
                "", traits.hidden or tag == "label", traits.purposes
            )
        else:
            if self._n_open[tag]:
                self._n_namesakes[tag] += 1
            if tag == "a" and "href" in attributes.lower():
                self._in_link, self._n_links = True, self._n_links + 1
                self._link_parent, self._link_start = self._open, len(self.blocks)

    def _start_element(self, tag: str, traits: ElementAttributes) -> None:
        self._end_block()
        muted_depth, self._muted_depth = self._muted_depth, 0
        if tag == "body":
            return
        headings_to_close = HEADING_TAGS if tag == "p" or tag in HEADING_TAGS else ()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            self._open.tag == "p"
            or self._open.tag in headings_to_close
            or self._barriers[-1] in tags_to_close
        ):
            self._close_element()
        if muted_depth:
            self._wrappers[self._open_element(self._muted_by, ElementAttributes())] = (
                self._muted_traits
            )
            self._n_namesakes[self._muted_by] += muted_depth - 1
        self._open_element(tag, traits)

    def _open_element(self, tag: str, traits: ElementAttributes) -> Element:
        parent, child_key = self._open, (tag, traits.name)
        parent.children[child_key] += 1
        # Layout elements without a class or id are distinguished by their sibling index.
        sibling_idx = (
            parent.children[child_key]
            if tag in _LAYOUT_TAGS and not traits.name
            else ""
        )
        token = hash_token(parent.token, f"\n{tag} {traits.name}{sibling_idx}")
        self._open = Element(parent, tag, traits, token)
        self._n_open[tag] += 1
        if tag in _SCOPE_BOUNDARY_TAGS:
            self._barriers.append(tag)
        self.elements.append(self._open)
        self.tokens.append(token)
        return self._open

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open.tag in HEADING_TAGS:
            tag = self._open.tag
        if self._muted_depth and (
            self._muted_by in (tag, "template") or not self._n_open[tag]
        ):
            self._muted_depth -= tag == self._muted_by
        elif self._n_open[tag] and not self._n_namesakes[tag]:
            self._end_block()
            self._muted_depth = 0
            while (closed := self._close_element()).tag != tag:
                pass
            closed.traits = self._wrappers.get(closed, closed.traits)
        elif tag in ("br", "p"):
            self._end_block()
        else:
            if self._n_namesakes[tag]:
                self._n_namesakes[tag] -= 1
            if tag == "a":
                self._end_link()

    def _close_element(self) -> Element:
        closed, self._open, self._in_link = self._open, self._open.parent, False
        self._n_open[closed.tag] -= 1
        self._n_namesakes[closed.tag] = 0
        if closed.tag in _SCOPE_BOUNDARY_TAGS:
            self._barriers.pop()
        return closed

    def _end_link(self) -> None:
        """Close a link, counting any nested elements (as in a teaser) as that one link's text."""
        if self._link_parent is self._open:
            n_links = 1
            for block_idx, block in enumerate(
                self.blocks[self._link_start :], self._link_start
            ):
                if block.element is not self._open:
                    self.blocks[block_idx] = block._replace(
                        n_linked=len(block.text), n_links=n_links
                    )
                    n_links = 0
        self._in_link, self._link_parent = False, None

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = hash_token(self._open.token, text)
            n_linked = min(self._n_linked, len(text))
            self.blocks.append(
                TextBlock(self._open, text, n_linked, self._n_links, token)
            )
            self.tokens.append(token)
        self._pieces, self._n_linked, self._n_links = [], 0, 0


def _unescape_html(raw: str) -> str:
    """Decode character references, first truncating numbers that are too long for `int` to parse."""
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw
        )
    )


def _parse_attributes(attributes: str) -> ElementAttributes:
    if not attributes:
        return ElementAttributes()
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    role = attrs.get("role", "").lower()
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    landmark = "article" if attrs.get("itemprop") == "articleBody" else role
    if names == " " and not role:
        return ElementAttributes(hidden=hidden, landmark=landmark)
    name = _SERIAL_NUMBER_PATTERN.sub("#", "".join(names.split()[:1]))
    return ElementAttributes(
        name, hidden, _find_boilerplate_words(f"{names} {role}"), landmark
    )


def _find_boilerplate_words(names: str) -> frozenset[str]:
    semantic_names = _GENERATED_NAME_PATTERN.sub("", _QUALIFIER_PATTERN.sub("", names))
    return _BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD_PATTERN.findall(semantic_names))
    )
