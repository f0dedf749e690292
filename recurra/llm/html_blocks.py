"""Parse a web page into leaf text blocks, with features that distinguish main content from boilerplate.

A leaf block is the text between two block-level element boundaries. Inline markup doesn't split a block, and a line
break becomes a space. Malformed markup is tolerated: optional end tags are implied and unmatched ones are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: block-level elements, void elements, and elements whose content is not part of the page
# text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)

# Maps a start tag to the open elements it implicitly closes, unless a container element lies between them.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "a": ("a",),
    "body": ("head",),
}
_CONTAINER_TAGS = ("ul", "ol", "menu", "dl", "table")
_ROOT_TAGS = ("html", "body")

# Directly inside these tags, an inline element marked as boilerplate (such as an ad) forms its own block.
_LAYOUT_TAGS = ("article", "body", "div", "main", "section")

# Tags and class/id/role keywords that sites use to mark main content and boilerplate.
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "responses search share side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookies",
    "privacy policy",
    "subscribe",
    "advertisement",
    "read more",
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")

# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")

# A block stops accumulating features from its ancestors at this limit, regardless of nesting depth.
_MAX_INHERITED_FEATURES = 200

_NON_WRAPPER_FEATURES = frozenset(f"in:{tag}" for tag in BOILERPLATE_TAGS - {"form"})

# Minimum number of non-link characters for a block to count as a paragraph.
_MIN_PARAGRAPH_CHARS = 80

# Feature set on blocks that are inside `<article>` or `<main>` and outside any boilerplate.
MAIN_CONTENT_MARKER = "marked as main"


class Block(NamedTuple):
    """A block's `text` and `features`. `continues` is true if the previous block is a sibling of the same kind."""

    text: str
    features: frozenset[str]
    continues: bool


class _Element(NamedTuple):
    """An open element.

    `block`, `parent` and `furniture` are the IDs of the nearest enclosing block element, its parent block and the
    nearest enclosing boilerplate element, or 0 if there is none.
    """

    tag: str
    features: frozenset[str]
    block_tag: str
    block: int
    parent: int
    furniture: int
    hidden: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)
    )
    parser.close()

    paragraphs = [
        (len(text) - link_chars, el)
        for text, link_chars, el in parser.found
        if len(text) - link_chars >= _MIN_PARAGRAPH_CHARS
    ]
    # An element with both the headline and paragraphs is a page wrapper, even if it is a form or named like boilerplate.
    headlines = (
        el
        for *_, el in parser.found
        if el.block_tag == "h1" and el.features.isdisjoint(_NON_WRAPPER_FEATURES)
    )
    wrapper_ids = {0} | (
        {el.furniture for el in headlines} & {el.furniture for _, el in paragraphs}
    )
    chars_by_parent: Counter[int] = Counter()
    for char_count, element in paragraphs:
        if element.furniture in wrapper_ids:
            chars_by_parent[element.parent] += char_count
    max_parent_chars = max(chars_by_parent.values(), default=0)
    has_content_markup = any(
        "content" in el.features and el.furniture in wrapper_ids
        for *_, el in parser.found
    )
    title = " ".join("".join(parser.title).split())

    blocks, previous_sibling_key = [], None
    for text, link_chars, element in parser.found:
        features = [
            "bias",
            f"tag:{element.block_tag}",
            f"length:{min(len(text).bit_length(), 9)}",
            f"links:{min(round(3 * link_chars / len(text)), 3)}",
            f"sentence:{text[-1] in '.!?'}",
        ]
        if element.furniture not in wrapper_ids:
            features.append("furniture")
        else:
            features.append(
                f"prose around:{round(3 * chars_by_parent[element.parent] / max_parent_chars) if chars_by_parent else None}"
            )
            if "in:article" in element.features or "in:main" in element.features:
                features.append(MAIN_CONTENT_MARKER)
        if has_content_markup and "content" not in element.features:
            features.append("outside content")
        if title.startswith(text):
            features.append("page title")
        if len(text) < 3 * _MIN_PARAGRAPH_CHARS and any(
            map(text.lower().__contains__, _BOILERPLATE_PHRASES)
        ):
            features.append("stock phrase")
        sibling_key = (element.parent, element.furniture)
        blocks.append(
            Block(
                text,
                element.features.union(features),
                sibling_key == previous_sibling_key,
            )
        )
        previous_sibling_key = sibling_key
    return blocks


class _BlockParser(HTMLParser):
    """HTML parser that collects each block's text, link character count and enclosing element."""

    def __init__(self):
        super().__init__()
        self.found: list[tuple[str, int, _Element]] = []
        self.title: list[str] = []
        self._open = [_Element("", frozenset(), "body", 0, 0, 0, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._linked = self._elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element_features, is_boilerplate = _extract_element_features(
            tag, attrs, in_article=bool(self._depths.get("article"))
        )
        is_block = tag in BLOCK_TAGS or (
            is_boilerplate and self._open[-1].block_tag in _LAYOUT_TAGS
        )
        if is_block:
            self._end_block()
            self._close_from(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS and (
            depth := self._depth_of(*_IMPLIED_END_TAGS[tag])
        ) > self._depth_of(*_CONTAINER_TAGS):
            self._close_from(depth)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS:
            return

        parent = self._open[-1]
        hidden = (
            parent.hidden
            or tag in HIDDEN_TAGS
            or (tag not in _ROOT_TAGS and _is_hidden(dict(attrs)))
        )
        self._elements += 1
        self._depths.setdefault(tag, []).append(len(self._open))
        if not is_block:
            self._open.append(parent._replace(tag=tag, hidden=hidden))
            return
        boilerplate_id = self._elements if is_boilerplate else parent.furniture
        features = (
            parent.features | element_features
            if len(parent.features) < _MAX_INHERITED_FEATURES
            else parent.features
        )
        self._open.append(
            _Element(
                tag, features, tag, self._elements, parent.block, boilerplate_id, hidden
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close_from(self._depth_of(tag))

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title.append(data)
        elif not element.hidden:
            self._pieces.append(data)
            self._linked += len(data) if self._depths.get("a") else 0

    def parse_html_declaration(self, start: int) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may fail on it."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def close(self) -> None:
        """Drop unterminated trailing markup, as browsers do; the base class converts it to text in quadratic time."""
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].block != self._open[-2].block:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.found.append((text, self._linked, self._open[-1]))
            self._pieces, self._linked = [], 0


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(
        " ", ""
    )


def _extract_element_features(
    tag: str, attrs: list[tuple[str, str | None]], in_article: bool
) -> tuple[set[str], bool]:
    """Return the features that descendant blocks inherit from an element, and whether it is marked as boilerplate."""
    # Page-level classes carry no signal about individual blocks.
    if tag in _ROOT_TAGS:
        return set(), False
    attr_text = " ".join(
        [value for name, value in attrs if value and name in ("class", "id", "role")]
    )
    tokens = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(attr_text)}
    is_content = tag in CONTENT_TAGS or bool(tokens & CONTENT_KEYWORDS)

    # Not boilerplate: a class such as "has-sidebar" describes a wrapper, and an article's header holds its headline.
    markers = BOILERPLATE_TAGS & {tag} | (
        tokens & BOILERPLATE_KEYWORDS
        if tokens.isdisjoint(["has", "with", "no"])
        else set()
    )
    is_boilerplate = bool(markers - {"header"} if is_content or in_article else markers)
    features = {f"in:{tag}", *(f"name:{token}" for token in tokens)}
    return (
        features | {"content"} if is_content and not is_boilerplate else features
    ), is_boilerplate
