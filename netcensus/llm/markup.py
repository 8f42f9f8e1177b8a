"""Parse HTML into one line of text per block, annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Matches comments, raw text elements, tags and declarations. Unterminated ones run to end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags, grouped by how the parser handles them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center details div fieldset main section td".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | set("h1 h2 h3 h4 h5 h6 hr p pre".split())
)
_BLOCK_TAGS |= set(
    "address blockquote caption dl figcaption figure ol summary table ul".split()
)

# Keywords in a block's class, id or role that mark it as boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())
# Classes with these prefixes describe the surrounding layout or topic, not the element itself.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")

# Content depth, by increasing confidence: none, a block with a content keyword, <main>, <article>.
OUTSIDE, IN_NAMED_CONTENT, IN_MAIN, IN_ARTICLE = range(4)

# Marks an article nested in a boilerplate element, which may just be a layout wrapper.
WRAPPED = "wrapped"


class Line(NamedTuple):
    """The text and markup features of one block.

    Attributes:
        text: Block text, with character references decoded and whitespace collapsed.
        container: Id of the nearest enclosing container element.
        depth: Content depth, from OUTSIDE to IN_ARTICLE.
        furniture: Tag that marks the line as boilerplate (menu, advert, etc.), WRAPPED, or empty.
        mostly_links: Whether more than half of the text is link text.
    """

    text: str
    container: int
    depth: int
    furniture: str
    mostly_links: bool


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    container: int = 0
    depth: int = OUTSIDE
    furniture: str = ""
    unseen: bool = False
    link: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return the visible blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _LineParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._elements = [_Element()]
        self._open: Counter[str] = Counter()
        self._containers = 0
        self._texts: list[str] = []
        self._link_length = 0

    def text(self, text: str) -> None:
        element = self._elements[-1]
        if not element.unseen:
            self._texts.append(unescape(text))
            self._link_length += len(text.strip()) if element.link else 0

    def end_line(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._elements[-1]
            mostly_links = 2 * self._link_length > len(text)
            self.lines.append(
                Line(
                    text,
                    element.container,
                    element.depth,
                    element.furniture,
                    mostly_links,
                )
            )
        self._texts, self._link_length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._elements[-1].block == tag:
                self.close(tag)
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._elements.append(self._child(tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        remaining_open = self._open[tag] - 1
        while self._open[tag] > max(remaining_open, 0):
            self._open[self._elements.pop().name] -= 1

    def _child(self, tag: str, attributes: str) -> _Element:
        _, block, container, depth, boilerplate_tag, is_invisible, in_link = (
            self._elements[-1]
        )
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (set(), False)
        )
        if tag in _BLOCK_TAGS:
            block = tag
            # Tables inside content hold data rather than layout, so their cells are not containers.
            if tag in _CONTAINER_TAGS and not (depth and tag == "td"):
                container = self._containers = self._containers + 1
            depth = max(depth, _get_content_depth(tag, keywords))
            boilerplate_tag = _classify_boilerplate(
                tag, keywords, depth, boilerplate_tag
            )
        is_invisible = is_invisible or is_hidden or tag in _NON_TEXT_TAGS
        return _Element(
            tag,
            block,
            container,
            depth,
            boilerplate_tag,
            is_invisible,
            in_link or tag == "a",
        )


def _get_content_depth(tag: str, keywords: set[str]) -> int:
    keyword_depth = (
        IN_NAMED_CONTENT if tag != "body" and keywords & _CONTENT_NAMES else OUTSIDE
    )
    return {"article": IN_ARTICLE, "main": IN_MAIN}.get(tag, keyword_depth)


def _classify_boilerplate(
    tag: str, keywords: set[str], depth: int, inherited_tag: str
) -> str:
    if tag in ("body", "main"):
        return ""
    markers = (keywords & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    if depth >= IN_MAIN:
        # Inside <main> or <article>, a header contains the headline and is not boilerplate.
        markers.discard("header")
    if markers:
        return inherited_tag if inherited_tag and tag == "form" else tag
    if tag == "article" and inherited_tag:
        # Some sites wrap the whole page in a form.
        return "" if inherited_tag == "form" else WRAPPED
    return inherited_tag


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    filtered_labels = " ".join(
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return set(filtered_labels.replace("-", " ").replace("_", " ").split()), is_hidden
