"""Segment HTML pages into text blocks annotated with features from the enclosing markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in segmentation: containers, text blocks, void elements and non-text elements.
_CONTAINER_TAGS = set(
    "article aside body details dialog div fieldset footer form header main nav section".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption center dd dl dt figcaption figure hr li menu ol p pre summary table td th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th tr".split())

# Tags and class/id/role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar social
    sponsor sponsored subscribe widget""".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story".split())
# Names with these prefixes (e.g. "has-sidebar") describe the layout or topic rather than the element itself.
_MODIFIER_KEYWORDS = set("category has no tag with without".split())

_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_RE = re.compile("<[A-Za-z/!?]")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Region(IntEnum):
    """Page region inferred from the markup, ordered by increasing confidence that it is main content."""

    FURNITURE = 0
    FORM = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    text: str
    link_density: float
    is_heading: bool
    region: Region
    container: int


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    region: Region = Region.UNMARKED
    container: int = 0
    is_link: bool = False
    is_unseen: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the blocks with visible text in document order. Malformed HTML is parsed on a best-effort basis."""
    if truncated_tag := _TAG_START_RE.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            enclosing_tag = self._open[-1].block_tag
            if (
                enclosing_tag == "p"
                or enclosing_tag in _HEADING_TAGS
                or (enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS)
            ):
                self.handle_endtag(enclosing_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.is_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class raises on most such sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        region = _classify_region(
            tag, _extract_attribute_tokens(attributes), parent.region
        )
        is_hidden = parent.is_unseen or tag in _NON_TEXT_TAGS or "hidden" in attributes
        is_hidden = (
            is_hidden
            or _HIDDEN_STYLE_RE.search(attributes.get("style") or "") is not None
        )
        if tag in _BLOCK_TAGS:
            self._containers += tag in _CONTAINER_TAGS
            container_id = (
                self._containers if tag in _CONTAINER_TAGS else parent.container
            )
            return _Element(tag, tag, region, container_id, parent.is_link, is_hidden)
        # Exclude inline boilerplate, such as an ad in a span, from the enclosing block's text.
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_hidden = is_hidden or (region is Region.FURNITURE and not is_link)
        return _Element(
            tag, parent.block_tag, parent.region, parent.container, is_link, is_hidden
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            is_heading = element.block_tag in _HEADING_TAGS
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    is_heading,
                    element.region,
                    element.container,
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_attribute_tokens(attributes: dict[str, str | None]) -> set[str]:
    tokens = set()
    for key in attributes.keys() & {"class", "id", "role"}:
        for name in (attributes[key] or "").split():
            words = [word.lower() for word in _NAME_TOKEN_RE.findall(name)]
            if words and words[0] not in _MODIFIER_KEYWORDS:
                tokens.update(words)
    return tokens


def _classify_region(tag: str, tokens: set[str], parent_region: Region) -> Region:
    if tag in ("html", "body"):
        return parent_region
    if tag == "main":
        return max(parent_region, Region.MAIN)
    is_page_header = (
        tag == "header" or "header" in tokens
    ) and parent_region < Region.MAIN
    if (
        parent_region is Region.FURNITURE
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_KEYWORDS
    ):
        return Region.FURNITURE
    if tag == "article":
        # Per the HTML standard, a nested article represents a comment on the outer one.
        return Region.FURNITURE if parent_region is Region.ARTICLE else Region.ARTICLE
    if tag == "form":
        return Region.FORM
    return (
        max(parent_region, Region.MAIN)
        if tag in _CONTAINER_TAGS and tokens & _CONTENT_KEYWORDS
        else parent_region
    )
