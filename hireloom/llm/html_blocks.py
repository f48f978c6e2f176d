"""Parse a web page into blocks of visible text, annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_VISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply search share sidebar signup social
    sponsor sponsored subscribe widget""".split()
)
# Keywords that mark an element as a content container.
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Matches a tag, comment or declaration. Unclosed markup consumes the rest of the input, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_LAYOUT_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Boilerplate:
    """An element marked as boilerplate, such as a menu or advert, with statistics about its contents."""

    outer: Boilerplate | None
    is_header: bool
    chars: int = 0
    holds_headline: bool = False
    holds_main: bool = False


class Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    block_depth: int = 0
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    in_content_box: bool = False
    furniture: Boilerplate | None = None


class Block(NamedTuple):
    text: str
    link_density: float
    element: Element
    shared_depth: int
    """The depth of the lowest common ancestor of this block and the previous one."""


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    furniture: list[Boilerplate] = field(default_factory=list)
    title: str = ""
    links: list[str] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed ``html``, decoding character references and collapsing whitespace in each block."""
    html = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.lstrip("\N{BYTE ORDER MARK}")
    )
    reader, position = _BlockReader(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            reader.add_text(html[position : markup.start()])
        is_end_tag, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if tag and not is_end_tag:
            reader.start(tag, _parse_attributes(attributes) if attributes else {})
        if is_end_tag or attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            reader.end(tag)
        elif tag in RAW_TEXT_TAGS:
            start = position
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            reader.add_text(html[start:position])
    reader.add_text(html[position:])
    reader.end_block()
    return reader.page


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }


class _BlockReader:
    def __init__(self):
        self.page = Page()
        self._open = [Element()]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._first_element = None
        self._shared_depth = self._lowest_depth = 0
        self._after_break = False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        if tag == "br":
            self._line_break()
        elif tag == "meta":
            self.page.metas.append(attributes)
        elif tag == "a" and "href" in attributes:
            self.page.links.append(attributes["href"])
        element = self._element(tag, attributes)
        if tag in BLOCK_TAGS and not element.unseen:
            self.end_block()
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def add_text(self, escaped_text: str) -> None:
        element = self._open[-1]
        text = unescape(escaped_text)
        if element.unseen:
            if element.tag == "title" and not self._open_tags["svg"]:
                self.page.title = " ".join(text.split())
            return
        self._parts.append(text)
        if text.strip():
            if self._first_element is None:
                self._first_element, self._shared_depth = element, self._lowest_depth
            self._lowest_depth, self._after_break = element.block_depth, False
            if element.in_link:
                self._link_chars += len("".join(text.split()))

    def end_block(self) -> None:
        if self._first_element is not None:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.page.blocks.append(
                Block(text, link_density, self._first_element, self._shared_depth)
            )
        self._parts, self._link_chars, self._first_element = [], 0, None

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            current := self._open[-1]
        ).block_tag == "p" or current.block_tag in tags_to_close:
            if current.tag in NON_VISIBLE_TAGS:
                break
            self._close_innermost()

    def _close_innermost(self) -> str:
        closed = self._open.pop()
        self._open_tags[closed.tag] -= 1
        if closed.tag in BLOCK_TAGS and not closed.unseen:
            self.end_block()
            self._lowest_depth = min(self._lowest_depth, closed.block_depth - 1)
        return closed.tag

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        is_block = tag in BLOCK_TAGS
        words = set()
        is_hidden = parent.unseen or tag in NON_VISIBLE_TAGS
        if attributes.keys() - {"href"} and tag not in ("html", "body", "main"):
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = {
                word.lower()
                for word in _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))
            }
            is_hidden |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_hidden |= bool(_HIDING_STYLE.search(attributes.get("style", "")))
        boilerplate_markers = BOILERPLATE_TAGS & {tag} | BOILERPLATE_WORDS & words
        boilerplate = parent.furniture
        is_main = tag == "main" or attributes.get("role") == "main"
        if boilerplate and is_main:
            boilerplate.holds_main = True
        if boilerplate_markers and is_block:
            boilerplate = Boilerplate(
                parent.furniture, is_header=boilerplate_markers == {"header"}
            )
            self.page.furniture.append(boilerplate)
        return Element(
            tag=tag,
            block_tag=tag if is_block else parent.block_tag,
            block_depth=parent.block_depth + is_block,
            unseen=is_hidden or (bool(boilerplate_markers) and not is_block),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_article=parent.in_article or tag == "article",
            in_main=parent.in_main or is_main,
            in_content_box=parent.in_content_box or not CONTENT_WORDS.isdisjoint(words),
            furniture=boilerplate,
        )
