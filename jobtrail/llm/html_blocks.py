"""Segment possibly malformed HTML into blocks of visible text, each linked to its node in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Block-level elements, void elements, and elements whose content is never rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. Any block-level element closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate and article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookiebar cookies copyright dialog discussion "
    "disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article content entry main post story".split())
PLAIN, FURNITURE, ARTICLE, HIDDEN = range(4)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({RAW_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>(.*?)(?:</\1\b[^>]*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with its character count and flags for the landmark tags it contains."""

    tag: str
    role: int
    parent: "Element | None"
    depth: int
    attributes: str = ""
    hidden: bool = False
    linked: bool = False
    in_inline_furniture: bool = False
    chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_article: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between block boundaries, with the fraction inside links or inline boilerplate.

    `is_furniture` is true if all of the text is inline boilerplate, such as an advert in a span.
    """

    text: str
    link_density: float
    element: Element
    is_furniture: bool


@lru_cache(1 << 12)
def _classify_element(tag: str, attributes: str) -> int:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in NON_RENDERED_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return HIDDEN
    if tag in ("html", "body"):
        return PLAIN
    names = _MODIFIER_CLASS.sub(
        "",
        " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return FURNITURE
    return ARTICLE if tag in ARTICLE_TAGS or words & ARTICLE_WORDS else PLAIN


@dataclass
class Page:
    """A parsed page: its title, text blocks and elements, with parents ordered before their children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(
        default_factory=lambda: [Element("", PLAIN, None, 0)]
    )


class _PageParser:
    """Builds a `Page` using a stack of open elements, implicitly closing unclosed tags."""

    def __init__(self) -> None:
        self.page = Page()
        self._open, self._boxes, self._open_tags = (
            self.page.elements[:],
            self.page.elements[:],
            Counter(),
        )
        self._texts: list[str] = []
        self._link_chars = self._own_chars = 0

    def text(self, raw: str) -> None:
        if not (element := self._open[-1]).hidden:
            self._texts.append(unescape(raw))
            chars = len(self._texts[-1].strip())
            self._link_chars += chars if element.linked else 0
            self._own_chars += 0 if element.in_inline_furniture else chars

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            container = self._boxes[-1]
            self.page.blocks.append(
                Block(
                    text,
                    min(self._link_chars / len(text), 1),
                    container,
                    not self._own_chars,
                )
            )
            container.chars += len(text)
        self._texts, self._link_chars, self._own_chars = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._boxes[-1].tag in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.end(self._boxes[-1].tag)
        if tag in VOID_TAGS or (tag in NON_RENDERED_TAGS and attributes.endswith("/")):
            return
        outer = self._open[-1]
        container = self._boxes[-1]
        role = _classify_element(tag, attributes)
        element = Element(
            tag,
            role,
            container,
            container.depth + 1,
            attributes,
            outer.hidden or role == HIDDEN,
        )
        is_link = tag == "a" and "href" in attributes.lower()
        # Syntax-highlighted code has spans of class 'comment', which must not count as boilerplate.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        element.in_inline_furniture = outer.in_inline_furniture or (
            role == FURNITURE and not (is_block or in_code)
        )
        element.linked = outer.linked or is_link or element.in_inline_furniture
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            element.has_headline, element.has_main, element.has_article = (
                tag == "h1",
                tag == "main",
                tag == "article",
            )
            self._boxes.append(element)
            self.page.elements.append(element)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open[-1] is self._boxes[-1]:
                if tag not in BLOCK_TAGS and not self._open[-1].hidden:
                    return
                self._boxes.pop()
            self._open_tags[self._open.pop().tag] -= 1


def read_page(html: str) -> Page:
    """Parse a page into text blocks in a single pass, skipping comments, scripts, styles and hidden elements."""
    parser, position = _PageParser(), 0
    page = parser.page
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        raw_tag, content, closing, tag, attributes = markup.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif content and not page.title and raw_tag.lower() == "title":
            page.title = " ".join(unescape(content).split())
    parser.text(html[position:])
    parser.end_block()
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
        element.parent.has_article |= element.has_article
    return page
