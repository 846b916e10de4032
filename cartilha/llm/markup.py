"""Parse a web page into a tree of block elements and their text, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import batched

# Tags grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote ul ol dl figure".split())
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg template object".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup li main menu nav section summary table tbody td tfoot th thead tr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)

# Names such as `has-sidebar` or `tag-social` describe the page layout or topic, not boilerplate.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({_RAW_TEXT_TAG_PATTERN})(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Python rejects integers with thousands of digits. Truncating to eight is safe: that is already beyond Unicode.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `label` is its first class or its id, with page-specific digits removed."""

    tag: str
    label: str
    parent: "Element | None"
    furniture: bool = False
    children: list["Element"] = field(default_factory=list)
    role: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of text delimited by block elements or line breaks."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> list[Element | Block]:
    """Return a root element followed by the page's elements and text blocks in document order.

    Scripts, styles, the title and inline boilerplate elements are skipped.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html)
    for text, _, closing_slash, tag, attributes in batched(
        parts[:-1], 1 + _MARKUP_PATTERN.groups
    ):
        if text:
            parser.read_text(text)
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read_text(parts[-1])
    parser.end_block()
    return parser.items


class _PageParser:
    def __init__(self):
        self.current = Element("body", "", None)
        self.items: list[Element | Block] = [self.current]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False
        # Tag, nesting depth and enclosing block element of the inline boilerplate being skipped.
        self.muted_tag, self.muted_depth, self.muted_in = "", 0, self.current

    def read_text(self, text: str) -> None:
        if not self.muted_depth:
            self.pieces.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            self.link_chars += self.in_link * len(self.pieces[-1])

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.items.append(
                    Block(self.current, text, min(self.link_chars, len(text)))
                )
            self.pieces, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            label, is_boilerplate = _classify_attributes(attributes)
            element = Element(
                tag, label, self.current, is_boilerplate or tag in _BOILERPLATE_TAGS
            )
            self.current.children.append(element)
            self.items.append(element)
            self.current = element
            self.open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or attributes.endswith("/")
            and tag != "a"
        ):
            return
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif (
            tag in _BOILERPLATE_TAGS
            or not self.open_tags["pre"]
            and _classify_attributes(attributes)[1]
        ):
            self.muted_tag, self.muted_depth, self.muted_in = tag, 1, self.current
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.open_tags[tag] and self._leave().tag != tag:
                pass
        elif self.muted_depth:
            self.muted_depth -= tag == self.muted_tag
        elif tag == "a":
            self.in_link = False

    def _leave(self) -> Element:
        closed_element, self.current = self.current, self.current.parent
        self.open_tags[closed_element.tag] -= 1
        self.in_link = False
        if closed_element is self.muted_in:
            self.muted_depth = 0
        return closed_element


def _classify_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its attributes mark it as hidden or boilerplate."""
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name
        for attribute in ("class", "id", "role")
        for name in values.get(attribute, "").split()
    ]
    non_modifier_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _WORD_PATTERN.findall(non_modifier_names))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        re.sub(r"\d{2,}|(?<=[-_])\d", "", names[0]) if names else ""
    ), is_boilerplate or is_hidden
