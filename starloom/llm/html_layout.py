"""Parse HTML into a sequence of text blocks and tags, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by parsing and layout behaviour.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
TEXT_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "blockquote br caption dd dl dt figcaption figure hr li ol p pre summary ul"
)
TABLE_TAGS = _name_set("table tbody td tfoot th thead tr")
CONTAINER_TAGS = _name_set(
    "address article aside body center details dialog div fieldset footer form header hgroup html "
    "legend main menu nav search section"
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | TABLE_TAGS | CONTAINER_TAGS
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": _name_set("p li"),
    "dd": _name_set("p dd dt"),
    "dt": _name_set("p dd dt"),
    "td": _name_set("p td th"),
    "th": _name_set("p td th"),
    "tr": _name_set("p td th tr"),
}

# Boilerplate indicators: tag names, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form menu nav search select svg template"
)
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget"
)
HEADER_WORDS = _name_set("head header")
ARTICLE_WORDS = _name_set("article entry post story")
# Modifier classes such as "has-sidebar" or "tag-social" don't identify the element's own role.
MODIFIER_WORDS = _name_set("category has no tag with without")
# Headings that introduce a comment section or a list of related articles.
BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*((reader )?comments?|replies|responses|leave a (comment|reply)|kommentare|commentaires"
    r"|comentarios|(related|more|popular) (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)

MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with state inherited from its ancestors and aggregated from its subtree."""

    name: str = ""
    parent: Element | None = None
    classes: str = ""
    is_furniture: bool = False
    in_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    in_code: bool = False
    holds_story: bool = False
    holds_headline: bool = False
    size: int = 0
    number: int = 0
    descendants: int = 0

    def __contains__(self, other: Element) -> bool:
        return 0 <= other.number - self.number <= self.descendants

    def is_like(self, other: Element) -> bool:
        """Return whether both elements have the same parent, tag, classes and region flags."""
        key = attrgetter(
            "parent", "name", "classes", "in_furniture", "in_article", "in_main"
        )
        return key(self) == key(other)


@dataclass(slots=True)
class Block:
    """The text between two block-level tags."""

    element: Element
    runs: list[tuple[str, Element]] = field(default_factory=list)

    def text(self, links_only: bool = False) -> str:
        parts = (
            t
            for t, e in self.runs
            if not e.in_furniture and (e.in_link or not links_only)
        )
        return " ".join("".join(parts).split())

    def holder(self) -> Element:
        """Return the innermost enclosing element that also contains text outside this block."""
        element = self.element
        size = sum(len(text) for text, _ in self.runs)
        while element.size <= size and element.parent:
            element = element.parent
        return element


@dataclass(slots=True)
class Tag:
    element: Element
    opens: bool


def parse_layout(page: str) -> list[Block | Tag]:
    """Return a page's blocks and block-level tags in order, with boilerplate elements flagged."""
    layout = _LayoutBuilder()
    for name, attributes, text in _tokenize_html(page):
        if text:
            layout.add_text(text)
        elif attributes is None:
            layout.close(name)
        else:
            layout.open(name, attributes)
    for element in reversed(layout.elements):
        element.parent.size += element.size
        element.parent.descendants += element.descendants + 1
        element.parent.holds_story |= element.holds_story
        element.parent.holds_headline |= element.holds_headline
    # Wrappers of the marked article, or of a headline and most of the page, are not boilerplate.
    for element in layout.elements:
        exempt = (
            element.holds_story
            or element.holds_headline
            and 2 * element.size > layout.size
        )
        element.in_furniture = (
            element.parent.in_furniture or element.is_furniture and not exempt
        )
    return layout.items


def _tokenize_html(page: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield ``(name, attributes, text)`` for each start tag, end tag or run of decoded text.

    ``attributes`` is None for end tags and text.
    """
    pos = 0
    while pos < len(page):
        match = MARKUP.search(page, pos)
        if text := page[pos : match.start() if match else None]:
            yield "", None, html.unescape(NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if not match:
            return
        (closing, name, attributes), pos = match.groups(""), match.end()
        name = name.lower()
        if name in RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            pos = RAW_TEXT_ENDS[name].search(page, pos).end()
        elif name and name not in RAW_TEXT_TAGS:
            yield name, None if closing else attributes, ""


class _LayoutBuilder:
    def __init__(self) -> None:
        self.items: list[Block | Tag] = []
        self.elements: list[Element] = []
        self.size = 0
        self._current = Element()
        self._open_blocks = [self._current]
        self._open_names: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if not self.items or not isinstance(self.items[-1], Block):
            if text.isspace():
                return
            block = self._open_blocks[-1]
            if block.name in HEADING_TAGS and BOILERPLATE_HEADING.fullmatch(text):
                is_first_child = self.items[-2:-1] == [Tag(block.parent, opens=True)]
                block.parent.is_furniture |= is_first_child and not block.in_article
            self.items.append(Block(block))
        self.items[-1].runs.append((text, self._current))
        self._current.size += len(text)
        self.size += len(text)

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            while self._open_blocks[-1].name in IMPLIED_END_TAGS.get(name, ("p",)):
                self.close(self._open_blocks[-1].name)
        self._current = element = _build_element(name, attributes, self._current)
        self.elements.append(element)
        element.number = len(self.elements)
        self._open_names[name] += 1
        if name in BLOCK_TAGS:
            self._open_blocks.append(element)
            self.items.append(Tag(element, opens=True))
        if (
            name in VOID_TAGS
            or attributes.endswith("/")
            and name not in BLOCK_TAGS
            and name != "a"
        ):
            self.close(name)

    def close(self, name: str) -> None:
        """Close the innermost open ``name`` element, if any, along with its open descendants."""
        remaining = self._open_names[name] - 1
        while self._open_names[name] > remaining >= 0:
            element, self._current = self._current, self._current.parent
            self._open_names[element.name] -= 1
            if element.name in BLOCK_TAGS:
                self.items.append(Tag(self._open_blocks.pop(), opens=False))


def _build_element(name: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    is_article = name == "article" or role == "article"
    is_main = name == "main" or role == "main"
    element = Element(
        name,
        parent,
        attributes.get("class", ""),
        in_link=parent.in_link or name == "a" and "href" in attributes,
        in_article=parent.in_article or is_article,
        in_main=parent.in_main or is_main,
        in_code=parent.in_code or name in ("code", "pre"),
        holds_story=is_main or name == "h1" and parent.in_article,
        holds_headline=name == "h1",
    )
    # Treat a nested article as a comment on the outer one, following the HTML standard.
    if is_article and parent.in_article or name in BOILERPLATE_TAGS:
        element.is_furniture = True
    elif (
        (attributes or name == "header")
        and name not in ("html", "body")
        and not element.in_code
    ):
        element.is_furniture = _has_boilerplate_attributes(element, attributes, role)
    return element


def _has_boilerplate_attributes(
    element: Element, attributes: dict[str, str], role: str
) -> bool:
    words = {"header"} if element.name == "header" else set()
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if element.name in HEADING_TAGS else attributes.get("id", "")
    for identifier in f"{element.classes} {element_id}".split():
        parts = {part.lower() for part in NAME_WORD.findall(identifier)}
        words |= set() if parts & MODIFIER_WORDS else parts
    belongs_to_article = element.in_article or element.in_main or words & ARTICLE_WORDS
    return bool(
        role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
        or (words & HEADER_WORDS and not belongs_to_article)
        or "hidden" in attributes
        or HIDDEN_STYLE.search(attributes.get("style", ""))
    )
