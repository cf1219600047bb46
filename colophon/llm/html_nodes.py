"""Parse a web page into text nodes, each with its path of ancestor elements from the root."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Self

# Text score weights for elements whose names indicate definite or possible boilerplate.
BOILERPLATE_WEIGHT = 0.02
AMBIGUOUS_WEIGHT = 0.7

# HTML tags, grouped by their role in content extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre section "
    "summary ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = frozenset("article body center div fieldset html legend main".split())
_CONTAINER_TAGS = TABLE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_PAGE_LEVEL_TAGS = frozenset("body html main".split())
# A start tag implicitly closes open inline elements, but only up to the nearest of these tags.
_SCOPE_TAGS = _BLOCK_TAGS | _IGNORED_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Input types that accept text. A container with one counts as a form, up to the character limit.
_TEXT_INPUT_TYPES = frozenset("email password search tel text url".split())
_FORM_CHARACTERS = 160

# CSS classes for text that is only exposed to screen readers.
_SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)

# Keywords in a class, id or role. In order: ads, inline widgets, unambiguous boilerplate, all
# boilerplate, modifiers that relate an element to boilerplate, articles, article bodies, and
# generic layout terms.
_ADVERT_WORDS = frozenset("ad ads advert advertisement advertising adverts".split())
_WIDGET_WORDS = _ADVERT_WORDS | {"share", "sharing"}
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment comments consent cookie cookies copyright gdpr modal "
    "newsletter pager pagination popup promo replies signup sponsor sponsored subscribe".split()
)
_BOILERPLATE_WORDS = (
    _WIDGET_WORDS
    | _STRONG_BOILERPLATE_WORDS
    | frozenset(
        "alert banner complementary contentinfo dialog footer header masthead menu nav navbar "
        "navigation notice recommended related reply sidebar social toolbar widget".split()
    )
)
_RELATION_WORDS = frozenset(
    "above after allowed before below between category closed disabled enabled free has inside no "
    "open tag with without".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("body content text".split())
_LAYOUT_WORDS = _BODY_WORDS | frozenset(
    "area articles bar block bottom box buttons container inner item left links list main outer "
    "page posts reader right section site slot stories top user wrapper".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HOME_PAGE_PATTERN = re.compile(r"/|(?:https?:)?//[^/]+/?")


@dataclass(eq=False)
class Node:
    """A DOM node with a text score ``weight`` derived from its names, such as class and id.

    ``role`` is ``story`` if the names indicate a whole article, or ``body`` for an article body.
    ``flow`` is the nearest layout container, such as a ``div``, including the node itself.
    """

    tag: str
    parent: Self | None = None
    weight: float = 1
    role: str = ""

    def __post_init__(self) -> None:
        self.flow: Self = (
            self.parent.flow
            if self.parent and self.tag not in _CONTAINER_TAGS
            else self
        )

    def upwards(self) -> Iterator[Self]:
        node = self
        while node:
            yield node
            node = node.parent


@dataclass(eq=False)
class Element(Node):
    """A block element, or an inline element that is hidden or has a widget class.

    ``scope`` is the nearest non-inline ancestor, including the element itself. ``start`` is its
    character offset in the page text.
    """

    classes: str = ""
    in_story: bool = False
    unseen: bool = False
    start: int = 0
    has_field: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self.scope: Self = (
            self.parent.scope if self.parent and self.tag not in _SCOPE_TAGS else self
        )


@dataclass(eq=False)
class Block:
    """The (element, text) runs between two block tags, with link count and link text length."""

    runs: list[tuple[Element, str]] = field(default_factory=list)
    links: int = 0
    linked: int = 0


class Page(HTMLParser):
    """Parser that collects a page's ``title``, ``elements`` and ``blocks`` in document order.

    Tags are implicitly closed as in a browser, and an unclosed link ends with its enclosing
    element. Elements whose indices are in ``visible_indices`` are treated as visible regardless of
    their attributes. ``characters`` is the total length of the visible text.
    """

    def __init__(self, html: str, visible_indices: Container[int] = ()) -> None:
        super().__init__()
        self.title, self.characters = "", 0
        self.elements = [Element("")]
        self.blocks = [Block()]
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._shown = visible_indices
        self._around_link: Element | None = None
        self._last_headline = -1
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a" and "href" in attributes:
            self._start_link(attributes["href"])
        elif (
            tag == "textarea"
            or tag == "input"
            and attributes.get("type", "text") in _TEXT_INPUT_TYPES
        ):
            self._open.has_field = True

        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._open.scope.tag == "p"
                or self._open.scope.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, attributes, self._weight(tag, attributes))
        elif tag not in _VOID_TAGS:
            is_widget = not _WIDGET_WORDS.isdisjoint(
                attributes.get("class", "").split()
            )
            if (
                is_widget
                or tag in _IGNORED_TAGS
                or _is_hidden(attributes)
                or self._open_tags[tag]
            ):
                self._enter(tag, attributes, BOILERPLATE_WEIGHT if is_widget else 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._around_link = None
        elif tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag] and tag not in ("body", "html"):
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not self._open.unseen:
            length = len(data.strip())
            self.characters += length
            self.blocks[-1].runs.append((self._open, data))
            self.blocks[-1].linked += length if self._around_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment. Some versions of the base class raise on unknown ones."""
        return self.parse_bogus_comment(i)

    def _start_link(self, href: str) -> None:
        """A heading outside any story that links to the home page is the site's name."""
        parent = self._around_link = self._open
        self.blocks[-1].links += not parent.unseen
        if (
            parent.tag in HEADING_TAGS
            and not parent.in_story
            and _HOME_PAGE_PATTERN.fullmatch(href)
        ):
            parent.weight = BOILERPLATE_WEIGHT

    def _weight(self, tag: str, attributes: dict[str, str]) -> float:
        """Compute an element's text score weight from its tag and attributes.

        Names are ignored on headings, where they are anchors generated from the text, and on
        page-level elements, where they describe the whole page.
        """
        if tag in HEADING_TAGS or tag in _PAGE_LEVEL_TAGS:
            return 1
        # Article and section headers and blockquote footers count as content.
        may_have_header = self._open.in_story or self._open.tag == "section"
        if tag == "header" and may_have_header:
            return 1
        if tag == "footer" and self._open.tag == "blockquote":
            return 1
        if tag in _BOILERPLATE_TAGS or tag == "article" and self._open_tags[tag]:
            return BOILERPLATE_WEIGHT
        if not (names := _names(attributes)):
            return 1
        if any(
            map(_is_boilerplate_class, attributes.get("class", "").split())
        ) and not _infer_role(tag, names):
            return BOILERPLATE_WEIGHT
        ignored_words = {"header"} if self._open.in_story else set()
        return min(_name_weight(_split_name(name) - ignored_words) for name in names)

    def _enter(self, tag: str, attributes: dict[str, str], weight: float) -> None:
        parent = self._open
        role = _infer_role(tag, _names(attributes))
        in_story = parent.in_story or role == "story" or tag == "main"
        force_visible = tag in _PAGE_LEVEL_TAGS or len(self.elements) in self._shown
        hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            and not force_visible
        )
        classes = attributes.get("class", "")
        self._open = Element(
            tag, parent, weight, role, classes, in_story, hidden, self.characters
        )
        self.elements.append(self._open)
        if tag == "h1":
            self._last_headline = self.characters
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        closed, self._open = self._open, self._open.parent
        if closed is self._around_link:
            self._around_link = None
        if closed.has_field and self._is_form(closed):
            self._open.has_field = True
            if closed.tag in ("div", "fieldset"):
                closed.weight = BOILERPLATE_WEIGHT
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _is_form(self, element: Element) -> bool:
        """Check whether a just-closed element that contains a text input looks like a form.

        It must be short, have no article role and contain no ``h1``.
        """
        is_short = self.characters - element.start <= _FORM_CHARACTERS
        return is_short and not element.role and element.start > self._last_headline

    def _end_block(self) -> None:
        if self.blocks[-1].runs:
            self.blocks.append(Block())


def parse_page(html: str) -> Page:
    """Parse a page, unhiding any wrappers that hide its ``h1`` and most of its text.

    The page's scripts are assumed to reveal these wrappers in a browser.
    """
    page = Page(html)
    headlines = [element for element in page.elements if element.tag == "h1"]
    if not headlines or not all(headline.parent.unseen for headline in headlines):
        return page
    wrappers = {*headlines[0].parent.upwards()}
    unhidden_page = Page(
        html, {i for i, element in enumerate(page.elements) if element in wrappers}
    )
    return unhidden_page if unhidden_page.characters > 2 * page.characters else page


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        attributes.get("hidden", "until-found") != "until-found"
        or attributes.get("aria-hidden") == "true"
        or not _SCREEN_READER_CLASSES.isdisjoint(attributes.get("class", "").split())
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _names(attributes: dict[str, str]) -> list[str]:
    return " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop", "role")
    ).split()


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _infer_role(tag: str, names: list[str]) -> str:
    if tag == "article" or not _ARTICLE_WORDS.isdisjoint(names):
        return "story"
    is_body = (
        w & _BODY_WORDS and w <= _BODY_WORDS | _ARTICLE_WORDS
        for w in map(_split_name, names)
    )
    return "body" if any(is_body) else ""


def _is_boilerplate_class(class_name: str) -> bool:
    """Check whether a class marks boilerplate: ``inline-ad`` does, but ``has-ads`` does not.

    This does not apply to ids, which may be generated from heading text.
    """
    words = _split_name(class_name)
    return not words.isdisjoint(_STRONG_BOILERPLATE_WORDS) and words.isdisjoint(
        _RELATION_WORDS
    )


def _name_weight(words: set[str]) -> float:
    """Return the text score weight for the words in a name.

    ``comment-list`` is boilerplate, while ``comments-open`` and ``related-work`` are ambiguous.
    """
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return 1
    other_words = words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
    # A post's comments are boilerplate, but its header is not.
    is_boilerplate = other_words <= (set() if "header" in words else _ARTICLE_WORDS)
    return BOILERPLATE_WEIGHT if is_boilerplate else AMBIGUOUS_WEIGHT
