"""Convert standard-library HTML parser events into lines: the text blocks that a browser would render."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The rank assigned to non-heading lines.
NO_HEADING = 7

# Elements that group paragraphs, and elements that are never part of the main content.
CONTAINERS = frozenset("html body main article section div center td".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())

_BLOCK_TAGS = (HEADINGS | CONTAINERS | _BOILERPLATE_TAGS).union(
    "p pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption".split(),
    "fieldset details summary hgroup br hr".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
_BOILERPLATE_EXEMPT_TAGS = frozenset(
    ("html", "body", "main", "thead", "tr", "th", "pre", "code")
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Hints derived from an element's tag or attributes: boilerplate (FURNITURE) or possible boilerplate (SUSPECT).
FURNITURE, SUSPECT = "furniture", "suspect"

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    navbar navigation breadcrumb breadcrumbs pagination pager toolbar masthead topbar contentinfo complementary
    alertdialog popup gdpr newsletter subscribe ad ads adbox promo login signup
    """.split())
# These are also ordinary words, so they are conclusive only when used as a role.
_SUSPECT_WORDS = frozenset("""
    foot copyright side aside widget related recommended share sharing social
    notice alert dialog modal consent form search reply replies discussion
    """.split())
# These also match inside a longer word, as in "topnav" or "cookiebar".
_BOILERPLATE_STEM = re.compile(
    "nav$|menu|header|footer|sidebar|cookie|comment(?!ary)|advert|sponsor|banner"
)
# An aria-label can be an arbitrary title, so it must match one of these in full.
_BOILERPLATE_LABELS = frozenset(
    ("advertisement", "sponsored", "comments", "sidebar", "breadcrumb", "related")
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_STATE_NAME = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|no|tag|category)[_-]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_SENTENCE_ENDS = tuple(".!?…。！？।؟")
_CLOSERS = "\"'”’»)]"
_MIN_PLAIN_SHARE = 0.3


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines ``first`` to ``stop`` (exclusive). ``anchor`` is its id attribute."""

    tag: str
    classes: str
    anchor: str
    parent: "Element | None"
    first: int
    stop: int = 0
    hint: str | None = None
    is_silent: bool = False
    block: "Element | None" = None

    @property
    def n_lines(self) -> int:
        return self.stop - self.first

    @property
    def style(self) -> tuple[str, str]:
        return self.tag, self.classes

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first and other.stop <= self.stop


class Line:
    """A block of text.

    ``is_link`` is true if it is mostly link text. Headings and paragraphs must also have multiple links and no
    alphanumeric text outside them.
    """

    def __init__(
        self, text: str, plain_text: str, n_tags: int, n_links: int, block: Element
    ):
        self.text = text
        self.n_tags = n_tags
        self.block = block
        self.plain_chars = min(len(text), len(plain_text))
        self.is_heading = block.tag in HEADINGS
        self.rank = int(block.tag[1]) if self.is_heading else NO_HEADING
        self.is_link = self.plain_chars < _MIN_PLAIN_SHARE * len(text)
        if self.is_link and (self.is_heading or block.tag == "p"):
            self.is_link = n_links > 1 and not any(map(str.isalnum, plain_text))
        self.is_sentence = not (self.is_heading or self.is_link) and _ends_sentence(
            text
        )


class LineParser(HTMLParser):
    """HTML parser that collects ``lines`` and their enclosing ``blocks``, in start-tag order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html", "", "", None, 0)
        root.block = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open, self._n_open = [root], Counter()
        self._parts: list[str] = []
        self._unlinked: list[str] = []
        self._n_tags = self._n_links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._open[-1].is_silent:
            self._end_line()
        while is_block and self._open[-1].block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(self._open[-1].block.tag)
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        # Inline class names inside code are for syntax highlighting, so they are not boilerplate hints.
        hint = (
            None
            if not is_block and (self._n_open["pre"] or self._n_open["code"])
            else _hint(tag, attributes)
        )
        is_inline_boilerplate = (
            hint == FURNITURE and not is_block and not self._is_mid_sentence()
        )
        skip_text = (
            tag in _NON_TEXT_TAGS or _is_hidden(attributes) or is_inline_boilerplate
        )
        is_link = tag == "a" and "href" in attributes
        if not (is_block or skip_text or is_link or tag == "code" or self._n_open[tag]):
            return
        self._n_links += is_link
        parent = self._open[-1]
        element_id = attributes.get("id", "")
        element = Element(
            tag,
            attributes.get("class") or element_id,
            element_id,
            parent.block,
            len(self.lines),
        )
        element.hint, element.is_silent = hint, skip_text or parent.is_silent
        element.block = element if is_block else parent.block
        self._open.append(element)
        self._n_open[tag] += 1
        if is_block:
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS and not self._open[-1].block.is_silent:
            self._end_line()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._parts.append(data)
            if not self._n_open["a"]:
                self._unlinked.append(data)

    def feed(self, data: str) -> None:
        # Truncate numeric character references: Python rejects integers with thousands of digits,
        # and eight digits already exceed the Unicode range.
        super().feed(_OVERLONG_REFERENCE.sub(r"&#\1", data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing and drop any unterminated tag or comment, which the base class would emit as text."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def _is_mid_sentence(self) -> bool:
        trailing_text = "".join(self._parts[-2:]).rstrip()
        return trailing_text != "" and not _ends_sentence(trailing_text)

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            element.stop = len(self.lines)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush buffered text as a line. Tags that enclose no text count towards the next non-empty line."""
        if text := " ".join("".join(self._parts).split()):
            plain_text = (
                text
                if len(self._unlinked) == len(self._parts)
                else " ".join("".join(self._unlinked).split())
            )
            self.lines.append(
                Line(
                    text, plain_text, self._n_tags, self._n_links, self._open[-1].block
                )
            )
            self._n_tags = 0
        self._parts, self._unlinked, self._n_links = [], [], 0


def _ends_sentence(text: str) -> bool:
    return text.rstrip(_CLOSERS).endswith(_SENTENCE_ENDS)


def _hint(tag: str, attrs: dict[str, str]) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if not attrs or tag in _BOILERPLATE_EXEMPT_TAGS:
        return None
    if attrs.get("aria-label", "").lower() in _BOILERPLATE_LABELS or any(
        key.startswith("data-ad-") for key in attrs
    ):
        return FURNITURE
    # Ignore a heading's id, which usually repeats its text.
    keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id", "itemprop")
    names = _STATE_NAME.sub("", " ".join(attrs.get(key, "") for key in keys))
    words = set(map(str.lower, _NAME_WORD.findall(names)))
    if (
        words & _BOILERPLATE_WORDS
        or any(map(_BOILERPLATE_STEM.search, words))
        or attrs.get("role") in _SUSPECT_WORDS
    ):
        return FURNITURE
    return SUSPECT if words & _SUSPECT_WORDS else None


def _is_hidden(attrs: dict[str, str]) -> bool:
    if not attrs:
        return False
    has_hidden_style = _INVISIBLE.search(attrs.get("style", "")) is not None
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
