"""Use a page's markup to group its lines into regions and detect boilerplate."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pixelmill.llm.html_lines import (
    CONTAINERS,
    FURNITURE,
    HEADINGS,
    NO_HEADING,
    SUSPECT,
    Element,
    Line,
    LineParser,
)

_PAGE_TAGS = ("html", "body")
_ARTICLE_NAME = re.compile("article|main|post|entry|story|section")
_WRAPPER_TAGS = ("div", "section", "form", "article", "table", "td")

# Headings of comment or related-content sections, and advert labels. Both must match the whole line.
_CAPTION = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|leave a (?:reply|comment)|kommentare|commentaires|comentarios"
    r"|(?:related|more|popular|recent) (?:articles|posts|stories)|you (?:may|might) also like|share this)[\W\d]*",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|sponsored|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)
_WORD = re.compile("[a-z]+")


class Outline:
    """The structure of a page: its ``lines`` and their enclosing ``blocks``.

    For each block, ``region`` gives the container that groups it with others, ``furniture`` the outermost enclosing
    block flagged as boilerplate, and ``suspect`` the outermost flagged only as possible boilerplate.
    ``entry`` gives the enclosing repeated item, such as a comment or teaser, if there is one.
    """

    def __init__(self, html: str):
        parser = LineParser()
        parser.feed(html)
        parser.close()
        self.lines = parser.lines
        self.blocks = [
            block for block in parser.blocks if block.n_lines or not block.parent
        ]
        self._chars_before = [0, *accumulate(line.plain_chars for line in self.lines)]
        self._h1_before = [
            0,
            *accumulate(line.block.tag == "h1" for line in self.lines),
        ]
        self._sentences_before = [
            0,
            *accumulate(line.is_sentence for line in self.lines),
        ]
        self._links_before = [0, *accumulate(line.is_link for line in self.lines)]
        self._has_menu = self._links_before[-1] > 0
        self._alike = Counter(
            (block.parent, block.style)
            for block in self.blocks
            if self._groups_lines(block)
        )

        root = self.blocks[0]
        self.region = {root: root}
        for block in self.blocks[1:]:
            parent_region = self.region[block.parent]
            starts_region = block.tag == "article" or (
                parent_region.tag != "article" and self._groups_lines(block)
            )
            self.region[block] = block if starts_region else parent_region

        prose_blocks = (
            block
            for block in self.blocks[1:]
            if not block.hint and self.lines[block.stop - 1].is_sentence
        )
        self._last_prose = {block.parent: block.first for block in prose_blocks}
        hints = {block: self._hint(block) for block in self.blocks if block.hint}
        flagged = {block for block, hint in hints.items() if hint == FURNITURE}.union(
            self._announced()
        )
        self.furniture = self._outermost(flagged - self._wrappers(flagged))
        self.suspect = self._outermost(
            {block for block, hint in hints.items() if hint == SUSPECT}
        )
        self.entry = self._outermost(set(self._entries()))

    def is_text(self, line: Line) -> bool:
        """Return whether a line could be article content, including the headings and lead in an article's header."""
        if boilerplate := self.furniture[line.block]:
            names = " ".join(boilerplate.style)
            region = self.region[boilerplate.parent]
            is_lead = line.is_sentence and region.tag == "article"
            if not (line.is_heading or is_lead) or "header" not in names:
                return False
            return (
                boilerplate is line.block
                or _ARTICLE_NAME.search(names + " ".join(region.style)) is not None
            )
        return not line.is_link

    def is_whole_page(self, block: Element) -> bool:
        """Return whether a block is a page-level layout container rather than a single column."""
        spans_page = (
            block.n_lines == len(self.lines)
            and self._has_menu
            and block.tag not in ("main", "article")
        )
        return block.tag in _PAGE_TAGS or block.tag == "tr" or spans_page

    def is_titled(self, block: Element) -> bool:
        """Return whether a block's id (or else its class) only repeats words from its heading, like a link anchor."""
        words = _WORD.findall((block.anchor or block.classes).lower())
        first_line = self.lines[block.first]
        return (
            first_line.is_heading
            and bool(words)
            and set(words) <= set(_WORD.findall(first_line.text.lower()))
        )

    def n_alike(self, block: Element) -> int:
        """Count the containers with the same parent, tag and class as ``block``."""
        return self._alike[block.parent, block.style]

    def chars(self, block: Element) -> int:
        return self._chars_before[block.stop] - self._chars_before[block.first]

    def _hint(self, block: Element) -> str:
        """Return a block's hint, downgraded to ``SUSPECT`` for articles, content sections and heading-slug ids."""
        has_slug_id = (
            len(_WORD.findall(block.anchor)) > 1
            and block.classes == block.anchor
            and self.is_titled(block)
        )
        return (
            SUSPECT
            if block.tag == "article" or has_slug_id or self._is_chapter(block)
            else block.hint
        )

    def _is_chapter(self, block: Element) -> bool:
        """Return whether a block is a content section.

        It must be a heading over plain paragraphs, and either have an id matching the heading or precede more prose.
        """
        n_sentences, n_links = (
            n[block.stop] - n[block.first]
            for n in (self._sentences_before, self._links_before)
        )
        if (
            n_sentences < 2
            or n_links
            or not self.lines[block.first].is_heading
            or self.is_whole_page(block.parent)
        ):
            return False
        has_prose_after = (
            block.tag == "section"
            and self._last_prose.get(block.parent, 0) > block.first
        )
        return has_prose_after or (
            block.tag in CONTAINERS and block.anchor != "" and self.is_titled(block)
        )

    def _outermost(
        self, selected: set[Element]
    ) -> dict[Element | None, Element | None]:
        outermost = {None: None}
        for block in self.blocks:
            outermost[block] = outermost[block.parent] or (
                block if block in selected else None
            )
        return outermost

    def _wrappers(self, flagged: set[Element]) -> set[Element]:
        """Return the blocks flagged as boilerplate that actually wrap the article.

        A block qualifies if it contains the headline and most of the text. Also, while no article is found outside
        the flagged blocks, the best remaining candidate is added, chosen by heading rank and then by text length.
        """
        candidates = [
            b
            for b in self.blocks
            if b in flagged and b.tag in _WRAPPER_TAGS and b.n_lines > 1
        ]
        wrappers = {
            b
            for b in candidates
            if self._has_headline(b) and 2 * self.chars(b) > self._chars_before[-1]
        }

        # Aggregate by scope: the innermost enclosing flagged block, or None if there is none.
        scope_by_block = {None: None}
        for block in self.blocks:
            scope_by_block[block] = (
                block
                if block in flagged and block not in wrappers
                else scope_by_block[block.parent]
            )
        ranks = defaultdict(lambda: NO_HEADING)
        h1_index = Counter()
        sentence_chars = Counter()
        article_scopes = set()
        for index, line in enumerate(self.lines):
            scope = scope_by_block[line.block]
            ranks[scope] = min(ranks[scope], line.rank)
            h1_index[scope] = index if line.rank == 1 else h1_index[scope]
            sentence_chars[scope] += line.plain_chars * line.is_sentence
            in_article = (
                self.region[line.block].tag == "article" and line.block.tag == "p"
            )
            if in_article or (line.is_sentence and ranks[scope] < NO_HEADING):
                article_scopes.add(scope)
        candidates_by_scope = defaultdict(list)
        for block in candidates:
            if (
                block not in wrappers
                and block.stop > h1_index[scope_by_block[block.parent]]
            ):
                candidates_by_scope[scope_by_block[block.parent]].append(block)

        scope = None
        while candidates_by_scope[scope] and scope not in article_scopes:
            best_candidate = min(
                candidates_by_scope[scope],
                key=lambda block: (ranks[block], -self.chars(block)),
            )
            if 4 * sentence_chars[scope] >= self.chars(best_candidate):
                break
            wrappers.add(scope := best_candidate)
        return wrappers

    def _announced(self) -> Iterator[Element]:
        """Furniture that only its words give away: a labelled advert, or a caption and the blocks under it.

        A caption holds among its siblings until the headline, or a heading of its own rank or higher. A label
        holds for the box that it opens, unless that is one of several alike or most of what surrounds it.
        """
        active_headings: dict[Element, str] = {}
        for block in self.blocks[1:]:
            first_line = self.lines[block.first]
            if self._has_headline(block):
                active_headings.pop(block.parent, None)
                continue
            heading_tag = active_headings.get(block.parent, "h6")
            if first_line.is_heading and (
                first_line.block.tag < heading_tag or block.tag == heading_tag
            ):
                active_headings.pop(block.parent, None)
                if block.tag in HEADINGS and _CAPTION.fullmatch(first_line.text):
                    active_headings[block.parent] = block.tag
            if block.parent in active_headings or (
                _ADVERT_LABEL.fullmatch(first_line.text) and self._is_box(block)
            ):
                yield block

    def _is_box(self, block: Element) -> bool:
        is_small_and_unique = self.n_alike(block) < 2 and 2 * self.chars(
            block
        ) < self.chars(block.parent)
        return is_small_and_unique or self.lines[block.first].block is block

    def _entries(self) -> Iterator[Element]:
        """Return repeated sibling blocks that each combine text with a label, such as a name, date or link."""

        def is_entry_candidate(block: Element) -> bool:
            boundary_lines = self.lines[block.first], self.lines[block.stop - 1]
            has_label = not all(
                line.plain_chars and (line.is_heading or line.is_sentence)
                for line in boundary_lines
            )
            return block.tag == "article" or (
                block.tag in ("div", "li") and block.n_lines > 1 and has_label
            )

        candidates = [block for block in self.blocks[1:] if is_entry_candidate(block)]
        keys = [
            (block.parent, block.tag, block.tag == "article" or self._shape(block))
            for block in candidates
        ]
        key_counts = Counter(keys)
        return (
            block
            for block, key in zip(candidates, keys)
            if key_counts[key] > 1 and not self._has_headline(block)
        )

    def _shape(self, block: Element) -> tuple:
        first_word = _WORD.findall(block.classes)[:1]
        return (
            *first_word,
            self.lines[block.first].block.tag,
            self.lines[block.stop - 1].block.tag,
        )

    def _groups_lines(self, block: Element) -> bool:
        """Return whether a block is a container. One whose only line is its own text counts as a paragraph instead."""
        is_paragraph = block.n_lines == 1 and self.lines[block.first].block is block
        return block.tag in CONTAINERS and not is_paragraph

    def _has_headline(self, block: Element) -> bool:
        return self._h1_before[block.stop] > self._h1_before[block.first]
