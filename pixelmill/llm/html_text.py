"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han 2010).

Each line's text-to-tag ratio is smoothed over neighbouring lines, and the values are split into a low-density and a
high-density cluster. Every region with a majority of high-density lines is treated as content, as are the low-density
lines between such regions: headings, short paragraphs, lists and tables. The markup is used to remove obvious
boilerplate beforehand (see :mod:`pixelmill.llm.html_outline`) and to determine where the article must end.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pixelmill.llm.corpus import sanitize_utf8
from pixelmill.llm.html_lines import CONTAINERS, NO_HEADING, Element
from pixelmill.llm.html_outline import Outline

DEFAULT_SIGMA = 1.0

# Weight applied to a line's ratio when the name of an enclosing block suggests boilerplate.
_SUSPECT_SHARE = 0.5

# A line of at most this length that does not end a sentence is treated as a label.
_LABEL_CHARS = 80


def extract_text(pages: DataFrame, sigma: float = DEFAULT_SIGMA) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one line per block, with whitespace collapsed.

    ``sigma`` is the smoothing width, in lines. Pages are never truncated, and malformed markup is parsed on a
    best-effort basis. Null or empty html, or a page with only boilerplate, yields an empty string. Duplicate rows
    are preserved, an existing ``text`` column is overwritten, and empty input yields empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), sigma) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def main_text(html: str, sigma: float = DEFAULT_SIGMA) -> str:
    page = Outline(html)
    ratios = line_ratios(page)
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, sigma)
    threshold = min(cluster_threshold(smoothed), smoothed[ratios > 0].max())
    return "\n".join(
        page.lines[idx].text
        for idx in _Article(page, (smoothed >= threshold).tolist()).places()
    )


def line_ratios(page: Outline) -> np.ndarray:
    """Return each line's text-to-tag ratio, excluding characters in links and boilerplate.

    Ratios are log-scaled so that one very long paragraph cannot form the high-density cluster on its own.
    """
    weights = (
        page.is_text(line) * (_SUSPECT_SHARE if page.suspect[line.block] else 1)
        for line in page.lines
    )
    return np.log1p(
        [
            weight * line.plain_chars / max(1, line.n_tags)
            for weight, line in zip(weights, page.lines)
        ]
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the edges."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split that minimizes squared error.

    The lower cluster's centroid is fixed at zero, so a page with only article content is not split in two.
    """
    descending = np.sort(values)[::-1]
    return descending[
        (np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1)).argmax()
    ]


class _Article:
    """Selects the main content of a page, given a high-density flag for each line.

    ``_core`` is the high-density region most likely to be the article body. ``_home`` is the enclosing element that
    also contains the headline, and marks the article's extent in the markup. Additional content regions may lie
    anywhere from ``_start`` up to ``_stop``.
    """

    def __init__(self, page: Outline, is_high_density: list[bool]):
        self._page, self._high = page, is_high_density
        self._is_text = list(map(page.is_text, page.lines))
        self._members = defaultdict(list)
        for idx, line in enumerate(page.lines):
            if self._is_text[idx] or not page.furniture[line.block]:
                self._members[page.region[line.block]].append(idx)

        self._core = self._find_core()
        self._start = self._find_start()
        ancestors = [self._core]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        ancestors = [block for block in ancestors if block.first <= self._start]
        self._home = next(
            (block for block in ancestors if block.tag in ("article", "main")),
            ancestors[0],
        )
        self._stop = self._home.stop
        # A column with its own headline and paragraphs is complete. If it only has a lead, extend to the next menu.
        self._is_lead = (
            sum(map(self._is_prose, range(ancestors[0].first, ancestors[0].stop))) < 2
        )
        if self._home.tag not in ("article", "main"):
            columns = [block for block in ancestors if not page.is_whole_page(block)]
            continuations = [
                region
                for region in self._members
                if self._is_sequel(region) and self._is_dense(region)
            ]
            self._stop = max(
                [self._stop, *(block.stop for block in columns + continuations)]
            )
            while (
                self._is_lead
                and self._stop < len(page.lines)
                and not page.lines[self._stop].is_link
            ):
                self._stop += 1

    def places(self) -> list[int]:
        """Return the indices of lines in and between the selected regions, trimming sparse containers at both ends."""
        page, lines = self._page, self._page.lines
        selected_regions = {
            region for region in self._members if self._is_chosen(region)
        }
        is_allowed = {
            suspect: self._is_cleared(suspect) for suspect in set(page.suspect.values())
        }
        candidates = [
            idx
            for idx in range(self._start, self._stop)
            if self._is_text[idx]
            and is_allowed[page.suspect[lines[idx].block]]
            and not self._is_foreign(idx)
        ]
        selected_indices = [
            idx
            for idx in candidates
            if page.region[lines[idx].block] in selected_regions
        ]
        prose_styles = {
            lines[idx].block.style for idx in selected_indices if self._is_prose(idx)
        }

        def is_valid_boundary(idx: int) -> bool:
            block = lines[idx].block
            is_container = (
                block.tag in CONTAINERS
                and block.tag != "td"
                and block is not self._core
            )
            return not is_container or block.style in prose_styles

        boundaries = (
            list(filter(is_valid_boundary, selected_indices)) or selected_indices
        )
        first = (
            self._start if lines[self._start].is_heading else min(boundaries, default=0)
        )
        return [
            idx
            for idx in candidates
            if first <= idx <= max(boundaries[-1:], default=-1)
        ]

    def _find_core(self) -> Element:
        """Return the prose region under the top-ranked heading, breaking ties by amount of high-density text."""
        page = self._page
        char_counts = Counter()
        ranks = defaultdict(lambda: NO_HEADING)
        heading_rank = NO_HEADING
        for idx, line in enumerate(page.lines):
            region = page.region[line.block]
            if not self._is_text[idx]:
                heading_rank = NO_HEADING if line.is_link else heading_rank
                continue
            heading_rank = min(heading_rank, line.rank)
            ranks[region] = min(ranks[region], heading_rank)
            if self._high[idx] or region.tag == "article":
                char_counts[region, bool(page.entry[line.block])] += line.plain_chars
            heading_rank = NO_HEADING if self._is_prose(idx) else heading_rank

        def sort_key(candidate: tuple[Element, bool]) -> tuple:
            region, is_entry = candidate
            rank = ranks[region]
            has_prose = any(map(self._is_prose, self._members[region]))
            if region.tag == "article":
                rank, has_prose = min(max(rank - 1, 1), 2), True
            is_likely_body = (
                has_prose and not is_entry and (rank <= 2 or self._is_dense(region))
            )
            return (
                not is_likely_body,
                rank + bool(page.suspect[region]),
                -char_counts[candidate],
            )

        return min(char_counts, key=sort_key)[0]

    def _find_start(self) -> int:
        """Return the index of a preceding heading that outranks the core's own, or else of the first eligible line.

        If a menu separates that heading from the core, it is treated as the site name, unless the core needs it as
        a headline.
        """
        page, core = self._page, self._core
        core_indices = [idx for idx in self._members[core] if self._is_text[idx]]
        first_line = page.lines[core_indices[0]]
        best_rank = min(page.lines[idx].rank for idx in core_indices)
        start = None
        rank = best_rank if first_line.is_heading or best_rank == 1 else NO_HEADING
        column, crossed_link = core, False
        while column.parent and not page.is_whole_page(column.parent):
            column = column.parent
        column_start = core_indices[0] if page.is_whole_page(core) else column.first
        for idx in reversed(range(core_indices[0])):
            line = page.lines[idx]
            crossed_link |= line.is_link
            is_near = not crossed_link or (
                line.rank == 1 and (idx >= column_start or not first_line.is_heading)
            )
            if self._is_text[idx] and line.rank < rank and is_near:
                start, rank = idx, line.rank
        if start is None:
            return core.first if rank == 1 or core.tag == "article" else column.first
        return start

    def _is_chosen(self, region: Element) -> bool:
        page = self._page
        core = self._core
        line_indices = self._members[region]
        if region is core or (core.holds(region) and not page.is_whole_page(core)):
            return True
        if (
            any(page.entry[page.lines[idx].block] for idx in line_indices)
            and not page.entry[core]
        ):
            return False
        is_in_unrelated_list = page.n_alike(region) > 2 and not region.parent.holds(
            core
        )
        is_complete = core.first == self._start and not self._is_lead
        if (
            is_complete
            and is_in_unrelated_list
            and not page.lines[region.first].is_heading
        ):
            return False
        if self._is_dense(region):
            return True
        # Low-density lines at either end of the article are not enclosed by high-density ones, so rely on the markup.
        is_in_article = self._home.holds(region) and not page.is_whole_page(self._home)
        return self._is_sequel(region) or (
            is_in_article and all(self._is_text[idx] for idx in line_indices)
        )

    def _is_sequel(self, region: Element) -> bool:
        """Return whether a region continues the core: a named, text-only sibling with the same style."""
        is_named = region.tag == "section" or region.classes != ""
        is_matching_sibling = (
            region.parent is self._core.parent and region.style == self._core.style
        )
        return (
            is_named
            and is_matching_sibling
            and all(self._is_text[idx] for idx in self._members[region])
        )

    def _is_dense(self, region: Element) -> bool:
        """Return whether a region contains prose and has a majority of high-density lines."""
        line_indices = self._members[region]
        n_high_density = sum(
            self._high[idx] and self._is_text[idx] for idx in line_indices
        )
        return 2 * n_high_density > len(line_indices) and any(
            map(self._is_prose, line_indices)
        )

    def _is_cleared(self, suspect: Element | None) -> bool:
        """Return whether to keep suspected boilerplate: it contains the core or is a prose section of the article."""
        if suspect is None or suspect.holds(self._core):
            return True
        line_indices = range(suspect.first, suspect.stop)
        is_section = (
            suspect.tag == "section" or self._page.lines[suspect.first].is_heading
        )
        is_dense = (
            sum(map(self._is_prose, line_indices))
            + (is_section and suspect.anchor != "")
            >= 2
        )
        is_mostly_text = 2 * sum(self._is_text[idx] for idx in line_indices) > len(
            line_indices
        )
        return (
            self._home.holds(suspect)
            and is_mostly_text
            and (is_dense or self._page.is_titled(suspect))
        )

    def _is_foreign(self, idx: int) -> bool:
        """Return whether a line belongs to another article, such as a teaser or a comment."""
        region = self._page.region[self._page.lines[idx].block]
        is_sibling_entry = (
            region.parent is self._core.parent
            and self._page.entry[self._core] is not None
        )
        return (
            region.tag == "article"
            and region is not self._core
            and not is_sibling_entry
        )

    def _is_prose(self, idx: int) -> bool:
        """Return whether a high-density line is prose itself, rather than scoring high only through smoothing."""
        line = self._page.lines[idx]
        is_sentence_like = line.is_sentence or line.plain_chars > _LABEL_CHARS
        return (
            self._high[idx]
            and self._is_text[idx]
            and not line.is_heading
            and is_sentence_like
        )
