"""Extract the main text of web pages using line-based text density.

Once markup is stripped, an article is a sequence of long lines, while boilerplate consists of short
lines among blank ones. Text length summed over a sliding window of lines rises sharply where the
article starts and drops to zero where it ends.
"""

from collections.abc import Sequence
from itertools import accumulate, compress, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from askmart.llm.batches import map_texts
from askmart.llm.markup import (
    SUBHEADING_TAGS,
    Element,
    Line,
    are_paragraph_containers,
    extract_text_lines,
)

# Lines above this link density are treated as navigation and count as blank.
_MAX_LINK_DENSITY = 0.7
# A region with the headline is chosen as the article unless another has this many times its text.
_HEADLINE_WEIGHT = 4
# Minimum size, relative to the main region, for a container of the same class to continue it.
_CONTINUATION_SHARE = 0.5
# Code blocks, tables and quotations between article regions are included regardless of container.
_EMBEDDED_BLOCK_TAGS = frozenset("blockquote caption pre td th".split())


class _TextRegion(NamedTuple):
    """Consecutive lines with a nonzero window sum, with their peak sum and character count."""

    lines: list[Line]
    peak: int
    chars: int

    def weight(self) -> int:
        """Return the region's score as a candidate for the main article."""
        return self.chars * (_HEADLINE_WEIGHT if _has_headline(self.lines) else 1)


def extract_main_text(
    pages: DataFrame,
    window: int = 2,
    min_density: int = 80,
    carry: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's ``carry`` columns, the main ``text`` of its ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. Null, empty or textless pages yield an empty string. Rows are processed
    independently and without truncation, so duplicates are preserved and no shuffle is needed.
    Ties between regions go to the earlier one. Empty input returns no rows. Other columns are
    ignored, and result columns replace carried columns of the same name.

    Args:
        window: sliding window size in lines; this many consecutive blank lines end a region.
        min_density: minimum window sum for a region to count as an article. If a page never
            reaches it, the page's highest sum is used instead.
    """

    def extract_batch(htmls: pa.Array) -> tuple[list[str], list[int]]:
        texts = [
            extract_page_text(html, window, min_density) for html in htmls.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return map_texts(
        pages, extract_batch, "text string, n_chars long", carry, text="html"
    )


def extract_page_text(html: str, window: int = 2, min_density: int = 80) -> str:
    """Extract the main text from a single page."""
    lines = extract_text_lines(html)
    lengths = [_content_length(line) for line in lines]
    article_lengths = [
        size if size and line.element.article else 0
        for line, size in zip(lines, lengths)
    ]
    # Trust the page's own article markup unless it only covers a teaser.
    headlines = [
        line.element for line in compress(lines, lengths) if line.element.in_headline
    ]
    has_all_headlines = 0 < len(headlines) < sum(map(bool, article_lengths)) and all(
        headline.article for headline in headlines
    )
    if has_all_headlines or sum(article_lengths) >= min(min_density, sum(lengths) / 4):
        lengths = article_lengths

    regions = _find_text_regions(lines, lengths, window)
    if not regions:
        return ""
    min_density = min(min_density, max(region.peak for region in regions))
    main_region = max(
        (region for region in regions if region.peak >= min_density),
        key=_TextRegion.weight,
    )
    article_regions = _select_article_regions(main_region, regions, min_density)
    return " ".join(line.text for region in article_regions for line in region.lines)


def _has_headline(lines: list[Line]) -> bool:
    """Return whether the lines contain a headline followed by more text."""
    return any(line.element.in_headline for line in lines[:-1])


def _content_length(line: Line) -> int:
    if not line.linked:
        return len(line.text)
    link_chars, total_chars = (
        sum(map(str.isalnum, text)) for text in (line.linked, line.text)
    )
    is_navigation = not total_chars or link_chars > _MAX_LINK_DENSITY * total_chars
    return 0 if is_navigation else len(line.text) - len(line.linked)


def _find_text_regions(
    lines: list[Line], lengths: list[int], window: int
) -> list[_TextRegion]:
    prefix_sums = [0] * window + list(accumulate(lengths))
    window_sums = [prefix_sums[i + window] - prefix_sums[i] for i in range(len(lines))]
    regions = []
    for has_text, indices in groupby(
        range(len(lines)), key=lambda i: window_sums[i] > 0
    ):
        if has_text:
            content_indices = [i for i in indices if lengths[i]]
            peak = max(window_sums[i] for i in content_indices)
            chars = sum(lengths[i] for i in content_indices)
            region_lines = [
                line
                for line in lines[content_indices[0] : content_indices[-1] + 1]
                if line.text
            ]
            regions.append(_TextRegion(region_lines, peak, chars))
    return regions


def _select_article_regions(
    main_region: _TextRegion, regions: list[_TextRegion], min_density: int
) -> list[_TextRegion]:
    """Select the main region and those in the same article or in the same or a similar container."""
    main_line = max(main_region.lines, key=_content_length)
    article = main_line.element.article
    main_container = main_line.element.container
    containers = {line.element.container for line in main_region.lines} - {None}
    first_tag = next(
        line.element.block
        for line in main_region.lines
        if line.element.container is main_container
    )

    def belongs_to_article(region: _TextRegion) -> bool:
        line = max(region.lines, key=_content_length)
        container = line.element.container
        is_dense = region.peak >= min_density
        if (
            region is main_region
            or container in containers
            and (is_dense or container.tag != "body")
        ):
            return True
        if article:
            return line.element.article is article
        if are_paragraph_containers(main_line, line):
            return True
        if not (container and main_container and container.is_like(main_container)):
            return False
        is_large = is_dense and region.chars >= _CONTINUATION_SHARE * main_region.chars
        has_same_heading_tag = (
            first_tag in SUBHEADING_TAGS and region.lines[0].element.block == first_tag
        )
        if has_same_heading_tag and container.parent.tag != "body":
            return is_large or container.tag == "section"
        return is_large and bool(container.classes)

    selected_indices = {
        i for i, region in enumerate(regions) if belongs_to_article(region)
    }
    first = min(selected_indices)
    last = max(selected_indices)
    selected_indices |= {
        i
        for i in range(first, last)
        if regions[i].lines[0].element.block in _EMBEDDED_BLOCK_TAGS
    }
    if first and _is_headline_of(regions[first - 1], regions[first]):
        selected_indices.add(first - 1)
    return [regions[i] for i in sorted(selected_indices)]


def _is_headline_of(candidate: _TextRegion, region: _TextRegion) -> bool:
    """Return whether ``candidate`` is a standalone headline near an untitled ``region`` in the DOM."""
    first_element = region.lines[0].element
    if first_element.in_headline or not all(
        line.element.in_headline for line in candidate.lines
    ):
        return False
    return not _ancestor_containers(candidate.lines[0].element, 2).isdisjoint(
        _ancestor_containers(first_element, 3)
    )


def _ancestor_containers(element: Element, levels: int) -> set[Element]:
    """Return up to ``levels`` of the nearest enclosing containers, stopping before ``<body>``."""
    ancestors, container = set(), element.container
    while container and container.tag != "body" and len(ancestors) < levels:
        ancestors.add(container)
        container = container.parent.container
    return ancestors
