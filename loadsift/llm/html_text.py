"""Main content extraction from web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

The text-to-tag ratio is computed per line, smoothed with a Gaussian kernel and thresholded into two clusters to find
the content regions. The regions in the element with the most content form the article, and are expanded to include
short lines with the same layout.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadsift.llm.batches import add_columns, as_strings
from loadsift.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Line,
    parse_html_lines,
)

_MAX_LINK_DENSITY = 2 / 3
# Score multiplier for content right after the headline, applied again inside an article, to outweigh comment threads.
_ARTICLE_BONUS = 5
# Within an article, a box with a unique style and fewer characters than this is treated as an advert or notice.
_MIN_BOX_CHARS = 200
# A box with at most this many characters besides the headline is treated as the article's header.
_MAX_BYLINE_CHARS = 80
_PAGE_TAGS = ("html", "body")


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add each page's article as `text` and its code point count as `n_chars`. `sigma` is the smoothing width in lines.

    Character references are decoded, whitespace within a block is collapsed, and blocks (also terminated by `<br>`)
    are joined with newlines. Malformed markup is parsed on a best-effort basis, with no length limit. Null, empty and
    boilerplate-only pages produce empty text. If two articles tie, the first is used. Duplicate rows get identical
    results, and existing columns with the output names are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> Iterable:
        texts = [extract_article_text(html, sigma) for html in as_strings(html_batch)]
        return texts, list(map(len, texts))

    return add_columns(pages, [html_column], "text string, n_chars long", extract_batch)


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    lines, blocks, title = parse_html_lines(html)
    layout = _Layout(lines, blocks, title)
    is_prose = np.array([layout.is_prose(line) for line in lines], bool)
    if not is_prose.any():
        return ""
    ratios = np.array(
        [len(line.text) * (1 - line.link_share) / max(line.tags, 1) for line in lines]
    )
    # Use a log scale so that one very long paragraph doesn't form its own cluster.
    smoothed = gaussian_smooth(np.log1p(ratios * is_prose), sigma)
    # A very short article may fall in the lower cluster, so cap the threshold at its highest line density.
    in_article = is_prose & [layout.article[line.block] is not None for line in lines]
    max_density = smoothed[in_article if in_article.any() else is_prose].max()
    is_dense = smoothed >= min(cluster_threshold(smoothed), max_density)
    article_lines = _select_article_lines(
        lines, np.flatnonzero(is_prose & is_dense).tolist(), layout
    )
    return "\n".join(line.text for line in article_lines)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a Gaussian kernel, padding the edges by repeating the first and last value."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[separation.argmax() + 1]


class _Layout:
    """A page's `headline` index, plus each block's boilerplate markers and enclosing box, container and article.

    A box is any structural element. A container is a box that holds a run of text: a single-line `<div>` is treated as
    a paragraph, and a single-line cell as tabular data. An article is an `<article>` or the headline's container.
    """

    def __init__(self, lines: list[Line], blocks: list[Block], title: str):
        char_counts = Counter()
        line_counts = Counter()
        headline_ancestors = set()
        for line in lines:
            char_counts[line.block] += len(line.text)
            line_counts[line.block] += 1
        for block in reversed(blocks):
            char_counts[block.parent] += char_counts[block]
            line_counts[block.parent] += line_counts[block]
            if block in headline_ancestors or block.tag in ("h1", "main"):
                headline_ancestors.add(block.parent)

        self.blocks = blocks
        self.clutter = {None: frozenset()}
        self.box = {}
        self.container = {}
        for block in blocks:
            # A form or "with-sidebar" element around the headline and most of the text is a wrapper, not boilerplate.
            is_wrapper = (
                block in headline_ancestors
                and 2 * char_counts[block] > char_counts[blocks[0]]
                and "header" not in block.clutter
            )
            self.clutter[block] = self.clutter[block.parent] | (
                frozenset() if is_wrapper else block.clutter
            )
            is_container = (
                line_counts[block] > 1
                if block.tag in ("div", "td")
                else block.tag in CONTAINER_TAGS
            )
            self.container[block] = (
                block if is_container else self.container[block.parent]
            )
            self.box[block] = (
                block if is_container or block.tag == "div" else self.box[block.parent]
            )

        self.headline = self._find_headline(lines, title)
        headline_container = self._header = None
        for line in lines[self.headline : self.headline + 1]:
            headline_container = self.container[line.block]
            is_header = (
                self.clutter[headline_container]
                or char_counts[headline_container] - len(line.text) <= _MAX_BYLINE_CHARS
            )
            if (
                is_header
                and headline_container.parent
                and self.container[headline_container.parent].tag not in _PAGE_TAGS
            ):
                headline_container, self._header = (
                    self.container[headline_container.parent],
                    headline_container,
                )
        self.article = {None: None}
        for block in blocks:
            is_implicit_article = (
                block is headline_container
                and block.tag not in _PAGE_TAGS
                and not self.article[block.parent]
            )
            self.article[block] = (
                block
                if block.tag == "article" or is_implicit_article
                else self.article[block.parent]
            )

    def is_prose(self, line: Line) -> bool:
        return not self.clutter[line.block] and line.link_share <= _MAX_LINK_DENSITY

    def is_heading(self, line: Line) -> bool:
        """Return whether the line can be an article heading. Headings inside a header also qualify."""
        is_text = line.block.tag == "h1" or line.link_share <= _MAX_LINK_DENSITY
        return (
            line.block.tag in HEADING_TAGS
            and is_text
            and self.clutter[line.block] <= {"header"}
        )

    def style(self, block: Block) -> tuple:
        """Return the style key shared by boxes that belong to the same run of text."""
        box = self.box[block]
        return box.parent, box.tag, box.classes, box is self._header

    def within(self, roots: Iterable[Block]) -> set[Block]:
        subtree_blocks = set(roots)
        for block in self.blocks:
            if block.parent in subtree_blocks:
                subtree_blocks.add(block)
        return subtree_blocks

    def _find_headline(self, lines: list[Line], title: str) -> int:
        """Return the index of the longest `<h1>` line.

        An `<h1>` inside a header is skipped as the site name unless it makes up at least half of the title.
        """

        def matches_title(line: Line) -> bool:
            return (
                self.is_heading(line)
                and 2 * len(line.text) >= len(title)
                and line.text in title
            )

        headline_indices = (
            index
            for index, line in enumerate(lines)
            if line.block.tag == "h1" and (self.is_prose(line) or matches_title(line))
        )
        return max(
            headline_indices,
            key=lambda index: len(lines[index].text),
            default=len(lines),
        )


def _select_article_lines(
    lines: list[Line], content_indices: list[int], layout: _Layout
) -> list[Line]:
    """Return the best container's content lines, expanded to include its headings and lines with the same styles."""
    best_container = _find_best_container(lines, content_indices, layout)
    if layout.article[best_container]:
        roots = [layout.article[best_container]]
    elif best_container.classes or best_container.tag == "section":
        roots = [
            block
            for block in layout.blocks
            if layout.style(block) == layout.style(best_container)
        ]
    else:
        roots = [best_container]
    scope = layout.within(roots)
    scoped_indices = [index for index in content_indices if lines[index].block in scope]

    chars_by_style = Counter()
    for line in lines:
        if (
            line.block in scope
            and layout.is_prose(line)
            and line.block.tag not in HEADING_TAGS
        ):
            chars_by_style[layout.style(line.block)] += len(line.text)
    styles = {layout.style(lines[index].block) for index in scoped_indices}
    styles = {
        style for style in styles if chars_by_style[style] >= _MIN_BOX_CHARS
    } | dict(chars_by_style.most_common(1)).keys()
    article_lines = [
        line
        for line in lines
        if line.block in scope
        and (
            layout.is_heading(line)
            or (layout.is_prose(line) and layout.style(line.block) in styles)
        )
    ]
    skip_headline = layout.headline >= scoped_indices[0] or any(
        line.block.tag == "h1" for line in article_lines
    )
    return article_lines if skip_headline else [lines[layout.headline], *article_lines]


def _find_best_container(
    lines: list[Line], content_indices: list[int], layout: _Layout
) -> Block:
    """Return the highest-scoring container.

    Each content line adds a length-based weight to its container's score, and half of that to the parent container's.
    """
    lead_container = next(
        (
            layout.container[lines[index].block]
            for index in content_indices
            if index > layout.headline
        ),
        None,
    )
    scores = Counter()
    for index in content_indices:
        line = lines[index]
        container = layout.container[line.block]
        weight = 1 if line.block.tag in HEADING_TAGS else len(line.text)
        weight *= _ARTICLE_BONUS if layout.article[container] else 1
        scores[container] += weight * (
            _ARTICLE_BONUS if container is lead_container else 1
        )
        if container.parent and container is not layout.article[container]:
            scores[layout.container[container.parent]] += weight / 2
    return max(scores, key=scores.get)
