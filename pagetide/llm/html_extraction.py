"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel and split into two clusters. Lines in the
upper cluster are classified as content. :mod:`~pagetide.llm.html_regions` uses them to select the article
region, which is kept in full to preserve its headings and short paragraphs. Text lengths exclude link
text and anything that the markup identifies as boilerplate, such as menus, ads and comments.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pagetide.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page_lines,
)
from pagetide.llm.html_regions import select_article_lines
from pagetide.llm.workers import ship_package

SMOOTHING_LINES = 1.0

# Cap ratios at this many characters per tag so that long comments do not dominate the upper cluster.
_PROSE_RATIO = 80


def extract_main_text(
    pages_df: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Add or replace the ``text`` column by applying :func:`parse_main_text` to the ``html`` column.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """
    ship_package(pages_df.sparkSession)

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [parse_main_text(html.as_py(), smoothing_lines) for html in htmls],
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text_udf(col("html").cast("string")))


def parse_main_text(html: str | None, smoothing_lines: float = SMOOTHING_LINES) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Malformed HTML is parsed on a best-effort basis. A null page, or one without an article, gives an empty string.
    """
    lines, blocks = parse_page_lines(html or "")
    non_link_chars = np.array(
        [len(line.text) - line.link_chars for line in lines], np.int64
    )
    is_boilerplate = _get_boilerplate_mask(lines, blocks, non_link_chars)
    non_link_chars[is_boilerplate] = 0
    if not non_link_chars.any():
        return ""

    ratios = np.minimum(
        non_link_chars / np.maximum([line.tags for line in lines], 1), _PROSE_RATIO
    )
    # Smoothing should raise the ratio of a short line among paragraphs, but not lower a paragraph's among short lines.
    ratios = np.where(
        non_link_chars > 0,
        np.maximum(ratios, gaussian_smooth(ratios, smoothing_lines)),
        0,
    )
    is_content = ratios >= cluster_threshold(ratios)
    return "\n".join(
        line.text
        for line in select_article_lines(
            lines, blocks, (~is_boilerplate).tolist(), is_content.tolist()
        )
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel of standard deviation ``sigma``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Split ``values`` by Otsu's method and return the upper cluster's minimum. Zero belongs to the lower cluster."""
    sorted_values = np.sort(np.append(values, 0))
    sums = np.cumsum(sorted_values)
    num_below = np.arange(1, len(sorted_values))
    num_above = len(sorted_values) - num_below
    between_class_variance = (
        num_below
        * num_above
        * ((sums[-1] - sums[:-1]) / num_above - sums[:-1] / num_below) ** 2
    )
    return sorted_values[between_class_variance.argmax() + 1]


def _get_boilerplate_mask(
    lines: list[Line], blocks: list[Element], non_link_chars: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the lines inside elements flagged as boilerplate.

    The flag is ignored on a wrapper, such as a page-wide form, that contains the main heading and more
    unflagged text than the page has outside all flagged elements. Headings in an article's header are kept.
    """
    nearest_boilerplate: dict[Element | None, Element | None] = {None: None}
    for block in blocks:
        nearest_boilerplate[block] = (
            block if block.is_furniture else nearest_boilerplate[block.parent]
        )
    chars_by_block: Counter[Element | None] = Counter()
    for line, chars in zip(lines, non_link_chars.tolist()):
        chars_by_block[nearest_boilerplate[line.block]] += chars

    h1_prefix_sums = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    unflagged_chars = chars_by_block[None]
    boilerplate_blocks = []
    for block in reversed([block for block in blocks if block.is_furniture]):
        has_title = (
            h1_prefix_sums[block.end] > h1_prefix_sums[block.start]
            and block.end - block.start > 1
        )
        if (
            block.tag in CONTAINER_TAGS
            and has_title
            and chars_by_block[block] > unflagged_chars
        ):
            chars_by_block[nearest_boilerplate[block.parent]] += chars_by_block[block]
        else:
            boilerplate_blocks.append(block)

    mask = np.zeros(len(lines), bool)
    masked_until = 0
    for block in reversed(boilerplate_blocks):
        if block.end > masked_until:
            is_article_header = block.tag == "header" and block.parent.tag in (
                "article",
                "main",
            )
            span = slice(block.start, block.end)
            mask[span] = [
                not (is_article_header and line.block.tag in HEADING_TAGS)
                for line in lines[span]
            ]
            masked_until = block.end
    return mask
