"""Select the article region from a page's content lines.

Reader comments, sidebars and notices are also text-dense, and many sites do not mark them as boilerplate.
Content lines are therefore grouped by container, and the longest group becomes the core of the article,
with a strong preference for groups under a headline. The region expands from the core across similar blocks
and stops at containers that look like boilerplate: link lists or comments with a byline.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, compress, takewhile

from pagetide.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
)

# Score multipliers for text under a headline and for text in a container that looks like boilerplate.
_HEADLINE_WEIGHTS = {"h1": 16, "h2": 4}
_FOREIGN_WEIGHT = 0.25
_LEAD_LINES = 3
# Maximum length of a line that can be treated as a comment's byline (author and date).
_MAX_BYLINE_CHARS = 60


def select_article_lines(
    lines: list[Line],
    blocks: list[Element],
    is_candidate: list[bool],
    is_content: list[bool],
) -> list[Line]:
    """Return the candidate lines that belong to the article. At least one candidate must be a content line."""
    return _Layout(lines, blocks, is_candidate).article(
        [i for i, flag in enumerate(compress(is_content, is_candidate)) if flag]
    )


class _Layout:
    """The candidate lines of a page, reindexed. Each line belongs to its innermost multi-line container."""

    def __init__(
        self, lines: list[Line], blocks: list[Element], is_candidate: list[bool]
    ) -> None:
        self._lines = list(compress(lines, is_candidate))
        self._blocks = blocks
        offsets = [0, *accumulate(is_candidate)]
        self._spans = {
            block: range(offsets[block.start], offsets[block.end]) for block in blocks
        }
        self._tags = [line.block.tag for line in self._lines]
        self._in_link_list = [
            _is_link_list(self._lines, i) for i in range(len(self._lines))
        ]
        self._links_before = [0, *accumulate(self._in_link_list)]
        self._holders: dict[Element, Element] = {}
        for block in blocks:
            is_container = (
                block.tag in CONTAINER_TAGS
                and len(self._spans[block]) > 1
                or block.tag in ("", "article")
            )
            self._holders[block] = (
                block if is_container else self._holders[block.parent]
            )

    def article(self, content_indices: list[int]) -> list[Line]:
        """Return the lines in the region around the core container. An enclosing ``<article>`` is used in full."""
        core, first_index = self._core(content_indices)
        ancestors = _get_ancestors(core)
        if article_elements := [block for block in ancestors if block.tag == "article"]:
            region = self._spans[article_elements[0]]
        else:
            excluded = self._foreign_lines(ancestors)
            start = self._opening(ancestors, first_index, excluded)
            bounds = next(
                self._spans[block] for block in ancestors if start in self._spans[block]
            )
            indices = [
                i
                for i in content_indices
                if i in bounds and i >= start and not excluded[i]
            ]
            region = self._grown(
                range(start, indices[-1] + 1),
                bounds,
                PROSE_TAGS | {self._tags[i] for i in indices},
                excluded,
            )
        return [self._lines[i] for i in region if not self._in_link_list[i]]

    def _core(self, content_indices: list[int]) -> tuple[Element, int]:
        """Return the top-scoring container and its first content line index. Only the first h2 counts as a headline."""
        by_container = defaultdict(list)
        for i in content_indices:
            by_container[self._holder_of(i)].append(i)
        headings = {
            container: self._heading_over(container, indices[0])
            for container, indices in by_container.items()
        }
        headlines = {i: self._tags[i] for i in headings.values() if i is not None}
        for h2_index in sorted(i for i, tag in headlines.items() if tag == "h2")[1:]:
            del headlines[h2_index]

        def score(container: Element) -> float:
            default_weight = _FOREIGN_WEIGHT if self._looks_foreign(container) else 1
            weight = _HEADLINE_WEIGHTS.get(
                headlines.get(headings[container]), default_weight
            )
            return weight * sum(
                len(self._lines[i].text) for i in by_container[container]
            )

        core = max(by_container, key=score)
        return core, by_container[core][0]

    def _heading_over(self, container: Element, first_index: int) -> int | None:
        """Return the index of the highest-ranking heading at or just before ``first_index``, stopping at a menu."""
        # A lead paragraph or byline may appear between the headline and the text's container.
        earliest = max(
            self._spans[container].start - _LEAD_LINES, first_index - 3 * _LEAD_LINES, 0
        )
        lookback = takewhile(
            lambda i: not self._is_menu(i), range(first_index, earliest - 1, -1)
        )
        return min(
            (i for i in lookback if self._tags[i] in HEADING_TAGS),
            key=self._tags.__getitem__,
            default=None,
        )

    def _opening(
        self, ancestors: list[Element], first_index: int, excluded: list[bool]
    ) -> int:
        """Return the headline's line index, falling back to ``first_index``, the core's first content line.

        A heading whose container is not in ``ancestors``, such as the site name, never replaces one already found.
        """
        headline = None
        for i in range(first_index, -1, -1):
            if excluded[i] or (
                self._is_menu(i)
                and (headline is not None or i not in self._spans[ancestors[0]])
            ):
                break
            outranks = headline is None or (
                self._tags[i] < self._tags[headline] and self._holder_of(i) in ancestors
            )
            if self._tags[i] in HEADING_TAGS and outranks:
                headline = i
        return first_index if headline is None else headline

    def _grown(
        self,
        region: range,
        bounds: range,
        allowed_tags: frozenset[str],
        excluded: list[bool],
    ) -> range:
        """Expand ``region`` over adjacent lines with ``allowed_tags``. If it starts with a heading, only the end moves."""

        def can_include(i: int) -> bool:
            if i not in bounds or excluded[i] or self._is_menu(i):
                return False
            return self._tags[i] in allowed_tags or self._in_link_list[i]

        start, end = region.start, region.stop
        while self._tags[region.start] not in HEADING_TAGS and can_include(start - 1):
            start -= 1
        while can_include(end):
            end += 1
        # Drop trailing headings, which belong to whatever follows the article.
        while end > region.stop and self._tags[end - 1] in HEADING_TAGS:
            end -= 1
        return range(start, end)

    def _foreign_lines(self, ancestors: list[Element]) -> list[bool]:
        """Return a mask of the lines in boilerplate-like containers other than the core's ``ancestors``."""
        excluded = dict.fromkeys(ancestors, False)
        for block in self._blocks:
            if block not in excluded:
                excluded[block] = excluded[block.parent] or (
                    self._holders[block] is block and self._looks_foreign(block)
                )
        return [excluded[line.block] for line in self._lines]

    def _looks_foreign(self, container: Element) -> bool:
        """Return whether at least half of a container's lines are links, or it starts with a comment-style byline."""
        span = self._spans[container]
        num_link_lines = self._links_before[span.stop] - self._links_before[span.start]
        return 2 * num_link_lines >= len(span) or _is_byline(self._lines[span.start])

    def _is_menu(self, index: int) -> bool:
        return (
            self._in_link_list[index]
            and sum(self._in_link_list[max(0, index - 1) : index + 2]) > 1
        )

    def _holder_of(self, index: int) -> Element:
        return self._holders[self._lines[index].block]


def _get_ancestors(block: Element) -> list[Element]:
    """Return ``block`` and its ancestors, innermost first."""
    ancestors = [block]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _is_byline(line: Line) -> bool:
    is_short_phrase = len(line.text) <= _MAX_BYLINE_CHARS and not line.text.endswith(
        (".", "!", "?")
    )
    return is_short_phrase and line.block.tag not in HEADING_TAGS


def _is_link_list(lines: list[Line], index: int) -> bool:
    """Return whether a line is link-dense, excluding headings and prose lines with no adjacent link-dense line."""

    def is_link_dense(line: Line) -> bool:
        return 3 * line.link_chars > 2 * len(line.text)

    if not is_link_dense(lines[index]) or lines[index].block.tag in HEADING_TAGS:
        return False
    return (
        lines[index].block.tag not in PROSE_TAGS
        or sum(map(is_link_dense, lines[max(0, index - 1) : index + 2])) > 1
    )
