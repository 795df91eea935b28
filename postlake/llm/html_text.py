"""Main content extraction from web pages using line-block distribution.

Stripping the markup turns a page into a sequence of lines, with blank lines where the markup was. Text lengths are
summed over a sliding window of lines. The sum reaches a content threshold (a *surge*) in prose, and falls to a boundary
threshold (a *dive*) around blank lines, links and isolated words. The boundaries split the page into segments. The
article spans from the first to the last of the top-scoring segment and the segments with a similar layout.

Tags and labels adjust the line weights. Known boilerplate has zero weight, while headings and sentences get a minimum
weight so they do not create a boundary. Likely boilerplate that reaches the content threshold is only considered
when the article has no other body text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from postlake.llm.arrays import map_slices, to_objects
from postlake.llm.frames import sanitize_text
from postlake.llm.html_lines import HEADING_TAGS, Element, Line, extract_visible_lines

# Score multiplier, applied once if a segment has the headline and again if it is inside the main element.
_HINT_WEIGHT = 4
_LINK_DENSITY_THRESHOLD = 0.6
_LIKELY_BOILERPLATE_WEIGHT = 1 / 8
_BOUNDARY_THRESHOLD_RATIO = 1 / 4
_MIN_MENU_LINKS = 3
# Number of extra blank lines inserted where a container opens or closes.
_CONTAINER_EDGE_LINES = 3
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li pre td th".split()
)
_SENTENCE_ENDS = tuple(".!?:…。")
_CLOSERS = "\"')]”’»"


def extract_main_text(
    pages: DataFrame, window: int = 3, surge_chars: int = 80
) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one block per line with whitespace collapsed.

    The content threshold is ``surge_chars`` non-link characters within ``window`` lines, capped at the page's highest
    window sum. The boundary threshold is a quarter of that. Pages are parsed in full regardless of length or nesting
    depth. Null and boilerplate-only pages yield an empty string. Rows are processed independently, with no shuffle.
    """
    if window < 1:
        raise ValueError("The window must hold at least one line.")
    extract = partial(_extract_main_text_batch, window, surge_chars)
    return pages.withColumn(
        "text", map_slices(sanitize_text("html"), lambda: extract, "string")
    )


def _extract_main_text_batch(
    window: int, surge_chars: int, pages: pa.Array
) -> pa.Array:
    return pa.array(
        [main_text(html, window, surge_chars) for html in to_objects(pages)],
        pa.string(),
    )


class Segment(NamedTuple):
    """The lines between two boundaries, with their total weight and peak window sum."""

    lines: list[Line]
    weight: int
    peak: int

    @property
    def doubt(self) -> int | None:
        return self.lines[0].doubt

    @property
    def box(self) -> Element:
        return _get_container(self.lines[0])

    @property
    def in_main(self) -> bool:
        return self.lines[0].block.in_main

    @property
    def has_headline(self) -> bool:
        return any(line.block.tag == "h1" for line in self.lines)


def main_text(html: str, window: int = 3, surge_chars: int = 80) -> str:
    lines = _mark_menus(extract_visible_lines(html))
    padded_lines, weights = zip(
        *_weight_lines(
            lines, window, vouched=int(surge_chars * _BOUNDARY_THRESHOLD_RATIO) + 1
        )
    )
    unflagged_weights = [
        weight * (not line or line.doubt is None)
        for line, weight in zip(padded_lines, weights)
    ]
    threshold = (
        min(surge_chars, max(rolling_sums(unflagged_weights, window))) or surge_chars
    )
    segments = _split_segments(
        padded_lines, weights, window, dive=threshold * _BOUNDARY_THRESHOLD_RATIO
    )
    if not (
        candidates := [
            segment
            for segment in segments
            if segment.doubt is None or segment.peak >= surge_chars
        ]
    ):
        return ""

    unflagged_segments = [segment for segment in candidates if segment.doubt is None]
    article = unflagged_segments and _select_article_segments(
        unflagged_segments, threshold, surge_chars
    )
    if not any(_has_body_text(segment, surge_chars) for segment in article):
        article = _select_article_segments(candidates, threshold, surge_chars)
    allowed_paths = {None, *(segment.doubt for segment in article)}
    article_lines = (
        line
        for line in lines
        if article[0].lines[0].number <= line.number <= article[-1].lines[-1].number
    )
    return "\n".join(
        line.text
        for line in article_lines
        if not line.unwanted and line.doubt in allowed_paths
    )


def rolling_sums(weights: Sequence[int], window: int) -> list[int]:
    """Return the sum of each sliding window of ``window`` consecutive weights."""
    prefix_sums = list(accumulate(weights, initial=0))
    return [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]


def _split_segments(
    padded_lines: Sequence[Line | None],
    weights: Sequence[int],
    window: int,
    dive: float,
) -> Iterator[Segment]:
    """Split at windows summing to at most ``dive``. Blank padding at both ends puts every line between boundaries."""
    window_sums = rolling_sums(weights, window)
    for left, right in pairwise(
        start for start, total in enumerate(window_sums) if total <= dive
    ):
        if right > left + window and any(weights[left + window : right]):
            lines = [line for line in padded_lines[left + window : right] if line]
            yield Segment(
                lines, sum(weights[left + window : right]), max(window_sums[left:right])
            )


def _select_article_segments(
    segments: list[Segment], threshold: int, surge_chars: int
) -> list[Segment]:
    """Return the top-scoring segment, its continuations and its title segments, in page order."""
    body_by_title = _match_titles_to_bodies(segments, surge_chars)
    title_by_body = {body: title for title, body in body_by_title.items()}

    def score(index: int) -> tuple[bool, bool, float]:
        segment = segments[index]
        has_title = segment.has_headline or index in title_by_body
        is_flagged = segment.doubt is not None
        if index in body_by_title:
            return False, False, 0
        weight = (
            segment.weight
            * _HINT_WEIGHT ** (has_title + segment.in_main)
            * _LIKELY_BOILERPLATE_WEIGHT**is_flagged
        )
        return (
            has_title and segment.in_main,
            has_title or segment.in_main or segment.peak >= threshold,
            weight,
        )

    best = segments[max(range(len(segments)), key=score)]
    selected = {
        index
        for index, other in enumerate(segments)
        if other is best or _is_continuation(best, other, threshold)
    }
    if min(selected) in title_by_body:
        title = segments[title_by_body[min(selected)]]
        selected |= {
            index
            for index, other in enumerate(segments)
            if other is title or _shares_container(title, other)
        }
    return [segments[index] for index in sorted(selected)]


def _match_titles_to_bodies(
    segments: list[Segment], surge_chars: int
) -> dict[int, int]:
    """Map each standalone title's index to its highest-weight eligible body, searching up to the next prose segment."""
    body_by_title = {}
    title_indices = [
        index for index, segment in enumerate(segments) if segment.has_headline
    ]
    for title, end in pairwise([*title_indices, len(segments)]):
        last = next(
            (
                index
                for index in range(title + 1, end)
                if _prose_line_lengths(segments[index], surge_chars)
            ),
            end - 1,
        )
        is_eligible_body = _make_title_predicate(segments[title], surge_chars)
        if candidates := [
            index
            for index in range(title + 1, last + 1)
            if is_eligible_body(segments[index])
        ]:
            body_by_title[title] = max(
                candidates, key=lambda index: segments[index].weight
            )
    return body_by_title


def _make_title_predicate(
    title: Segment, surge_chars: int
) -> Callable[[Segment], bool]:
    """Return a predicate for possible bodies of ``title``. If it has a lead paragraph, the body must outweigh it."""
    paragraph_lengths = _prose_line_lengths(title, surge_chars)
    has_lead = _has_body_text(title, surge_chars)
    non_lead_chars = sum(paragraph_lengths) - max(paragraph_lengths, default=0)

    def is_eligible_body(body: Segment) -> bool:
        if title.box.tag == "article" or (
            body.box.tag == "article" and body.lines[0].block.tag in HEADING_TAGS
        ):
            return False
        shares_parent = title.box.box.encloses(body.lines[0])
        if not has_lead:
            return shares_parent or len(title.lines) == 1 or body.peak >= surge_chars
        return (
            non_lead_chars <= body.weight * _LIKELY_BOILERPLATE_WEIGHT
            and body.weight > title.weight * (1 if shares_parent else 2)
        )

    return is_eligible_body


def _has_body_text(segment: Segment, surge_chars: int) -> bool:
    """Return whether the segment has prose. One sentence suffices if it has a headline or is in the main element."""
    sentence_flags = (
        _ends_sentence(line)
        for line in segment.lines
        if line.block.tag not in HEADING_TAGS
    )
    return bool(_prose_line_lengths(segment, surge_chars)) or (
        (segment.has_headline or segment.in_main) and any(sentence_flags)
    )


def _prose_line_lengths(segment: Segment, surge_chars: int) -> list[int]:
    """Return the lengths of the non-heading lines with at least ``surge_chars`` characters."""
    lengths = (
        len(line.text) for line in segment.lines if line.block.tag not in HEADING_TAGS
    )
    return [length for length in lengths if length >= surge_chars]


def _shares_container(segment: Segment, other: Segment) -> bool:
    return segment.box is other.box and segment.box.encloses(other.lines[0])


def _is_continuation(best: Segment, segment: Segment, threshold: int) -> bool:
    """Return whether ``segment`` continues ``best`` in a nested or similarly styled container.

    The segment must reach ``threshold`` unless its markup indicates that it is content.
    """
    container = segment.box
    meets_threshold = segment.peak >= threshold
    if best.box.encloses(segment.lines[0]):
        return meets_threshold or container is best.box or container.tag != "div"
    if best.box.tag == "article":
        return False
    if container.style_path == best.box.style_path and container.tag != "td":
        return meets_threshold or (container.labelled and container is not best.box)
    # When each paragraph has its own container, sibling containers may have different classes or ids.
    return (
        meets_threshold
        and len(best.lines) == len(segment.lines) == 1
        and best.box.box.encloses(segment.lines[0])
    )


def _get_container(line: Line) -> Element:
    return line.block.text_box


def _is_link_line(line: Line) -> bool:
    is_prose = line.block.tag == "h1" or (
        line.block.tag == "p" and _get_container(line).tag == "article"
    )
    return line.link_chars > _LINK_DENSITY_THRESHOLD * len(line.text) and not is_prose


def _ends_sentence(line: Line) -> bool:
    return line.text.rstrip(_CLOSERS).endswith(_SENTENCE_ENDS)


def _mark_menus(lines: list[Line]) -> list[Line]:
    """Mark runs of links and their heading as unwanted. In an article, short or external runs are kept as sources."""
    marked = []
    for (container, is_link_run, _), run in groupby(
        lines, lambda line: (_get_container(line), _is_link_line(line), line.unwanted)
    ):
        run = list(run)
        internal_links = sum(line.site_links for line in run)
        if is_link_run and (
            internal_links >= _MIN_MENU_LINKS
            if container.tag == "article"
            else max(internal_links, len(run)) > 1
        ):
            has_heading = (
                marked
                and marked[-1].block.tag in HEADING_TAGS - {"h1"}
                and _get_container(marked[-1]) is container
            )
            heading = [marked.pop()] if has_heading and not run[0].unwanted else []
            run = [line._replace(unwanted=True) for line in heading + run]
        marked += run
    return marked


def _weight_lines(
    lines: list[Line], window: int, vouched: int
) -> Iterator[tuple[Line | None, int]]:
    """Yield ``(line, weight)`` pairs, where ``vouched`` is the minimum weight of a line recognized as text.

    Each block tag between two lines, other than one end tag and one start tag, adds a blank line.
    """
    blank = [(None, 0)]
    yield from blank * window
    for previous, line in pairwise(lines[:1] + lines):
        is_edge = (
            _get_container(previous) is not _get_container(line)
            or previous.doubt != line.doubt
        )
        yield from blank * (
            max(line.number - previous.number - 2, 0) + _CONTAINER_EDGE_LINES * is_edge
        )
        is_text = (
            line.block.tag in _TEXT_BLOCK_TAGS
            or _get_container(line).tag == "article"
            or _ends_sentence(line)
        )
        yield line, (
            0
            if line.unwanted
            else max(len(line.text) - line.link_chars, vouched * is_text)
        )
    yield from blank * window
