"""Extract the main text of web pages using line-based text density.

Stripping the markup leaves one line per text block, and empty lines at container boundaries. An
article is a span of long lines close together, so the sliding-window sum of line lengths rises
sharply where it starts and drops to zero where it ends. Text that the markup identifies as
navigation, a link or other boilerplate does not contribute to these sums.
"""

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.llm.markup import Line, Zone, find_wrappers, strip_markup
from modelyard.llm.texts import map_texts
from modelyard.runtime.sizing import repartition_if_small

WINDOW_LINES, SURGE_CHARS = 3, 80
# Minimum size, relative to the largest span, for keeping a span outside the article's container.
MIN_SIZE_RATIO = 0.25


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = SURGE_CHARS,
) -> DataFrame:
    """Replace ``html`` with the extracted ``text``, overwriting any existing ``text`` and keeping other columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space. Null pages and pages without main text yield an empty string. Each page is parsed
    in full and independently, so duplicate rows get identical results. Parsing takes linear time even
    for malformed markup. Spans tied in size are all kept. Empty input returns no rows.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page, window_lines, density_threshold)
                for page in markup.to_pylist()
            ],
            pa.string(),
        )

    return (
        repartition_if_small(pages)
        .withColumn("text", map_texts(extract_batch, "string", "html"))
        .drop("html")
    )


def extract_page_text(
    page: str, window_lines: int = WINDOW_LINES, density_threshold: int = SURGE_CHARS
) -> str:
    """Extract the main text of a single page from its dense spans.

    Some sites wrap the whole page in a form, or in a container named after its sidebar. If no headline
    is found, the page is therefore parsed again without treating such wrappers as boilerplate. That
    result is used if it is at least ``density_threshold`` characters longer.
    """

    def join_main_text(lines: list[Line]) -> str:
        spans = _select_main_spans(lines, window_lines, density_threshold)
        return " ".join(line.text for span in spans for line in span if line.text)

    lines = list(strip_markup(page, window_lines))
    text = join_main_text(lines)
    if any(line.headline for line in lines) or not (wrappers := find_wrappers(page)):
        return text
    unwrapped_text = join_main_text(list(strip_markup(page, window_lines, wrappers)))
    return (
        unwrapped_text if len(unwrapped_text) >= len(text) + density_threshold else text
    )


def find_dense_spans(
    lengths: list[int], window_lines: int, density_threshold: int
) -> list[slice]:
    """Return a slice of lines for each run of positive window sums that reaches the threshold.

    If no window sum reaches ``density_threshold``, the page's maximum sum is used as the threshold.
    """
    window_sums = [sum(lengths[i : i + window_lines]) for i in range(len(lengths))]
    threshold = min(density_threshold, max(window_sums, default=0))
    spans = []
    for has_text, run in groupby(range(len(window_sums)), lambda i: window_sums[i] > 0):
        run = list(run)
        if has_text and max(window_sums[i] for i in run) >= threshold:
            spans.append(slice(next(i for i in run if lengths[i]), run[-1] + 1))
    return spans


def _select_main_spans(
    lines: list[Line], window_lines: int, density_threshold: int
) -> list[list[Line]]:
    """Select the innermost zone's spans, unless they are teasers beside a larger span containing the headline."""
    selected: list[list[Line]] = []
    for zone in sorted(
        {line.zone for line in lines if line.unlinked_chars}, reverse=True
    ):
        spans = _find_zone_spans(zone, lines, window_lines, density_threshold)
        largest = max(spans, key=_count_unlinked_chars)
        if (
            not selected
            or any(line.headline for line in largest)
            and _count_unlinked_chars(largest)
            > max(map(_count_unlinked_chars, selected))
        ):
            selected = spans
        if any(line.headline and line.zone == zone for line in lines):
            break
    return selected


def _find_zone_spans(
    zone: Zone, lines: list[Line], window_lines: int, density_threshold: int
) -> list[list[Line]]:
    """Return a zone's spans that share a container with its headline or largest span, plus large spans elsewhere.

    The container is the region enclosing the text, falling back to the whole page. If any articles have
    a headline, the other articles are ignored and any positive window sum meets the threshold.
    """
    starts_with_text = {
        line.zone_start for line in lines if line.zone == zone and line.unlinked_chars
    }
    starts_with_headline = starts_with_text & {
        line.zone_start
        for line in lines
        if line.headline and line.zone == zone == Zone.ARTICLE
    }
    selected_starts = starts_with_headline or starts_with_text
    lengths = [
        line.unlinked_chars * (line.zone == zone and line.zone_start in selected_starts)
        for line in lines
    ]
    spans = [
        lines[span]
        for span in find_dense_spans(
            lengths, window_lines, 1 if starts_with_headline else density_threshold
        )
    ]
    max_chars = max(map(_count_unlinked_chars, spans))
    largest_span_lines = [
        line
        for span in spans
        if _count_unlinked_chars(span) == max_chars
        for line in span
        if line.unlinked_chars
    ]
    if (
        starts_with_headline
        or not max(largest_span_lines, key=lambda line: line.unlinked_chars).enclosed
    ):
        return spans
    main_regions = {line.region for line in largest_span_lines} | {
        line.region for line in lines if line.headline and line.zone == zone
    }
    return [
        span
        for span in spans
        if any(line.unlinked_chars and line.region in main_regions for line in span)
        or _count_unlinked_chars(span) >= MIN_SIZE_RATIO * max_chars
    ]


def _count_unlinked_chars(stretch: list[Line]) -> int:
    return sum(line.unlinked_chars for line in stretch)
