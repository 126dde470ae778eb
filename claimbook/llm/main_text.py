"""Main text extraction for web pages, based on line-block text density.

After markup is stripped, an article appears as a dense region of long lines, while boilerplate appears as short lines
separated by blank ones. Line lengths are summed over a sliding window. The sum peaks within the article and drops to
zero on either side.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.documents import sanitize_text
from claimbook.llm.markup import Line, strip_markup

_BLANK_LINE = Line("", 0, 0, "")
# Longer than a typical site name and tagline.
_MIN_PROSE_LENGTH = 100
# Short lines ending in a letter or digit are labels (e.g. names or dates), except for headings, list items and cells.
_MAX_LABEL_LENGTH = 60
_NON_LABEL_TAGS = {"h1", "h2", "h3", "li", "dt", "dd", "td", "th", "pre"}


def compute_block_lengths(lengths: Sequence[int], window: int) -> list[int]:
    """Return the total length of the ``window`` lines starting at each line."""
    prefix_sums = list(accumulate([*lengths, *[0] * window], initial=0))
    return [prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))]


def find_dense_regions(
    block_lengths: Sequence[int], threshold: float
) -> Iterator[range]:
    """Yield the line range of each run of non-empty blocks whose peak length reaches the threshold."""
    start = 0
    for has_text, run in groupby(block_lengths, key=bool):
        lengths = list(run)
        if has_text and max(lengths) >= threshold:
            yield range(start, start + len(lengths))
        start += len(lengths)


def extract_article_text(html: str, window: int = 3, peak_ratio: float = 0.5) -> str:
    """Extract a page's article, one block per line. Dense regions must reach ``peak_ratio`` of the peak block length.

    The threshold is relative so that very short articles are also detected. If a region contains both a headline and
    prose, the article starts there regardless of this threshold. Otherwise it starts at the first dense region, with
    the nearest preceding headline prepended. Later dense regions are appended unless they look like comment threads.
    """
    lines = [
        item
        for line in strip_markup(html)
        for item in (*[_BLANK_LINE] * min(line.blank_before, window), line)
    ]
    block_lengths = compute_block_lengths([line.length for line in lines], window)
    regions = list(
        find_dense_regions(block_lengths, peak_ratio * max(block_lengths, default=0))
    )

    def get_lines(region: range) -> list[Line]:
        return [lines[i] for i in region if lines[i].length]

    candidates = [
        region
        for region in find_dense_regions(block_lengths, _MIN_PROSE_LENGTH)
        if _is_article_start(get_lines(region))
    ]
    if candidates:
        start_region = max(
            candidates,
            key=lambda region: sum(line.length for line in get_lines(region)),
        )
        regions = [
            start_region,
            *(region for region in regions if region.start > start_region.start),
        ]
    regions[1:] = [
        region for region in regions[1:] if not _is_discussion_thread(get_lines(region))
    ]

    article_indices = [i for region in regions for i in region if lines[i].length]
    if article_indices and all(lines[i].tag != "h1" for i in article_indices):
        article_indices[:0] = [
            i for i in range(article_indices[0]) if lines[i].tag == "h1"
        ][-1:]
    return "\n".join([lines[i].text for i in article_indices])


def extract_main_text(
    pages_df: DataFrame, window: int = 3, peak_ratio: float = 0.5
) -> DataFrame:
    """Add or overwrite a ``text`` column by applying :func:`extract_article_text` to each row's full ``html``.

    Null, empty and boilerplate-only pages produce an empty string, and pages without tags produce their plain text.
    Preserves all rows and requires no shuffle. No other column is read or modified.
    """

    @F.arrow_udf("string")
    def page_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(html.as_py(), window, peak_ratio) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    return pages_df.withColumn("text", page_text(sanitize_text("html")))


def _is_article_start(lines: Sequence[Line]) -> bool:
    return {line.tag == "h1" for line in lines} == {True, False}


def _is_discussion_thread(lines: Sequence[Line]) -> bool:
    short_lines = [
        line
        for line in lines
        if len(line.text) <= _MAX_LABEL_LENGTH and line.tag not in _NON_LABEL_TAGS
    ]
    return 3 * sum(
        line.text.rstrip(":)").strip()[-1:].isalnum() for line in short_lines
    ) >= len(lines)
