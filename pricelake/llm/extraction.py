"""Main text extraction from web pages, by diffing each page against its nearest URL neighbour.

Pages with similar URLs share a template, so their common lines are boilerplate. Spark sorts the
pages by host and path in a single shuffle, using range partitions that stay balanced even when
hosts are skewed. Each task then scans its range with a sliding window of three pages.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.alignment import longest_common_subsequence
from pricelake.llm.html_lines import IN_ARTICLE, OUTSIDE, Line, page_lines
from pricelake.llm.texts import SLICE_BYTES, slice_batches, sanitise_text

_HOST_AND_PATH = (
    r"(?s)^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
)
# A neighbour is a duplicate if it has this fraction of a page's candidate article text, including
# the longest line.
_DUPLICATE_THRESHOLD = 0.9
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "shared_lines": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page, removing boilerplate.

    Takes (`page_id`, `url`, `html`) and returns (`page_id`, `url`, `text`, `shared_lines`).

    Each page is compared with the previous or next page of its host in path order, whichever has
    the longer common path prefix and is not a duplicate. Lines in their longest common subsequence
    are removed and counted in `shared_lines`. Diffing alone misses adverts, comments and menus that
    vary between pages, and would remove a paragraph shared by two articles, so the markup is also
    used: prose in an `article` or `main` element is never removed, while lines outside that element
    or marked as boilerplate are dropped even if unshared. The remaining lines are joined with
    single spaces.

    Pages without a host or a neighbour rely on markup alone. A null or empty `html` gives an empty
    text. Every row is returned, and the result does not depend on partitioning.
    """
    url = sanitise_text("url")
    host = F.lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitise_text("html").alias("html"),
        F.concat_ws("\0", host, path, F.col("page_id").cast("string")).alias("address"),
    )
    bounds = _compute_range_bounds(pages)
    ranges = F.posexplode(_assign_ranges(F.col("address"), bounds)).alias(
        "lent", "range"
    )
    sorted_pages = (
        pages.select("*", ranges)
        .repartitionById(max(len(bounds), 1), "range")
        .sortWithinPartitions("range", "address", F.xxhash64("html"))
    )
    return sorted_pages.mapInArrow(
        _extract_batches, "page_id long, url string, text string, shared_lines long"
    )


def extract_main_lines(
    lines: list[Line], neighbours: Iterable[list[Line]]
) -> tuple[list[str], int]:
    """Diff against the first non-duplicate neighbour; return the article lines and removed count."""
    content = {i: line for i, line in enumerate(lines) if line.place.is_content}
    landmark = _select_article_landmark(content.values())
    candidates = {i for i, line in content.items() if line.place.landmark == landmark}
    protected = {
        i for i in candidates if landmark != OUTSIDE and lines[i].place.is_prose
    }

    def get_line_lengths(indices: set[int]) -> list[int]:
        return [0, *(len(lines[index].text) for index in indices)]

    def is_template_overlap(shared: set[int]) -> bool:
        unshared_lengths = get_line_lengths(candidates - shared)
        all_lengths = get_line_lengths(candidates)
        return max(unshared_lengths) == max(all_lengths) or sum(unshared_lengths) > (
            1 - _DUPLICATE_THRESHOLD
        ) * sum(all_lengths)

    alignments = (_find_shared_lines(lines, neighbour) for neighbour in neighbours)
    removed = next(filter(is_template_overlap, alignments), set()) - protected
    return [lines[index].text for index in sorted(candidates - removed)], len(removed)


def _select_article_landmark(content: Iterable[Line]) -> int:
    """Return the innermost landmark, unless `main`'s own prose is longer than all `article` text."""
    text_lengths = Counter()
    for text, context in content:
        if context.landmark != OUTSIDE:
            text_lengths[context.landmark] += len(text) * (
                context.is_prose or context.landmark == IN_ARTICLE
            )
    return max(
        text_lengths,
        key=lambda landmark: (text_lengths[landmark], landmark),
        default=OUTSIDE,
    )


def _find_shared_lines(lines: list[Line], other_lines: list[Line]) -> set[int]:
    id_by_text = {line.text: line_id for line_id, line in enumerate(other_lines)}
    candidates = [i for i, line in enumerate(lines) if line.text in id_by_text]
    line_ids = [id_by_text[lines[i].text] for i in candidates]
    shared_ids = set(line_ids)
    other_ids = [
        line_id
        for line in other_lines
        if (line_id := id_by_text[line.text]) in shared_ids
    ]
    return {
        candidates[i]
        for i in longest_common_subsequence(np.array(line_ids), np.array(other_ids))
    }


def _compute_range_bounds(pages: DataFrame) -> list[tuple[str, str]]:
    """Return the min and max address of similarly sized ranges, one per shuffle partition."""
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = pages.select("address").repartitionByRange(n_partitions, "address")
    partitioned = partitioned.withColumn("range", F.spark_partition_id())
    bounds = partitioned.groupBy("range").agg(F.min("address"), F.max("address"))
    return sorted((lower, upper) for _, lower, upper in bounds.collect())


def _assign_ranges(address: Column, bounds: list[tuple[str, str]]) -> Column:
    """Return a page's range id, followed by any adjacent ranges that need it as a neighbour."""
    lower_bounds = [lower for lower, _ in bounds]

    def get_range_ids(address: str) -> list[int]:
        primary = bisect_right(lower_bounds, address) - 1
        adjacent = (
            i
            for i, bound in zip((primary - 1, primary + 1), bounds[primary])
            if address == bound
        )
        return [primary, *(i for i in adjacent if 0 <= i < len(bounds))]

    @F.arrow_udf("array<int>")
    def range_ids_udf(addresses: pa.Array) -> pa.Array:
        return pa.array(map(get_range_ids, addresses.to_pylist()), pa.list_(pa.int32()))

    return range_ids_udf(address)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    address: str
    lent: int
    range: int
    lines: list[Line]

    def closeness(self, other: "_Page | None") -> int:
        """Return the common prefix length of the two addresses, or 0 across hosts or ranges."""
        if other is None or other.range != self.range:
            return 0
        prefix_length = len(commonprefix([self.address, other.address]))
        return prefix_length if prefix_length > self.address.index("\0") > 0 else 0


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
    )
    pages = (_Page(lines=page_lines(row.pop("html")), **row) for row in rows)
    prev_page = None
    page = next(pages, None)
    buffer = []
    buffer_size = 0
    for next_page in chain(pages, [None]):
        if page and not page.lent:
            neighbours = sorted(
                filter(page.closeness, (prev_page, next_page)),
                key=page.closeness,
                reverse=True,
            )
            main_lines, n_removed = extract_main_lines(
                page.lines, (neighbour.lines for neighbour in neighbours)
            )
            buffer.append((page.page_id, page.url, " ".join(main_lines), n_removed))
            buffer_size += len(page.address) + sum(map(len, main_lines))
        if buffer and (next_page is None or buffer_size >= SLICE_BYTES):
            yield pa.record_batch(list(map(list, zip(*buffer))), _RESULT_SCHEMA)
            buffer, buffer_size = [], 0
        prev_page, page = page, next_page
