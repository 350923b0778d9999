"""Extract the main text of web pages by diffing each page against its nearest same-host neighbour.

Pages with similar URL paths usually share a template. Each page's text lines are aligned with its
neighbour's by longest common subsequence (LCS), and the shared lines are removed as boilerplate.

Diffing alone makes two kinds of error, which are corrected from the markup where possible. Adverts
and comments vary between pages, so they are removed if marked up as such. Two articles may also
share a line, so it is retained if marked up as article content.

Pairing pages sorts only line hashes, not text, and there is no limit on the pages per host.
"""

import zlib
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.expressions import aliased_columns
from duebook.llm.corpus import attach
from duebook.llm.html_lines import Role, extract_text_lines
from duebook.llm.url_filter import HOST, PATH
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import materialize

_PAGE_KEY = "struct(xxhash64(url) AS url_hash, xxhash64(html) AS html_hash)"
_LINE_SIGNATURES_TYPE = pa.struct(
    {"lines": pa.list_(pa.int32()), "stakes": pa.list_(pa.int32())}
)
_LINE_SIGNATURES_SCHEMA = "struct<lines: array<int>, stakes: array<int>>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one line per block) for every row.

    A null ``html`` yields empty text. A page with no host in its ``url``, or with no other page on
    its host, is cleaned using markup only. A page's neighbours are the nearest pages with different
    lines, skipping any number of duplicates, and duplicate rows get the same result. Pages with the
    same path are ordered by hash, and ties between neighbours go to the earlier one. Pages are
    never truncated. Empty input returns no rows, and other columns are ignored.
    """
    keyed_pages = pages.select(
        "page_id", "url", "html", *aliased_columns(page_key=_PAGE_KEY)
    )
    template_lines = materialize(_find_template_lines(keyed_pages))

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _strip_boilerplate(html.as_py(), set(shared or ()))
                for html, shared in zip(
                    batch["html"], batch["shared"].to_pylist(), strict=True
                )
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    return (
        attach(
            keyed_pages,
            template_lines,
            ["page_key"],
            "left",
            entries="sum(size(shared))",
        )
        .select(*aliased_columns(page_id="bigint(page_id)"), "url", "html", "shared")
        .mapInArrow(extract_texts, "page_id long, url string, text string")
    )


def _strip_boilerplate(page: str | None, shared: set[int]) -> str:
    return "\n".join(
        line.text
        for index, line in enumerate(extract_text_lines(page))
        if index not in shared and line.role is not Role.FURNITURE
    )


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return ``page_key`` and the ``shared`` line indices for pages that have template lines."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pa.array(
                (_compute_line_signatures(html.as_py()) for html in batch["html"]),
                _LINE_SIGNATURES_TYPE,
            )
            yield batch.drop_columns("html").append_column("outline", signatures)

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns("page_key").to_struct_array()
            shared = pa.array(
                (_find_shared_lines(**row.as_py()) for row in rows),
                pa.list_(pa.int32()),
            )
            yield pa.record_batch({"page_key": batch["page_key"], "shared": shared})

    key_ddl = f"page_key {dict(pages.dtypes)['page_key']}"
    signatures = (
        pages.select("page_key", *aliased_columns(host=HOST, path=PATH), "html")
        .where("host != '' AND html IS NOT NULL")
        .mapInArrow(
            compute_signatures,
            f"{key_ddl}, host string, path string, outline {_LINE_SIGNATURES_SCHEMA}",
        )
        .select("page_key", "host", "path", "outline.*")
        .dropDuplicates(["page_key"])
    )
    page_expr = "struct(host, path, lines)"
    # Only the first row in a run of duplicates supplies neighbours, so duplicates skip each other.
    return (
        OrderedGroups.throughout(
            signatures, "host", "path", "xxhash64(lines)", "page_key"
        )
        .with_previous(previous=page_expr)
        .derive(is_copy="previous.host <=> host AND previous.lines <=> lines")
        .with_previous(before_copies="IF(is_copy, NULL, previous)")
        .with_next(after=f"IF(is_copy, NULL, {page_expr})")
        .derive(before="IF(is_copy, before_copies, previous)")
        .rows.select(
            "page_key", "stakes", "before", "after", *aliased_columns(page=page_expr)
        )
        .mapInArrow(diff_pages, f"{key_ddl}, shared array<int>")
        .where("size(shared) > 0")
    )


def _compute_line_signatures(page: str) -> tuple[list[int], list[int]]:
    """Return each line's hash and weight (``stakes``): its length if its role is unknown, or 0."""
    lines = extract_text_lines(page)
    hashes = [zlib.crc32(line.text.encode()) - (1 << 31) for line in lines]
    return hashes, [
        len(line.text) if line.role is Role.UNKNOWN else 0 for line in lines
    ]


def _find_shared_lines(
    page: dict, stakes: list[int], before: dict | None, after: dict | None
) -> list[int]:
    """Return the indices of non-zero-weight lines shared with the nearest neighbour in URL order.

    A neighbour that contains most of the page's text may be another version of the same article.
    In that case, only lines that the other neighbour also contains are treated as template lines.
    """
    neighbours = [
        other for other in (before, after) if other and other["host"] == page["host"]
    ]
    neighbours.sort(key=lambda other: -len(commonprefix([other["path"], page["path"]])))
    shared = {index for index, weight in enumerate(stakes) if weight and neighbours}
    for other in neighbours:
        shared.intersection_update(
            longest_common_subsequence(page["lines"], other["lines"])
        )
        if 2 * sum(stakes[index] for index in shared) <= sum(stakes):
            break
    return sorted(shared)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    positions = [position for position, value in enumerate(left) if value in common]
    left = [left[position] for position in positions]
    right = [value for value in right if value in common]
    right_iter = iter(right)
    if all(value in right_iter for value in left):
        return positions
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    prefix_lcs = longest_common_subsequence(left[:mid], right[:split])
    suffix_lcs = longest_common_subsequence(left[mid:], right[split:])
    return [positions[i] for i in prefix_lcs] + [positions[mid + i] for i in suffix_lcs]


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == value))
        )
    return row
