"""Extract the main text of web pages by diffing each against its nearest neighbour on the host.

Pages with similar paths share a template, so lines that align between them are removed as
boilerplate. Markup heuristics cover the cases a diff cannot: ads and comments that vary from page
to page, and hosts with only one page.

Raw HTML is never shuffled. Each page is reduced to line hashes for pairing, and its compressed
text is then joined with its neighbours' hashes.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import (
    Columns,
    rows_to_columns,
    map_text_batches,
    batch_to_rows,
)
from netcensus.llm.markup import IN_ARTICLE, OUTSIDE, WRAPPED, Line, parse_lines
from netcensus.llm.sites import extract_host, extract_path
from netcensus.llm.tables import null_safe_join, materialize_table, sanitize_text
from netcensus.operators.ordering import with_previous_row

# Elements marked up as content are trusted only if they hold at least this share of the body text.
_TRUSTED_SHARE = 0.25

_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z-]+)"""
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text of each row of `pages`, with blocks separated by blank lines.

    Returns `page_id`, `url`, `text`, `n_chars`, `neighbour_id` (the page it was compared with) and
    `n_shared_lines` (the number of lines removed by that comparison). Of the two adjacent paths in
    sort order, the one with the longer common prefix is tried first, and a neighbour with the same
    article is skipped. Pages with the same path are never compared with each other, and the one
    with the smallest id represents that path. Pages without a host or a usable neighbour fall back
    to markup heuristics alone. Null HTML produces empty text.
    """
    pages_with_paths = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        extract_host(),
        extract_path(),
        sanitize_text("html"),
    )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            _extract_article(
                [Line(*line) for line in json.loads(zlib.decompress(compressed))],
                *page_context,
            )
            for compressed, *page_context in batch_to_rows(
                batch, "lines", "path", "neighbours"
            )
        ]
        columns = rows_to_columns(rows, "text", "neighbour_id", "n_shared_lines")
        return {"page_id": batch["page_id"], "url": batch["url"], **columns}

    neighbours = materialize_table(
        _find_neighbour_pages(pages_with_paths), "neighbours"
    )
    joined = null_safe_join(
        _parse_and_compress_lines(pages_with_paths),
        neighbours,
        ["host", "path"],
        "left",
    )
    schema = (
        "page_id long, url string, text string, neighbour_id long, n_shared_lines long"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = map_text_batches(joined, extract_batch, schema, "lines")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_id", "n_shared_lines"
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `declared_lang` and `text` using markup only, with no shuffle."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            _extract_article(parse_lines(html), "", None)[0]
            for html in batch["html"].to_pylist()
        ]
        return {name: batch[name] for name in ("page_id", "url", "declared_lang")} | {
            "text": texts
        }

    declared_lang = F.regexp_extract(
        sanitize_text("html"), _DECLARED_LANGUAGE_PATTERN, 1
    ).alias("declared_lang")
    pages_with_lang = pages.select(
        "page_id", "url", declared_lang, sanitize_text("html")
    )
    schema = "page_id long, url string, declared_lang string, text string"
    return map_text_batches(pages_with_lang, extract_batch, schema, "html")


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, in linear space (Hirschberg)."""
    common = set(left.tolist()) & set(right.tolist())
    left_indices = [i for i, value in enumerate(left.tolist()) if value in common]
    right_values = right[
        [i for i, value in enumerate(right.tolist()) if value in common]
    ]
    return [
        left_indices[i] for i in _hirschberg_align(left[left_indices], right_values)
    ]


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) <= 1 or not len(right):
        return [0] if len(left) == 1 and left[0] in right else []
    mid = len(left) // 2
    prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
    suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    suffix_indices = [mid + i for i in _hirschberg_align(left[mid:], right[split:])]
    return _hirschberg_align(left[:mid], right[:split]) + suffix_indices


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _parse_and_compress_lines(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `lines` column holding the parsed lines as compressed JSON."""

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        serialized = (
            json.dumps(parse_lines(html.as_py()), ensure_ascii=False)
            for html in batch["html"]
        )
        lines = [zlib.compress(text.encode(), level=3) for text in serialized]
        return {name: batch[name] for name in ("page_id", "url", "host", "path")} | {
            "lines": lines
        }

    schema = "page_id long, url string, host string, path string, lines binary"
    return map_text_batches(pages, compress_batch, schema, "html")


def _find_neighbour_pages(pages: DataFrame) -> DataFrame:
    """Collect the previous and next pages, with their line hashes, for each `host` and `path`."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        hashes = [
            _hash_lines(parse_lines(html)).tobytes()
            for html in batch["html"].to_pylist()
        ]
        return {name: batch[name] for name in ("host", "path", "page_id")} | {
            "hashes": hashes
        }

    schema = "host string, path string, page_id long, hashes binary"
    page_hashes = materialize_table(
        map_text_batches(pages.filter("host != ''"), hash_batch, schema, "html")
        .groupBy("host", "path")
        .agg(F.min(F.struct("page_id", "path", "hashes")).alias("page")),
        "outlines",
    )
    adjacent = with_previous_row(
        page_hashes.select("host", "path"), ["path"], [], within=["host"]
    )
    symmetric_pairs = adjacent.filter("previous IS NOT NULL").selectExpr(
        "host", "stack(2, path, previous.path, previous.path, path) AS (own_path, path)"
    )
    return (
        symmetric_pairs.join(page_hashes, ["host", "path"])
        .groupBy("host", F.col("own_path").alias("path"))
        .agg(F.collect_list("page").alias("neighbours"))
    )


def _hash_lines(lines: Sequence[Line]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(line.text.encode()) for line in lines], "<u8"
    )


def _extract_article(
    lines: Sequence[Line], path: str, neighbours: list[dict] | None
) -> tuple:
    """Return the main text, the id of the neighbour used, and the number of shared lines removed."""

    def path_distance(page: dict) -> tuple:
        return -len(commonprefix([path, page["path"]])), page["path"]

    hashes = _hash_lines(lines)
    candidates = _find_candidate_lines(lines)
    for neighbour in sorted(neighbours or [], key=path_distance):
        shared = set(
            longest_common_subsequence(
                hashes, np.frombuffer(neighbour["hashes"], "<u8")
            )
        )
        if unshared := [i for i in candidates if i not in shared]:
            boilerplate = shared - _find_lines_within_content(
                lines, unshared, candidates
            )
            text = "\n\n".join(
                lines[i].text for i in candidates if i not in boilerplate
            )
            return text, neighbour["page_id"], len(boilerplate)
    return "\n\n".join(lines[i].text for i in candidates), None, 0


def _find_candidate_lines(lines: Sequence[Line]) -> list[int]:
    """Return the indices of the lines that pass the markup heuristics."""
    body_indices = [
        i
        for i, line in enumerate(lines)
        if not line.furniture and (line.depth == IN_ARTICLE or not line.mostly_links)
    ] or [i for i, line in enumerate(lines) if line.furniture == WRAPPED]
    total_chars = sum(len(lines[i].text) for i in body_indices)
    for depth in range(IN_ARTICLE, OUTSIDE, -1):
        content_indices = [i for i in body_indices if lines[i].depth >= depth]
        if (
            sum(len(lines[i].text) for i in content_indices)
            >= _TRUSTED_SHARE * total_chars
        ):
            return content_indices
    return body_indices


def _find_lines_within_content(
    lines: Sequence[Line], unshared: list[int], candidates: list[int]
) -> set[int]:
    """Return the indices of the candidate lines located among the page's `unshared` paragraphs.

    A shared line there is text that two articles happen to have in common, not boilerplate.
    """
    first_index = {lines[i].container: i for i in reversed(unshared)}
    last_index = {lines[i].container: i for i in unshared}
    return {
        i
        for i in candidates
        if (container := lines[i].container) in first_index
        and (
            lines[i].depth == IN_ARTICLE
            or first_index[container] < i < last_index[container]
        )
    }
