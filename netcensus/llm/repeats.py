"""Find candidate duplicate passages in a corpus and build a reference set from them.

A window is `width` consecutive words. Its anchor is the minimum hash of the shorter n-grams it
contains (Schleimer et al., "Winnowing"). Identical windows have the same anchor and adjacent
windows usually do too, so counting about one anchor per ten words prunes nearly all unique text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import (
    Columns,
    rows_to_columns,
    map_text_batches,
    reduce_segments,
    batch_to_rows,
)
from netcensus.llm.tables import ROW_KEY, null_safe_join, materialize_table
from netcensus.llm.words import WordHashes, rolling_hashes, rolling_min

# The hashes of a window's two halves, which form a 128-bit fingerprint.
FINGERPRINT_COLUMNS = ("head", "tail")

# Maximum windows per passage. Longer ranges are split into overlapping passages to bound row size.
PASSAGE_WINDOWS = 2000


def find_candidate_passages(documents: DataFrame, width: int) -> DataFrame:
    """Find passages that together cover every window occurring at least twice.

    Returns the document's `ROW_KEY`, the passage's word offset in the document as `shift`, and
    the passage's words joined by single spaces as `text`.
    """
    anchors = materialize_table(_compute_anchors(documents, width), "anchors")
    anchor_counts = anchors.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
    candidate_ranges = (
        null_safe_join(
            anchors, anchor_counts.filter("total > 1").select("anchor"), ["anchor"]
        )
        .groupBy("row_hash")
        .agg(F.collect_set(F.array("first", "end")).alias("stretches"))
    )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        rows = [
            (*key, offset, passage)
            for *key, text, window_ranges in batch_to_rows(
                batch, *ROW_KEY, "text", "stretches"
            )
            for offset, passage in _passages(text, window_ranges, width)
        ]
        return rows_to_columns(rows, *ROW_KEY, "shift", "text")

    with_ranges = null_safe_join(
        documents, materialize_table(candidate_ranges, "stretches"), ["row_hash"]
    )
    return map_text_batches(
        with_ranges,
        extract_passages,
        "doc_id long, row_hash long, shift long, text string",
    )


def fingerprint_windows(passages: DataFrame, width: int) -> DataFrame:
    """Return each window's `FINGERPRINT_COLUMNS`, word offset (`place`), `passage` and `copies`."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = WordHashes.split(batch["text"])
        starts = words.window_starts(width)
        row_indices = words.text_at(starts)
        half_hashes = rolling_hashes(words.hashes, width - width // 2).view(np.int64)
        return {
            "head": half_hashes[starts],
            "tail": half_hashes[starts + width // 2],
            "place": starts - words.bounds[row_indices],
            "passage": batch["passage"].take(row_indices),
            "copies": batch["copies"].take(row_indices),
        }

    schema = "head long, tail long, place int, passage long, copies long"
    return map_text_batches(
        passages.select("passage", "copies", "text"), fingerprint_batch, schema
    )


def find_repeated_windows(passages: DataFrame, width: int) -> DataFrame:
    """Return each repeated fingerprint with a canonical passage (`owner`) and offset (`place`)."""
    by_fingerprint = fingerprint_windows(passages, width).groupBy(*FINGERPRINT_COLUMNS)
    window_counts = by_fingerprint.agg(
        F.sum("copies").alias("total"),
        F.min("passage").alias("owner"),
        F.min_by("place", "passage").alias("place"),
    )
    return window_counts.filter("total > 1").drop("total")


def build_reference_texts(
    passages: DataFrame, repeated_windows: DataFrame, width: int
) -> DataFrame:
    """Build texts that contain each repeated window exactly once and no other windows.

    Returns `owner`, `n_words` and `text`.
    """
    by_owner = repeated_windows.groupBy(F.col("owner").alias("passage"))

    def extract_references(batch: pa.RecordBatch) -> Columns:
        rows = [
            (owner, segment.count(b" ") + 1, segment)
            for owner, text, offsets in batch_to_rows(
                batch, "passage", "text", "places"
            )
            for _, segment in _passages(
                text, [(offset, offset + 1) for offset in offsets], width
            )
        ]
        return rows_to_columns(rows, "owner", "n_words", "text")

    with_offsets = passages.join(
        by_owner.agg(F.collect_list("place").alias("places")), "passage"
    )
    return map_text_batches(
        with_offsets, extract_references, "owner long, n_words long, text string"
    )


def merge_ranges(ranges: Iterable[Iterable[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _compute_anchors(documents: DataFrame, width: int) -> DataFrame:
    """Return one row per range [`first`, `end`) of consecutive windows with the same `anchor`."""
    ngram_size = max(1, 2 * width // 5)

    def winnow_batch(batch: pa.RecordBatch) -> Columns:
        words = WordHashes.split(batch["text"])
        starts = words.window_starts(width)
        hashes = rolling_hashes(words.hashes, ngram_size)
        anchors = rolling_min(hashes, width - ngram_size + 1)[starts]
        row_indices = words.text_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        # If a range continues after its anchor slides out of the window, it has that anchor twice.
        anchor_repeats = (hashes[starts] == anchors) & ~is_boundary[1:]
        row_indices = row_indices[boundaries[:-1]]
        range_starts = starts[boundaries[:-1]] - words.bounds[row_indices]
        return {
            "anchor": anchors[boundaries[:-1]].view(np.int64),
            "occurrences": 1
            + reduce_segments(anchor_repeats, boundaries, np.maximum, np.int8),
            "row_hash": batch["row_hash"].take(row_indices),
            "first": range_starts,
            "end": range_starts + np.diff(boundaries),
        }

    schema = "anchor long, occurrences byte, row_hash long, first int, end int"
    return map_text_batches(documents.select("row_hash", "text"), winnow_batch, schema)


def _passages(
    text: str, window_ranges: Iterable[Iterable[int]], width: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the word offset and text of each passage covered by `window_ranges`."""
    words = text.encode().split()
    for range_start, range_end in merge_ranges(window_ranges):
        for start in range(range_start, range_end, PASSAGE_WINDOWS):
            yield start, b" ".join(
                words[start : min(start + PASSAGE_WINDOWS, range_end) + width - 1]
            )
