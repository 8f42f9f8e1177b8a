"""Detect documents that contain a benchmark item, either verbatim or with small edits.

The benchmark index is broadcast and documents are scanned against it, so document text is never
shuffled and a widely copied item cannot cause key skew. Large benchmarks are split into parts of
bounded size, which are searched separately.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import make_arrow_udf, slice_by_bytes, broadcast_with_code
from netcensus.llm.cgk import EditDistanceIndex, EditSearchConfig
from netcensus.llm.tables import (
    select_documents,
    materialize_table,
    sanitize_text,
    row_as_struct,
)
from netcensus.llm.words import WordHashes

PART_BYTES = 4 * 2**20

_LEAK_SCHEMA = "item_id long, distance long, position long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per row of `docs` and `benchmark` item (`item_id`, `text`) that it contains.

    The output has `doc_id`, `item_id`, the exact word-level edit `distance` to the closest span of
    the document, and the `position` of that span's first word (the earliest on a tie). Case and
    punctuation are ignored. Null and empty texts on either side never match, and benchmark rows
    are deduplicated. Each pass over `docs` covers about `part_bytes` of the benchmark.
    """
    documents = select_documents(docs)
    leak_dfs = [
        documents.select("doc_id", F.inline(search_udf(F.col("text"))))
        for search_udf in _build_search_udfs(benchmark, config, part_bytes)
    ]
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` finds no match."""
    for part_idx, search_udf in enumerate(
        _build_search_udfs(benchmark, config, part_bytes)
    ):
        if part_idx:
            # Materialize between passes so that each task holds only one part's index.
            docs = materialize_table(
                docs.select(row_as_struct()), "uncontaminated"
            ).select("row.*")
        docs = docs.filter(F.size(search_udf(sanitize_text())) == 0)
    return docs


def _build_search_udfs(
    benchmark: DataFrame, config: EditSearchConfig, part_bytes: int
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per benchmark part, each mapping a text to an array of its leaks."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    num_parts = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / part_bytes
    )
    for part_idx in range(num_parts):
        part_items = items.filter(
            f"text != '' AND pmod(xxhash64(item_id, text), {num_parts}) = {part_idx}"
        )
        yield _search(part_items, config)


def _search(items: DataFrame, config: EditSearchConfig) -> Callable[[Column], Column]:
    table = items.toArrow()
    index = EditDistanceIndex(WordHashes.folded(table["text"].combine_chunks()), config)
    broadcast_index = broadcast_with_code(
        items.sparkSession, (index, table["item_id"].to_pylist())
    )

    def find_batch_leaks(texts: pa.Array) -> list[list[tuple]]:
        worker_index, item_ids = broadcast_index.value
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for rows in slice_by_bytes(texts):
            for text_idx, item_idx, distance, position in worker_index.matches(
                WordHashes.folded(texts[rows])
            ):
                leaks[rows.start + text_idx].append(
                    (item_ids[item_idx], distance, position)
                )
        return leaks

    return make_arrow_udf(
        items.sparkSession, find_batch_leaks, f"array<struct<{_LEAK_SCHEMA}>>"
    )
