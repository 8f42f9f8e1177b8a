"""Pack documents into training sequences with shortest-pack-first histogram packing.

See Krell et al., "Efficient sequence packing without cross-contamination". Only the length
histogram is collected to the driver, and its size depends on the sequence length, not the corpus
size. Each chunk is then assigned to a packing pattern by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcensus.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    rebatch_by_bytes,
    rows_to_columns,
    map_partitions_in_arrow,
    broadcast_with_code,
)
from netcensus.llm.encoder import BATCH_BYTES, TOKEN_DTYPE, Encoder
from netcensus.llm.tables import select_documents, materialize_table
from netcensus.operators.joins import LookupTable


class PackingPattern(NamedTuple):
    """A layout shared by `packs` sequences: chunk `lengths`, longest first, summing to `tokens`."""

    tokens: int
    lengths: tuple[int, ...]
    packs: int


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Assign every token of `docs` to exactly one sequence of at most `capacity` tokens.

    `eos_id` is appended to each document, so a null or empty text yields that single token. Token
    ids are split into chunks of `capacity` plus a remainder. Every row is packed, even if its id is
    null or duplicated.

    Returns one row per chunk: `doc_id`, `start` within the document, `length`, `ids` as
    little-endian 32-bit integers, `doc_tokens`, a zero-based `sequence_id` and the `offset` in that
    sequence. The placement of equal-length chunks depends on the input order.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunks = materialize_table(
        _tokenize_and_chunk(docs, tokenizer, capacity, eos_id), "pieces"
    )
    # One row per (length, task), regardless of how many chunks have that length.
    counts = chunks.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = LookupTable(
        counts.withColumn("shift", running_total - F.col("pieces")), ["length", "task"]
    )
    histogram = dict(
        rank_offsets.table.groupBy("length").agg(F.sum("pieces")).collect()
    )
    slots = _slots(docs.sparkSession, plan_patterns(histogram, capacity))

    ranked = rank_offsets.join(chunks).withColumn(
        "rank", F.col("shift") + F.col("rank_in_task")
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence, ready for a data loader.

    Returns `sequence_id`, `n_tokens` excluding padding, `ids` padded to `capacity`, and the
    `doc_ids` and `offsets` of the sequence's chunks, which are used to build attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.call_function(
            "rpad", ids, F.lit(capacity * TOKEN_DTYPE.itemsize), padding
        ).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest packs, creating new packs when none has room.

    Each length splits at most one pattern and creates at most two, regardless of the counts.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            tokens, lengths, packs = heapq.heappop(patterns)
            assigned = min(packs, remaining)
            heapq.heappush(
                patterns, PackingPattern(tokens + length, (*lengths, length), assigned)
            )
            if assigned < packs:
                heapq.heappush(
                    patterns, PackingPattern(tokens, lengths, packs - assigned)
                )
            remaining -= assigned
        max_per_pack = capacity // length
        for repeats, packs in (
            (max_per_pack, remaining // max_per_pack),
            (remaining % max_per_pack, 1),
        ):
            if repeats and packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(repeats * length, (length,) * repeats, packs),
                )
    return sorted(patterns, reverse=True)


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and chunk documents, ranking each chunk within its partition (`task`) and length."""
    encoder = broadcast_with_code(docs.sparkSession, Encoder.load(tokenizer))
    schema = (
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "task int, rank_in_task long"
    )
    column_names = ddl_to_arrow_schema(schema).names

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        length_counts = Counter()
        for batch in rebatch_by_bytes(batches, limit=BATCH_BYTES):
            ids, bounds = encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype(
                TOKEN_DTYPE, copy=False
            )
            documents = np.split(ids_with_eos, (bounds + np.arange(len(bounds)))[1:-1])
            rows = []
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), documents):
                for start in range(0, len(tokens), capacity):
                    chunk = tokens[start : start + capacity]
                    rank = length_counts[len(chunk)]
                    length_counts[len(chunk)] += 1
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(chunk),
                            chunk.tobytes(),
                            len(tokens),
                            partition_id,
                            rank,
                        )
                    )
            yield rows_to_columns(rows, *column_names)

    return map_partitions_in_arrow(
        select_documents(docs).select("doc_id", "text"), chunk_partition, schema
    )


def _slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return the rank range, first sequence id and first offset for each (pattern, length) pair."""
    schema = ddl_to_arrow_schema(
        "slot_length long, first_rank long, end_rank long, repeats long, "
        "first_sequence long, first_offset long"
    )
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.packs
            rows.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += repeats * length
        sequence_id += pattern.packs
    return spark.createDataFrame(pa.table(rows_to_columns(rows, *schema.names), schema))
