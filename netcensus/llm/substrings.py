"""Deduplicate substrings using matching statistics against suffix automata.

The reference holds one copy of all repeated text in the corpus, hash-partitioned into shards of
bounded size. Each passage is streamed through the suffix automaton of every shard it shares a
window with, and all maximal matches of at least the minimum length are removed.

The most frequently used automata are broadcast, so text shared by much of the corpus is matched
map-side and does not create a hot key. Because the reference grows with the corpus, the remaining
shards are shuffled only to the tasks that need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import (
    Columns,
    PickledValue,
    make_arrow_udf,
    ddl_to_arrow_schema,
    rows_to_columns,
    map_text_batches,
    batch_to_rows,
)
from netcensus.llm.repeats import (
    FINGERPRINT_COLUMNS,
    find_candidate_passages,
    merge_ranges,
    build_reference_texts,
    find_repeated_windows,
    fingerprint_windows,
)
from netcensus.llm.suffix_automaton import SuffixAutomaton
from netcensus.llm.tables import (
    ROW_KEY,
    null_safe_join,
    text_digest,
    select_documents,
    materialize_table,
    sanitize_text,
    row_as_struct,
)

_MATCH_SCHEMA = "digest binary, start long, end long"
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for distributing the reference across the cluster. They do not affect results.

    Attributes:
        shard_words: Mean number of words per shard.
        broadcast_shards: Maximum number of shards to broadcast, each at most twice `shard_words`.
        lane_passages: Approximate maximum number of passages per salt bucket (lane) of a shard.
    """

    shard_words: int = 25_000
    broadcast_shards: int = 8
    lane_passages: int = 1_000


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find and remove every sequence of `min_words` words that also occurs at another position.

    Words are delimited by ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document and across duplicate rows. Null text is treated as
    empty.

    Returns one row per row of `docs`: `doc_id`, the remaining `text` with its original whitespace,
    `n_words` before removal, `n_removed`, and the removed `spans` as zero-based, half-open word
    ranges.
    """
    documents = select_documents(docs)
    with_spans = null_safe_join(
        documents, _spans(documents, min_words, sharding), ROW_KEY, "left"
    )
    return _with_spans_removed(with_spans).select("doc_id", "cut.*")


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return `docs` with `text` deduplicated as in `find_repeated_spans`.

    Rows that lose all their words are dropped.
    """
    spans = _spans(select_documents(docs), min_words, sharding)
    with_spans = null_safe_join(
        select_documents(docs, row_as_struct()).drop("text"), spans, ROW_KEY, "left"
    )
    deduplicated = _with_spans_removed(
        with_spans.select("row", "row.text", "spans").withColumn(
            "text", sanitize_text()
        )
    )
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.text")).otherwise(
        F.col("row.text")
    )
    remaining = deduplicated.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    return remaining.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _spans(documents: DataFrame, width: int, sharding: ShardingConfig) -> DataFrame:
    """Return the matched `spans` of each document with at least one match. Spans may overlap."""
    if width < 1:
        raise ValueError("min_words must be positive")
    candidates = find_candidate_passages(documents, width)
    occurrences = materialize_table(
        candidates.select("*", text_digest()), "occurrences"
    )
    distinct_passages = occurrences.groupBy("digest", "text").agg(
        F.count("*").alias("copies")
    )
    passages = materialize_table(
        distinct_passages.withColumn("passage", F.monotonically_increasing_id()),
        "passages",
    )
    repeated_windows = materialize_table(
        find_repeated_windows(passages, width), "windows"
    )
    reference = materialize_table(
        build_reference_texts(passages, repeated_windows, width), "reference"
    )

    total_words = reference.agg(F.sum("n_words")).first()[0] or 1
    shard = F.pmod(
        F.xxhash64("owner"), math.ceil(total_words / sharding.shard_words)
    ).alias("shard")
    shared_windows = null_safe_join(
        fingerprint_windows(passages, width),
        repeated_windows.drop("place"),
        FINGERPRINT_COLUMNS,
    )
    routes = materialize_table(
        shared_windows.select("passage", shard).distinct(), "routes"
    )
    matches = _find_maximal_matches(
        passages, reference.select("*", shard), routes, width, sharding
    )

    document_matches = null_safe_join(occurrences.drop("text"), matches, ["digest"])
    spans = F.collect_set(F.expr("array(shift + start, shift + end)")).alias("spans")
    # Hint a sort-merge join: spans compress so well that file size underestimates broadcast size.
    return materialize_table(
        document_matches.groupBy(*ROW_KEY).agg(spans), "spans"
    ).hint("merge")


def _find_maximal_matches(
    passages: DataFrame,
    reference: DataFrame,
    routes: DataFrame,
    width: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the maximal matches of each passage against the shards that `routes` maps it to."""
    shard_sizes = reference.groupBy("shard").agg(F.sum("n_words").alias("n_words"))
    shard_stats = materialize_table(
        routes.groupBy("shard").count().join(shard_sizes, "shard"), "demand"
    )
    broadcastable = shard_stats.filter(F.col("n_words") <= 2 * sharding.shard_words)
    hot_shards = broadcastable.orderBy(F.desc("count"), "shard").limit(
        sharding.broadcast_shards
    )
    is_broadcast = F.col("shard").isin([row.shard for row in hot_shards.collect()])

    broadcast_groups = reference.filter(is_broadcast).groupBy("shard")
    pickled_automata = broadcast_groups.applyInArrow(
        _build_pickled_automaton, "shard long, automaton binary"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(
        {shard: PickledValue(bytes(automaton)) for shard, automaton in pickled_automata}
    )
    texts = passages.select("passage", "digest", "text")
    broadcast_matches = map_text_batches(
        routes.filter(is_broadcast).join(texts, "passage"),
        lambda batch: _match_passages(batch, automata.value, width),
        _MATCH_SCHEMA,
    )

    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def match_bucket(
        key: tuple, bucket_passages: pa.Table, shard: pa.Table
    ) -> pa.Table:
        return pa.table(
            _match_passages(
                bucket_passages, {key[0].as_py(): _build_automaton(shard)}, width
            ),
            schema,
        )

    salt_counts = shard_stats.filter(~is_broadcast).select(
        "shard", F.ceil(F.col("count") / sharding.lane_passages).alias("lanes")
    )
    salted_passages = null_safe_join(routes, salt_counts, ["shard"]).join(
        texts, "passage"
    )
    salted_passages = salted_passages.withColumn(
        "lane", F.expr("pmod(xxhash64(passage), lanes)")
    )
    replicated_shards = reference.join(salt_counts, "shard").selectExpr(
        "shard AS shard", "explode(sequence(0L, lanes - 1)) AS lane", "text"
    )
    cogrouped = salted_passages.groupBy("shard", "lane").cogroup(
        replicated_shards.groupBy("shard", "lane")
    )
    return broadcast_matches.unionByName(
        cogrouped.applyInArrow(match_bucket, _MATCH_SCHEMA)
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(text.encode().split() for text in shard["text"].to_pylist())


def _build_pickled_automaton(shard: pa.Table) -> pa.Table:
    automaton = cloudpickle.dumps(_build_automaton(shard))
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton]})


def _match_passages(
    passages: pa.RecordBatch | pa.Table,
    automata: Mapping[int, SuffixAutomaton],
    width: int,
) -> Columns:
    rows = [
        (digest, start, end)
        for shard, digest, text in batch_to_rows(passages, "shard", "digest", "text")
        for start, end in automata[shard].maximal_matches(text.encode().split(), width)
    ]
    return rows_to_columns(rows, "digest", "start", "end")


def _with_spans_removed(df: DataFrame) -> DataFrame:
    """Add the `cut` struct: `text` with its `spans` removed, word counts and the merged spans."""

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
        return (
            _remove_spans(text.as_py(), row_spans.as_py() or [])
            for text, row_spans in zip(texts, spans)
        )

    remove_spans_udf = make_arrow_udf(
        df.sparkSession, remove_batch_spans, f"struct<{_REMOVAL_RESULT_SCHEMA}>"
    )
    return df.withColumn("cut", remove_spans_udf("text", "spans"))


def _remove_spans(text: str, spans: list[list[int]]) -> tuple:
    """Remove each span and its trailing whitespace, or its leading whitespace if it ends the text."""
    data = text.encode()
    byte_values = np.frombuffer(b" " + data, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    merged_spans = [(start, end) for start, end in merge_ranges(spans)]
    segments, position = [], 0
    for start, end in merged_spans:
        is_last = end == len(word_starts)
        segment = data[position : word_starts[start]]
        segments.append(segment.rstrip() if is_last else segment)
        position = len(data) if is_last else word_starts[end]
    n_removed = sum(end - start for start, end in merged_spans)
    return (
        b"".join([*segments, data[position:]]),
        len(word_starts),
        n_removed,
        merged_spans,
    )
