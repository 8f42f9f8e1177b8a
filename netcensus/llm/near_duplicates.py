"""Near-duplicate detection with MinHash LSH, verified against the exact shingle sets.

Exact duplicates are merged first. Texts that share an LSH bucket are then compared in two passes,
neither of which enumerates all pairs in a bucket:

1. Each text is compared with the pivot (smallest id) of each of its buckets. This connects most
   groups in linear time.
2. In buckets that still span several components, texts outside the largest component are compared
   with all others. Only signatures are shuffled at first, which filters out texts that merely
   share a passage.

Every pair in a bucket is therefore either compared or already connected. Comparisons run in tiles
of bounded size, and each tile returns a spanning forest of its matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    rebatch_by_bytes,
    rows_to_columns,
    map_partitions_in_arrow,
    map_text_batches,
    batch_to_rows,
)
from netcensus.llm.minhash import MINHASH_DTYPE, MinHash
from netcensus.llm.stars import find_connected_components
from netcensus.llm.tables import (
    ROW_KEY,
    null_safe_join,
    text_digest,
    select_documents,
    materialize_table,
    row_as_struct,
)
from netcensus.operators.joins import LookupTable

BLOCK_SHINGLES = 100_000

# When sizing blocks, a text's weight is its shingle count plus this overhead for its signature.
_SIGNATURE_WEIGHT = 100
_ROWS_PER_BATCH = 100_000
_TILE_KEY = ("circle", "band", "low", "high")


def find_near_duplicate_groups(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs_df`.

    `component_id` is the smallest id in the row's connected component, and that document is `kept`.
    Texts that are null or have no words match nothing. Rows with a null id also match nothing; they
    have a null component and are kept. Duplicate rows get identical results, and different texts
    that share an id may be treated as connected. `block_shingles` sets the size of each side of a
    tile and does not affect the result.
    """
    groups_df = _groups(select_documents(docs_df), minhash, block_shingles)
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, deduplicated by id and text."""
    groups_df = _groups(select_documents(docs_df), minhash, BLOCK_SHINGLES)
    # Wrap the join key in a struct so that null ids also match.
    key = F.struct(*ROW_KEY).alias("key")
    key_counts_df = groups_df.groupBy(key, "kept").agg(F.count("*").alias("copies"))
    duplicates_lookup = LookupTable(
        key_counts_df.filter("NOT kept OR copies > 1").drop("copies"), ["key"]
    )
    flagged_df = duplicates_lookup.join(
        select_documents(docs_df, row_as_struct()).select(key, "row"), "left"
    )
    deduplicated_df = flagged_df.filter("kept IS NULL")
    if not duplicates_lookup.table.filter("kept").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("kept").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _groups(
    documents_df: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    texts_df = documents_df.select("*", text_digest())
    signatures_df = materialize_table(
        _compute_signatures(texts_df, minhash), "sketches"
    )
    nodes_df = materialize_table(
        signatures_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(
            "digest",
            "signature",
            (F.col("n_shingles") + _SIGNATURE_WEIGHT).alias("weight"),
        )
        .agg(F.min("doc_id").alias("node")),
        "originals",
    )
    members_df = materialize_table(_get_bucket_members(nodes_df, minhash), "buckets")
    candidates_df = null_safe_join(
        nodes_df, members_df.select("node").distinct(), ["node"]
    )
    with_text_df = null_safe_join(
        texts_df.withColumnRenamed("doc_id", "node"), candidates_df, ["node", "digest"]
    )
    candidate_texts_df = materialize_table(
        with_text_df.select("node", "signature", "text").distinct(), "candidates"
    )

    def find_edges(entries_df: DataFrame) -> DataFrame:
        tiles_df = _assign_tiles(
            materialize_table(entries_df, "entries"), block_shingles
        )
        return _verify_links(
            null_safe_join(tiles_df, candidate_texts_df, ["node"]), minhash
        )

    labels_df = find_connected_components(find_edges(_group_by_pivot(members_df)))
    unresolved_df = materialize_table(
        _find_unresolved_buckets(members_df, labels_df), "unsettled"
    )
    similar_df = _filter_by_signature(
        unresolved_df, candidate_texts_df.drop("text"), minhash, block_shingles
    )
    labels_df = find_connected_components(find_edges(similar_df).union(labels_df))

    components_df = _with_component(nodes_df, labels_df).select("digest", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return null_safe_join(signatures_df, components_df, ["digest"], "left").select(
        *ROW_KEY,
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_signatures(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_counts, signatures = minhash.sketch(batch["text"])
        key_columns = {name: batch[name] for name in (*ROW_KEY, "digest")}
        return {**key_columns, "n_shingles": shingle_counts, "signature": signatures}

    schema = (
        "doc_id long, row_hash long, digest binary, n_shingles long, signature binary"
    )
    return map_text_batches(texts_df, sketch_batch, schema)


def _get_bucket_members(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes of each multi-node `bucket`, with its `band` and `pivot` (smallest node)."""
    band_bytes = minhash.band_rows * MINHASH_DTYPE.itemsize
    banded_df = nodes_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members_df = banded_df.select(bucket.alias("bucket"), "band", "node", "weight")
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return null_safe_join(
        members_df, buckets_df.filter("size > 1").drop("size"), ["bucket"]
    )


def _with_component(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    labelled_df = null_safe_join(nodes_df, labels_df, ["node"], "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def _group_by_pivot(members_df: DataFrame) -> DataFrame:
    """Build one comparison group (`circle`) per pivot from the members of all its buckets.

    The pivot is the group's only `probe`.
    """
    return members_df.selectExpr(
        "pivot AS circle",
        "int(NULL) AS band",
        "node",
        "weight",
        "node AS component",
        "node = pivot AS probe",
    ).distinct()


def _find_unresolved_buckets(members_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build one comparison group (`circle`) per bucket that spans several components.

    Every node outside the largest component is a `probe`. The pivot is excluded because it has
    already been compared with the whole bucket.
    """
    labelled_df = _with_component(members_df.filter("node != pivot"), labels_df)
    component_weights_df = labelled_df.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets_df = component_weights_df.groupBy("bucket").agg(
        F.expr("max(struct(weight, component)).component AS largest"),
        F.count("*").alias("parts"),
    )
    return null_safe_join(
        labelled_df, buckets_df.filter("parts > 1"), ["bucket"]
    ).selectExpr(
        "bucket AS circle",
        "band",
        "node",
        "weight",
        "component",
        "component != largest AS probe",
    )


def _assign_tiles(entries_df: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each entry to the tiles where it is compared with the probes of its group.

    A large group (`circle`) is hash-partitioned into blocks, with probe blocks numbered first. Tile
    (`low`, `high`) pairs a probe block with itself or a later block. A small group uses the single
    tile (0, 0).
    """

    def num_blocks_expr(condition: str) -> str:
        blocks_by_weight = f"ceil(sum(if({condition}, weight, 0)) / {block_shingles})"
        return f"least({blocks_by_weight}, count_if({condition}))"

    large_groups_df = (
        entries_df.groupBy("circle")
        .agg(
            F.expr(f"{num_blocks_expr('probe')} AS probe_blocks"),
            F.expr(f"{num_blocks_expr('NOT probe')} AS other_blocks"),
        )
        .filter("probe_blocks + other_blocks > 2")
    )
    block = """coalesce(if(probe, pmod(xxhash64(node), probe_blocks),
                           probe_blocks + pmod(xxhash64(node), other_blocks)), 0)"""
    last_partner = "coalesce(probe_blocks + if(probe, other_blocks, 0) - 1, 0)"
    return (
        null_safe_join(entries_df, large_groups_df, ["circle"], "left")
        .selectExpr(
            "*",
            f"{block} AS block",
            f"explode(sequence(0L, {last_partner})) AS partner",
        )
        .selectExpr(
            "circle",
            "band",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "node",
            "component",
            "probe AND block <= partner AS asks",
            "block >= partner AS answers",
        )
    )


def _filter_by_signature(
    entries_df: DataFrame,
    signatures_df: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Keep the entries that may have a match in their group, based on signatures alone."""
    min_matches = minhash.least_agreement()

    def filter_tile(tile: Columns) -> Iterator[tuple[int, int]]:
        components = np.array(tile["component"])
        similar_indices = set()
        for probe, candidates in _find_similar_signatures(
            tile, components, minhash.bands, min_matches
        ):
            similar_indices.update([probe, *candidates])
        return (
            (tile["circle"][index], tile["node"][index]) for index in similar_indices
        )

    tiles_df = _assign_tiles(
        entries_df.withColumn("weight", F.lit(_SIGNATURE_WEIGHT)), block_shingles
    )
    with_signature_df = null_safe_join(tiles_df, signatures_df, ["node"])
    similar_df = _map_tiles(
        with_signature_df, filter_tile, "circle long, node long", "signature"
    )
    return null_safe_join(entries_df, similar_df.distinct(), ["circle", "node"])


def _verify_links(tiles_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges (`a`, `b`) that form a spanning forest of the verified matches in each tile."""
    min_matches = minhash.least_agreement()

    def verify_tile(tile: Columns) -> Iterator[tuple[int, int]]:
        get_shingles = cache(lambda index: minhash.shingles(tile["text"][index]))
        components = np.array(tile["component"])
        for probe, candidates in _find_similar_signatures(
            tile, components, minhash.bands, min_matches
        ):
            for candidate in candidates:
                is_disconnected = components[candidate] != components[probe]
                if is_disconnected and minhash.links(
                    get_shingles(probe), get_shingles(candidate)
                ):
                    components[components == components[candidate]] = components[probe]
                    yield tile["component"][probe], tile["component"][candidate]

    return _map_tiles(tiles_df, verify_tile, "a long, b long", "text")


def _map_tiles(
    tiles_df: DataFrame,
    compare_fn: Callable[[Columns], Iterable[tuple]],
    schema: str,
    widest_col: str,
) -> DataFrame:
    """Apply `compare_fn` to each tile, sizing input batches by the bytes in `widest_col`."""
    input_cols = tiles_df.columns
    output_cols = ddl_to_arrow_schema(schema).names
    get_tile_key = itemgetter(*map(input_cols.index, _TILE_KEY))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, widest_col)
            for row in batch_to_rows(batch, *input_cols)
        )
        tiles = (
            rows_to_columns(list(tile_rows), *input_cols)
            for _, tile_rows in groupby(rows, get_tile_key)
        )
        output_rows = chain.from_iterable(map(compare_fn, tiles))
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield rows_to_columns(chunk, *output_cols)

    return map_partitions_in_arrow(
        tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
        process_partition,
        schema,
    )


def _find_similar_signatures(
    tile: Columns, components: np.ndarray, num_bands: int, min_matches: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the index of each probe (`asks`) with the indices of its candidate matches.

    Candidates are rows flagged `answers` that are in another component and have a similar
    signature. The caller may merge `components` in place between yields to skip later comparisons.
    """
    flat_signatures = np.frombuffer(b"".join(tile["signature"]), MINHASH_DTYPE)
    signatures = flat_signatures.reshape(len(components), num_bands, -1)
    band = tile["band"][0]
    is_eligible = np.array(tile["answers"])
    for probe in np.flatnonzero(tile["asks"]).tolist():
        is_eligible[probe] = False
        candidates = np.flatnonzero(is_eligible & (components != components[probe]))
        hash_matches = signatures[candidates] == signatures[probe]
        is_similar = np.count_nonzero(hash_matches, axis=(1, 2)) >= min_matches
        candidates = candidates[is_similar]
        if band is not None:
            # A pair that shares several buckets is compared only in its first matching band.
            candidates = candidates[
                hash_matches[is_similar].all(axis=2).argmax(axis=1) == band
            ]
        if len(candidates):
            yield probe, candidates.tolist()
