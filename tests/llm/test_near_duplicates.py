"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm.minhash import MINHASH_DTYPE, MinHash
from netcensus.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from netcensus.llm.stars import find_connected_components
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support.settings import LARGE_SCALE_CONF
from tests.support.tables import collect_sorted_rows


def brute_force_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_near_duplicates(texts: list, shingle_size: int) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    labels = brute_force_components(range(len(texts)), edges)
    return [
        (i, len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_variants(count: int, length: int, max_edits: int, seed: int) -> list[str]:
    """Generate copies of one text, edited enough that only some pairs are near-duplicates."""
    rng, variants = random.Random(seed), []
    for _ in range(count):
        words = random_words(length, seed)
        for index in rng.sample(range(0, length, 8), rng.randint(0, max_edits)):
            words[index] = "edited"
        variants.append(" ".join(words))
    return variants


@pytest.mark.parametrize(("width", "block_shingles"), [(4, 100_000), (5, 1500)])
def test_groups_match_brute_force(spark, as_if_large, width, block_shingles):
    chain_words = random_words(700, "chain")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_variants(150, 110, 7, seed=1),
        *make_variants(30, 40, 3, seed=2),
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 500, 20)],
        *[random_text(60, "copied")] * 100,
        *[f"{random_text(40, 'banner')} {random_text(15, i)}" for i in range(40)],
        random_text(60_000, "long"),
        random_text(55_000, "long"),
    ]
    random.Random(3).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), MinHash(width), block_shingles
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(texts, width)


def test_finds_duplicate_pairs_when_no_pivot_matches(spark):
    # With one MinHash value per band, each bucket's pivot is the single-word text with that hash.
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [*vocabulary, *[" ".join(rng.sample(vocabulary, 31)) for _ in range(200)]]
    minhash = MinHash(shingle_words=1, band_rows=1)
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            make_documents(spark, texts), minhash, block_shingles=2000
        )
    )
    assert actual == brute_force_near_duplicates(texts, 1)
    assert 10 < sum(not is_kept for *_, is_kept in actual) < 100


def test_jaccard_threshold_is_inclusive_and_exact(spark):
    texts = [
        random_text(length + 4, seed)
        for seed in range(150)
        for length in (100, 80 - seed % 2)
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(make_documents(spark, texts))
    )
    assert [is_kept for *_, is_kept in actual] == [True, False, True, True] * 75


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_handles_null_and_duplicate_ids(spark, configure, settings):
    configure(settings)
    text = random_text(30, 1)
    other_text = random_text(30, 2)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (5, text.upper()),
        (7, None),
        (8, other_text),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs_df.filter("doc_id IS DISTINCT FROM 5").distinct()
    )


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        random_text(length, seed, 10**9) for seed in range(200) for length in (100, 80)
    ]
    signatures = np.frombuffer(
        b"".join(minhash.sketch(pa.array(texts))[1]), MINHASH_DTYPE
    )
    first, second = signatures.reshape(200, 2, -1).transpose(1, 0, 2)
    agreement = (first == second).sum(axis=1)
    assert agreement.mean() / minhash.size == pytest.approx(0.8, abs=0.01)
    assert agreement.var() == pytest.approx(minhash.size * 0.8 * 0.2, rel=0.3)
    assert 0.6 * minhash.size < minhash.least_agreement() < agreement.min()
    assert (1 - 0.8**minhash.band_rows) ** minhash.bands <= minhash.miss_rate


def test_distinct_single_shingle_texts_have_no_band_collisions():
    minhash = MinHash()
    texts = [f"w{i}" for i in range(3000)]
    band_bytes = minhash.band_rows * MINHASH_DTYPE.itemsize
    assert (
        len(
            {signature[:band_bytes] for signature in minhash.sketch(pa.array(texts))[1]}
        )
        == 3000
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(5)
    path_nodes = rng.sample(range(-100, 100), 200)
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ]
    edges = [
        *pairwise(path_nodes),
        *[(400, leaf) for leaf in range(200, 400)],
        *random_edges,
    ]
    labels = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        create_small_dataframe(spark, [*edges, (1, None), (900, 900)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )
