"""Tests for substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm.substrings import (
    ShardingConfig,
    remove_repeated_spans,
    find_repeated_spans,
)
from netcensus.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    split,
    with_conflicting_columns,
    random_words,
)
from tests.support.tables import collect_sorted_rows

SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def brute_force_deduplicate(texts: list, ngram_size: int) -> list[tuple]:
    word_lists = [split(text) for text in texts]
    ngram_lists = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    results = []
    for doc_id, (words, ngrams) in enumerate(zip(word_lists, ngram_lists)):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(ngram_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append(
            (doc_id, remaining_words, len(words), len(removed_indices), removed_indices)
        )
    return results


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=3), SEQUENCES)
def test_matching_statistics(passages, text):
    reference = b"|".join(map(b"".join, passages))
    joined_text = b"".join(text)
    expected = [
        max(
            length
            for length in range(end + 1)
            if joined_text[end - length : end] in reference
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(SuffixAutomaton(passages).matching_statistics(text)) == expected


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (35, ShardingConfig()),
        (35, ShardingConfig(shard_words=300, broadcast_shards=2, lane_passages=5)),
        (6, ShardingConfig(shard_words=500, broadcast_shards=0)),
        (1, ShardingConfig()),
    ],
)
def test_repeated_spans_match_brute_force(spark, as_if_large, width, sharding):
    rng = random.Random(width)
    source_words = random_words(400, "source")

    def make_text_from_excerpts(seed: int) -> str:
        starts = [rng.randrange(400) for _ in range(3)]
        excerpts = [
            source_words[start : start + rng.randint(20, 60)] for start in starts
        ]
        return "\n".join(
            " ".join([*excerpt, *random_words(rng.randint(0, 9), seed)])
            for excerpt in excerpts
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *[make_text_from_excerpts(seed) for seed in range(6)],
        *[
            f"{random_text(9, i)}\t{random_text(50, 'hot')}  {random_text(9, -i)}"
            for i in range(1, 40)
        ],
        *[
            f"{side} {random_text(n, n)} {side}"
            for n in (34, 35, 36)
            for side in ("left", "right")
        ],
        *[" ".join([f"same{n}"] * n) for n in (35, 36, 300)],
        *[
            " ".join((random_words(period, "p") * 9)[: 35 + period])
            for period in (7, 20, 40)
        ],
        *[random_text(300, seed, vocabulary=2) for seed in range(4)],
        random_text(30_000, "long"),
        random_text(4100, "long").upper() + " " + random_text(4100, "long"),
    ]
    actual = collect_sorted_rows(
        find_repeated_spans(make_documents(spark, texts), width, sharding)
    )
    assert [
        (
            doc_id,
            split(text),
            n_words,
            n_removed,
            {i for span in spans for i in range(*span)},
        )
        for doc_id, text, n_words, n_removed, spans in actual
    ] == brute_force_deduplicate(texts, width)


def test_span_removal_preserves_whitespace_and_columns(spark):
    rows = [
        (1, " keep\tthis\na b c\n\nand  this "),
        (None, "start\n a  b\tc \n"),
        (3, "x y z"),
        (3, "x y z"),
        (3, " untouched\r\n"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    expected_rows = [(1, " keep\tthis\nand  this "), (None, "start"), *rows[-2:]]
    deduplicated_df = remove_repeated_spans(docs_df, min_words=3)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(
            create_small_dataframe(spark, expected_rows, DOCUMENT_SCHEMA)
        )
    )
