"""Test benchmark leak detection against an exhaustive edit distance search."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm.cgk import EditSearchConfig, find_closest_substring
from netcensus.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support.tables import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@settings(deadline=None, database=None, max_examples=500)
@given(SEQUENCES, SEQUENCES)
def test_closest_substring_matches_reference_levenshtein(pattern, text):
    def min_prefix_distance(suffix: list[int]) -> int:
        prev_row = list(range(len(suffix) + 1))
        for pattern_token in pattern:
            row = [prev_row[0] + 1]
            for j, text_token in enumerate(suffix):
                row.append(
                    min(
                        row[j] + 1,
                        prev_row[j + 1] + 1,
                        prev_row[j] + (pattern_token != text_token),
                    )
                )
            prev_row = row
        return min(prev_row)

    expected = min(
        (min_prefix_distance(text[start:]), start) for start in range(len(text))
    )
    assert find_closest_substring(pattern, text) == expected


def test_meets_recall_at_max_edit_distance_without_false_positives(spark):
    rng, config = random.Random(6), EditSearchConfig()
    items = [random_words(length, length) for length in range(5, 65)]
    sequences, expected = [], set()
    for doc_id in range(1500):
        item_id = doc_id % len(items)
        mutated = list(items[item_id])
        for _ in range(config.edits(len(mutated)) + (doc_id >= 1200)):
            position = rng.randrange(len(mutated))
            mutated[position : position + 1] = rng.choice(
                [[], ["edited"], ["added", mutated[position]]]
            )
        prefix, suffix = (
            random_words(rng.choice([0, 1, 30]), (doc_id, side)) for side in "ba"
        )
        sequences.append([*prefix, *mutated, *suffix])
        distance, start = find_closest_substring(items[item_id], sequences[-1])
        if distance <= config.edits(len(items[item_id])):
            expected.add((doc_id, item_id, distance, start))

    benchmark_df = create_small_dataframe(
        spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    actual = collect_sorted_rows(
        find_leaks(
            make_documents(spark, map(" ".join, sequences)), benchmark_df, config
        )
    )
    assert set(actual) <= expected and len(set(actual)) == len(actual)
    assert 1200 <= len(expected) < 1500 and len(actual) >= config.recall * len(expected)


def test_handles_edge_cases_long_items_and_chunked_benchmark(spark):
    question = "Which café, if any, isn't open on Sundays?"
    long_item = random_words(640, "item")
    items = [
        (1, question),
        (1, question),
        (2, " ".join(long_item)),
        (None, "天空为什么是蓝色的"),
    ]
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*items, (4, None), (5, ""), (6, "one")], ITEM_SCHEMA
        )
    )
    contaminated_rows = [
        (None, f"{random_text(200_000, 1)} WHICH CAFÉ (if any)\nisn’t open on sundays"),
        (-2, f"{question} {question}"),
        (-2, f"{question} {question}"),
        (-1, "问：天空为什么是蓝色的？" + " ".join(long_item[100:300])),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*contaminated_rows, *enumerate(EDGE_CASE_TEXTS)], DOCUMENT_SCHEMA
        )
    )
    assert collect_sorted_rows(find_leaks(docs_df, benchmark_df, part_bytes=1500)) == [
        (None, 1, 0, 200_000),
        *[(-2, 1, 0, 0)] * 2,
        (-1, None, 0, 1),
        (-1, 2, 0, 38),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, part_bytes=1500)
    assert (clean_df.columns, collect_sorted_rows(clean_df)) == (
        docs_df.columns,
        collect_sorted_rows(docs_df.filter("doc_id >= 0")),
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted_rows(docs_df)
