"""Tests for license detection, using hand-written cases and a sliding-window reference."""

from __future__ import annotations

import random

import pytest

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm.license_templates import TEMPLATES, LicenseTemplate
from netcensus.llm.licenses import scan_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    random_words,
)
from tests.support.tables import collect_sorted_rows


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


def test_every_template_is_its_own_best_match(spark):
    texts = [
        f"{random_text(i, i)}\n// {t.text.upper()}\n{random_text(9, i)}"
        for i, t in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(make_documents(spark, texts)).drop("position", "licenses")
    assert collect_sorted_rows(result_df) == [
        (i, t.license, t.terms, 1.0) for i, t in enumerate(TEMPLATES)
    ]


def test_handles_edge_cases_and_near_misses(spark):
    multi_license_text = (
        f"All rights reserved. {random_text(50_000, 1)} Released under the MIT License."
    )
    unmatched_texts = [
        *EDGE_CASE_TEXTS,
        "all rights are reserved",
        "GNU General Public License, version 1",
    ]
    rows = [
        (None, multi_license_text),
        (-1, "CC BY-NC 4.0"),
        (-1, "CC BY-NC 4.0"),
        *enumerate(unmatched_texts),
    ]
    assert collect_sorted_rows(
        scan_licenses(create_small_dataframe(spark, rows, DOCUMENT_SCHEMA))
    ) == [
        (
            None,
            "MIT",
            "permissive",
            1.0,
            50_004,
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        *[(-1, "CC-BY-NC-4.0", "non_commercial", 1.0, 0, ["CC-BY-NC-4.0"])] * 2,
        *[(i, None, None, None, None, []) for i in range(len(unmatched_texts))],
    ]


def test_banding_finds_all_sliding_window_matches(spark, as_if_large):
    rng = random.Random(4)
    notices = {
        f"L{length}": random_words(length, length)
        for length in (3, 7, 12, 28, 53, 120, 300)
    }
    word_lists = []
    for seed in range(300):
        notice = list(rng.choice(list(notices.values())))
        for _ in range(rng.randint(0, len(notice) // 7)):
            index = rng.randrange(len(notice))
            notice[index : index + rng.randint(0, 1)] = ["edited"] * rng.randint(0, 2)
        word_lists.append(
            [
                *random_words(rng.randint(0, 99), (seed, 0)),
                *notice,
                *random_words(9, (seed, 1)),
            ]
        )

    def find_window_matches(words: list[str], window_factor: float) -> set[str]:
        return {
            name
            for name, notice in notices.items()
            for start in range(len(words) if shingles(notice) & shingles(words) else 0)
            if 5
            * len(
                shingles(notice)
                & shingles(words[start:][: int(len(notice) * window_factor)])
            )
            >= 4 * len(shingles(notice))
        }

    templates = [
        LicenseTemplate(name, "made_up", " ".join(notice))
        for name, notice in notices.items()
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents(spark, map(" ".join, word_lists)), templates)
    )
    for words, (*_, licenses) in zip(word_lists, actual, strict=True):
        assert (
            find_window_matches(words, 1.15)
            <= set(licenses)
            <= find_window_matches(words, 1000)
        )
    assert 100 < sum(bool(row[-1]) for row in actual) < 300


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(Exception, match="3 words or more"):
        scan_licenses(
            make_documents(spark, ["text"]),
            [LicenseTemplate("X", "made_up", "two words")],
        )
