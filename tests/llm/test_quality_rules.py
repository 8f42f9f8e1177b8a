"""Tests for the rule ledger against pure-Python metrics, and for policies on hand-written cases."""

from __future__ import annotations

from collections import Counter

import pytest

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm import quality_rules as rules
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

VALID_TEXT = random_text(60, 1) + "."

# Synthetic low-quality texts, mapped to the rules each one fails.
FAILED_RULES_BY_TEXT = {
    random_text(49, 1) + ".": {"too_few_words"},
    " ".join(random_words(30, 1) * 2) + ".": {"repeated_phrases"},
    VALID_TEXT.replace(" ", "$ "): {"many_symbols"},
    VALID_TEXT.replace("w", "SHOUTING"): {"mostly_capitals"},
    VALID_TEXT.replace(" ", " | "): {"many_symbols", "letterless_words"},
    VALID_TEXT.replace("w", "w" * 20): {"odd_word_length"},
    "\n".join(f"• {random_text(9, i)}." for i in range(6)): {"mostly_bullets"},
    f"{VALID_TEXT}.. \r\n{random_text(9, 2)}…": {"trailing_ellipses"},
    f"{VALID_TEXT}\nAgain.\nAgain.\nAgain.": {"repeated_lines"},
    random_text(60, 1): {"unfinished_lines"},
    random_text(100_001, 1) + ".": {"too_many_words"},
}


def expected_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return rules.build_ledger(
        make_documents(spark, [VALID_TEXT, *FAILED_RULES_BY_TEXT])
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a\n\n \na\na \na\r\n#*$%&|<>",
        "a b c d a b c",
    ]
    texts += [
        random_text(40, seed, vocabulary=4).replace("w0 ", "w0\n") for seed in range(50)
    ]
    # Include enough trigrams to cause 32-bit hash collisions.
    texts.append(random_text(300_000, 1, vocabulary=300))
    metrics_df = rules.build_ledger(make_documents(spark, texts)).select(
        "doc_id", *rules.METRIC_COLUMNS[:5]
    )
    assert collect_sorted_rows(metrics_df) == [
        (i, *expected_metrics(text)) for i, text in enumerate(texts)
    ]


def test_bitmask_encodes_failed_rules(ledger):
    masks = [
        mask for _, mask in collect_sorted_rows(ledger.select("doc_id", "failed_rules"))
    ]
    failed_rules = [
        {rule.name for rule in rules.RULES if mask >> rule.bit & 1} for mask in masks
    ]
    assert failed_rules == [set(), *FAILED_RULES_BY_TEXT.values()]


def test_policies_filter_same_ledger_differently(ledger):
    def get_accepted_ids(policy: rules.QualityPolicy) -> list[int]:
        return [
            row[0]
            for row in collect_sorted_rows(
                rules.apply_policy(ledger, policy).filter("kept")
            )
        ]

    assert get_accepted_ids(rules.BASE_POLICY) == [0, *range(3, 12)]
    assert get_accepted_ids(rules.STANDARD_POLICY) == [0, 9, 10, 11]
    assert get_accepted_ids(rules.STRICT_POLICY) == [0]


def test_computes_rule_ablations(ledger):
    ablations = {
        row.rule: row[3:]
        for row in rules.compute_rule_ablations(ledger, rules.STANDARD_POLICY).collect()
    }
    assert len(ablations) == 8
    assert ablations["too_few_words"] == (1, 1, 49, 0)
    assert ablations["many_symbols"] == (2, 1, 60, 1 << 4)
    assert ablations["letterless_words"] == (1, 0, 0, 1 << 2)


def test_raises_when_ledger_is_missing_policy_rules(spark, tmp_path):
    base_ledger_df = rules.build_ledger(
        make_documents(spark, [VALID_TEXT]),
        rules.BASE_POLICY.rules,
        f"{tmp_path}/ledger",
    )
    assert rules.apply_policy(base_ledger_df, rules.BASE_POLICY).first().kept
    with pytest.raises(Exception, match="without a rule of policy standard-1"):
        rules.apply_policy(base_ledger_df, rules.STANDARD_POLICY).collect()


def test_drop_rejected_returns_valid_rows_unchanged(spark):
    rows = [(None, VALID_TEXT), (1, VALID_TEXT), (1, VALID_TEXT), (2, None), (3, "")]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    valid_df = rules.drop_rejected(docs_df)
    assert (valid_df.columns, collect_sorted_rows(valid_df)) == (
        docs_df.columns,
        collect_sorted_rows(docs_df)[:3],
    )
