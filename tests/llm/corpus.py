"""Helpers for building small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.functions.columns import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " two  words\n",
    "no\u00a0break and\u2003wide\x1cspaces stay inside words",
    "Ünïcödé ÜNÏCÖDÉ 中文 \U0001f600 e\u0301 \x00 İ",
    "<|endoftext|> it's <s> 12345\n\n\n  <|startoftext|>x \n",
    "x" * 5000,
]

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "row row_hash kept digest spans cut words lines failed_rules host path ids vote _once"


def random_words(count: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: object, vocabulary: int = 5000) -> str:
    return " ".join(random_words(count, seed, vocabulary))


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS.split(), "dotted.name")}
    )
