"""Tests for token counts against the reference tokenizers, and for sequence packing round trips."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm import encoder
from netcensus.llm.encoder import TOKEN_DTYPE, Encoder, get_tokenizer_path
from netcensus.llm.packing import assemble_sequences, pack_documents, plan_patterns
from netcensus.llm.token_counts import count_tokens
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
)
from tests.support.tables import collect_sorted_rows

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\u00a0\u180e\u2003\u2028\u3000\u0301\ufeff\x00aeésΣİ'.!1中▁я",
    *"the 's 'll <|endoftext|> <|startoftext|> <s> </s> <| \U0001f600".split(),
]


@cache
def library(path: str):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(["ignored", *texts])[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoder, "_MEMORY_BYTES", 100_000)
    path = get_tokenizer_path(name)
    rng = random.Random(1)
    text_encoder = Encoder.load(path)
    assert " " in text_encoder.separators
    for _ in range(6):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(2000)
        ]
        expected = [library(path)(text) for text in texts]
        assert encode_texts(text_encoder, texts) == expected
        assert text_encoder.count(pa.array(texts)).tolist() == [
            len(ids) for ids in expected
        ]
    assert encode_texts(text_encoder, ["", ""]) == [[], []]


def test_does_not_split_text_when_tokens_span_words(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    config["added_tokens"] = []
    config["model"] |= {"vocab": {"o": 0, "Ġ": 1, "oĠ": 2, "a": 3}, "merges": ["o Ġ"]}
    (tmp_path / "spanning.json").write_text(json.dumps(config))
    assert encode_texts(Encoder.load(f"{tmp_path}/spanning.json"), ["o o o"]) == [
        [2, 2, 0]
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_match_reference_tokenizer(spark, name):
    path = get_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c d", random_text(400_000, 1), "end"]
    sizes = [
        (len((text or "").encode()), len(library(path)(text or ""))) for text in texts
    ]
    expected = [
        (i, n_bytes, n_tokens, n_tokens > 3)
        for i, (n_bytes, n_tokens) in enumerate(sizes)
    ]
    assert (
        collect_sorted_rows(count_tokens(make_documents(spark, texts), path, limit=3))
        == expected
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_patterns_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 20:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    planned_packs = [
        p.lengths for p in plan_patterns(histogram, 20) for _ in range(p.packs)
    ]
    assert sorted(map(sum, planned_packs)) == sorted(pack_sizes)
    assert (
        Counter(length for lengths in planned_packs for length in lengths) == histogram
    )


def test_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    assert len(plan_patterns(histogram, 1024)) <= 3 * 1024


@pytest.mark.parametrize("large", [False, True])
def test_packing_round_trip_restores_documents(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    path = get_tokenizer_path("byte_bpe_50k.json")
    rng = random.Random(2)
    texts = [random_text(rng.randint(1, 60), seed) for seed in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["the same"] * 200,
        " a" * 63,
        " a" * 64,
        random_text(5000, "long"),
    ]
    chunks_df = pack_documents(
        make_documents(spark, texts).repartition(5, "doc_id"), path, capacity=64
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, 64, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    ids_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in chunks_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        assert chunk.doc_tokens == len(library(path)(texts[chunk.doc_id] or "")) + 1
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, TOKEN_DTYPE)
        ids_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert ids_by_doc == {
        i: [*library(path)(text or ""), 0] for i, text in enumerate(texts)
    }

    for sequence_id, sequence in sequences.items():
        offsets, lengths = zip(*sorted(spans_by_sequence[sequence_id]))
        assert [*offsets, sequence.n_tokens] == list(accumulate(lengths, initial=0))
        padding = np.frombuffer(sequence.ids, TOKEN_DTYPE)[sequence.n_tokens :].tolist()
        assert sequence.n_tokens <= 64 and padding == [7] * (64 - sequence.n_tokens)
    assert sum(row.n_tokens for row in sequences.values()) > 0.99 * 64 * len(sequences)


def test_task_retry_does_not_assign_duplicate_slots(spark, configure):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    docs_df = spark.range(200, numPartitions=2).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    path = get_tokenizer_path("byte_bpe_50k.json")
    chunks_df = pack_documents(
        docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema), path, capacity=4
    )
    assert collect_sorted_rows(chunks_df.select("doc_id")) == collect_sorted_rows(
        docs_df.select("doc_id")
    )
    assert collect_sorted_rows(chunks_df.select("sequence_id", "offset")) == list(
        product(range(100), (0, 2))
    )


def test_keeps_rows_with_null_or_duplicate_ids(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs_df = create_small_dataframe(
        spark, [(None, "a"), (1, "a b"), (1, "a b")], DOCUMENT_SCHEMA
    )
    assert collect_sorted_rows(count_tokens(docs_df, path)) == [
        (None, 1, 1, False),
        *[(1, 3, 2, False)] * 2,
    ]
    chunks_df = pack_documents(docs_df, path).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert collect_sorted_rows(chunks_df) == [
        (None, 2, 0, 6),
        (1, 3, 0, 0),
        (1, 3, 0, 3),
    ]
