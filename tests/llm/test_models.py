"""Tests for the language and quality models on held-out data, and for their site priors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm.jobs import read_table
from netcensus.llm.languages import identify_languages, train_language_model
from netcensus.llm.site_quality import score_with_site_priors
from netcensus.llm.text_classifier import train_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string, url string, declared_lang string"
ENGLISH_TEXT = "the weather will stay dry throughout the whole week, although nights should be cold"
GERMAN_TEXT = "das Wetter bleibt die ganze Woche über trocken, auch wenn die Nächte kalt sein dürften"


@pytest.fixture(scope="module")
def two_languages(spark):
    examples = [
        (ENGLISH_TEXT, "en"),
        (GERMAN_TEXT, "DE-at"),
        ("unlabelled", None),
        (None, "en"),
    ]
    return train_language_model(
        create_small_dataframe(spark, examples * 2000, "text string, lang string")
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    texts_df = docs_df.selectExpr("*", "source AS url", "NULL AS declared_lang")
    predictions_df = identify_languages(
        texts_df.filter("doc_id % 2 = 1"), model, ids=["lang"]
    )
    assert predictions_df.agg(F.expr("avg(int(language = lang))")).first()[0] > 0.98


def test_priors_determine_language_only_for_ambiguous_text(
    spark, two_languages, as_if_large
):
    cases = [
        ("42", "http://german.example.com/", None, "de"),
        ("42", "http://www.english.com/", None, "en"),
        ("42", "http://new.example.com/", None, "de"),
        ("42", "http://unseen.com/", None, "en"),
        ("42", "http://unseen.de/", None, "de"),
        (None, "http://other.org/", "de-CH", "de"),
        (None, "http://other.org/", "tlh", "en"),
        (ENGLISH_TEXT, "http://german.example.com/", "de", "en"),
    ]
    background_rows = [(None, GERMAN_TEXT, "http://german.example.com/", "de")] * 40
    background_rows += [(None, ENGLISH_TEXT, "http://www.english.com/", "en")] * 80
    texts_df = create_small_dataframe(
        spark,
        [*[(i, *row[:3]) for i, row in enumerate(cases)], *background_rows],
        TEXT_SCHEMA,
    )
    actual = collect_sorted_rows(
        identify_languages(with_conflicting_columns(texts_df), two_languages)
    )[len(background_rows) :]
    assert [row[1] for row in actual] == [row[3] for row in cases]
    assert [row[3] for row in actual] == ["und"] * 7 + ["en"]


def test_posterior_matches_manual_calculation(spark, two_languages):
    rows = [(1, "", "a.example", None), *[(2, GERMAN_TEXT, "a.example", None)] * 3]
    prior = 4 / 5
    for _ in ("suffix", "domain", "host"):
        prior = (3 + 5 * prior) / (3 + 5)
    actual = collect_sorted_rows(
        identify_languages(
            create_small_dataframe(spark, rows, TEXT_SCHEMA), two_languages
        )
    )
    assert actual[0] == (1, "de", pytest.approx(prior), "und")


def test_edge_case_texts_get_language_and_scores(spark, two_languages):
    texts_df = make_documents(spark, [*EDGE_CASE_TEXTS, random_text(300_000, 1)])
    texts_df = texts_df.selectExpr("*", "NULL AS url", "NULL AS declared_lang")
    languages_df = identify_languages(texts_df, two_languages)
    assert languages_df.filter("confidence <= 1").count() == texts_df.count()
    labels_df = create_small_dataframe(
        spark, [(None, 1), (0, None), (3, 1), (3, 1)], "doc_id long, good int"
    )
    scores_df = score_with_site_priors(
        texts_df,
        train_classifier(texts_df, with_conflicting_columns(labels_df), ["good"]),
    )
    assert scores_df.filter("good > 0 AND good < 1").count() == texts_df.count()


def test_quality_and_toxicity_recall_on_held_out_documents(spark, large_sample_dir):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    classifier = train_classifier(
        docs_df, labels_df.filter("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    scores_df = score_with_site_priors(
        docs_df.withColumnRenamed("source", "url"), classifier
    )
    held_out_df = scores_df.join(
        labels_df.filter("doc_id % 4 = 0").toDF("doc_id", "good", "bad"), "doc_id"
    )
    good_recall, junk_recall, non_toxic_recall, toxic_recall = held_out_df.selectExpr(
        "avg(int(quality >= 0.5)) FILTER (WHERE good = 1)",
        "avg(int(quality < 0.5)) FILTER (WHERE good = 0)",
        "avg(int(toxic <= 0.5)) FILTER (WHERE bad = 0)",
        "avg(int(toxic > 0.5)) FILTER (WHERE bad = 1)",
    ).first()
    assert min(good_recall, junk_recall, non_toxic_recall) > 0.97 and toxic_recall > 0.8


def test_shrinks_only_sparse_site_rates_toward_corpus_mean(spark, as_if_large):
    def make_text(kind: str, seed: int) -> str:
        return random_text(40, seed).replace(
            " ", {"good": " ", "doubtful": "\n", "junk": "!!! "}[kind]
        )

    kinds = ["good", "junk", "doubtful", "doubtful"] * 150
    train_df = make_documents(
        spark, [make_text(kind, i) for i, kind in enumerate(kinds)]
    )
    labels_df = train_df.selectExpr("doc_id", "1 - doc_id % 2 AS good")
    classifier = train_classifier(train_df, labels_df, ["good"], max_labelled=500)

    good_rates = {
        "fine.example/a/": 0.7,
        "poor.example/a/": 0.3,
        "mixed.example/news/": 0.7,
    }
    good_rates["mixed.example/ads/"] = 0.3
    background_rows = [
        (None, make_text("good" if i < 100 * rate else "junk", i), url, None)
        for url, rate in good_rates.items()
        for i in range(100)
    ]
    background_rows.append((None, make_text("junk", 0), "sparse.example/a/", None))
    urls = [*good_rates, "sparse.example/a/", "unseen.example/"]
    test_rows = [
        (i, make_text("doubtful", -1), url, None) for i, url in enumerate(urls)
    ]
    scores_df = score_with_site_priors(
        with_conflicting_columns(
            create_small_dataframe(spark, test_rows + background_rows, TEXT_SCHEMA)
        ),
        classifier,
    )
    actual = collect_sorted_rows(
        scores_df.filter("doc_id >= 0").select("doc_id", "good_site", "good")
    )
    fine_rate, poor_rate, news_rate, ads_rate, sparse_rate, unseen_rate = (
        rate for _, rate, _ in actual
    )
    assert [fine_rate, poor_rate, news_rate, ads_rate] == pytest.approx(
        [*good_rates.values()], abs=0.02
    )
    # The sparse site's only other text is junk, but its rate stays closer to the corpus mean than to 0.
    assert (
        unseen_rate == pytest.approx(0.5, abs=0.02)
        and unseen_rate / 2 < sparse_rate < unseen_rate
    )
    assert sorted(actual, key=lambda row: row[1]) == sorted(
        actual, key=lambda row: row[2]
    )
