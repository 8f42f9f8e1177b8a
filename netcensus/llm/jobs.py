"""Predefined jobs, each applying one operator to the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality, toxic), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.llm import quality_rules
from netcensus.llm.decontamination import find_leaks
from netcensus.llm.encoder import get_tokenizer_path
from netcensus.llm.extraction import extract_main_text, extract_page_texts
from netcensus.llm.languages import identify_languages, train_language_model
from netcensus.llm.licenses import scan_licenses
from netcensus.llm.minhash import MinHash
from netcensus.llm.near_duplicates import find_near_duplicate_groups
from netcensus.llm.packing import pack_documents
from netcensus.llm.site_quality import score_with_site_priors
from netcensus.llm.substrings import find_repeated_spans
from netcensus.llm.tables import WHITESPACE_CHARS, repartition_if_underutilized
from netcensus.llm.text_classifier import train_classifier
from netcensus.llm.token_counts import count_tokens

COUNTING_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
MIN_REPEAT_WORDS = 35


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underutilized(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underutilized(read_table(spark, data_dir, "pages"), "page_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.8 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 2,048-token context."""
    tokenizer_path = get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license, if any, and list all it mentions, comma-separated."""
    licenses = scan_licenses(read_documents(spark, data_dir))
    return licenses.withColumn("licenses", F.concat_ws(",", "licenses"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remainder."""
    deduplicated = find_repeated_spans(
        read_documents(spark, data_dir), MIN_REPEAT_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and standard policies."""
    metrics = quality_rules.build_ledger(read_documents(spark, data_dir))
    return quality_rules.apply_policy(metrics, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        *quality_rules.METRIC_COLUMNS[:5],
        (quality_rules.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "policy",
        "failed_rules",
        *quality_rules.METRIC_COLUMNS[5:],
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with site boilerplate removed."""
    return extract_main_text(read_pages(spark, data_dir))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    tokenizer_path = get_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir)
    chunks = pack_documents(read_documents(spark, data_dir), tokenizer_path)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per document and item."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page, training on the documents' `lang` column."""
    model = train_language_model(read_documents(spark, data_dir))
    return identify_languages(
        _read_all_texts(spark, data_dir), model, ["doc_id", "page_id"]
    )


def text_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and page for quality and toxicity with a model trained on `labels`."""
    labels = read_table(spark, data_dir, "labels")
    classifier = train_classifier(
        read_documents(spark, data_dir), labels, ["quality", "toxic"]
    )
    scores = score_with_site_priors(
        _read_all_texts(spark, data_dir), classifier, ["doc_id", "page_id"]
    )
    return scores.withColumn("kept", F.expr("quality >= 0.5 AND toxic <= 0.5"))


def _read_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents and pages, keeping both id columns. A document's `source` acts as its host."""
    documents = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "source AS url"
    )
    pages = extract_page_texts(read_pages(spark, data_dir))
    return documents.unionByName(pages, allowMissingColumns=True)
