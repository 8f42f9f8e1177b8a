"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py <input directory> <new output directory>

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns a DataFrame of documents.

All stages process the full text, treat null text as empty, and return empty output for empty
input. The first four stages pass other columns through, regardless of their names or null values.
Duplicate rows are counted individually, except that near-duplicate removal keeps only one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus import build_session
from netcensus.llm.decontamination import drop_contaminated
from netcensus.llm.encoder import get_tokenizer_path
from netcensus.llm.jobs import (
    MIN_REPEAT_WORDS,
    TRAINING_VOCABULARY,
    read_documents,
    read_table,
)
from netcensus.llm.near_duplicates import drop_near_duplicates
from netcensus.llm.packing import pack_documents
from netcensus.llm.quality_rules import drop_rejected
from netcensus.llm.substrings import remove_repeated_spans
from netcensus.llm.tables import materialize_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% 5-word shingle similarity, keeping one row with each group's lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span, and drop documents that become empty as a result."""
    deduplicated = remove_repeated_spans(docs, MIN_REPEAT_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 1,024-token sequence."""
    chunks = pack_documents(docs, get_tokenizer_path(TRAINING_VOCABULARY))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
