"""Tests for the built-in jobs and the pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from netcensus.llm import definitions, jobs
from netcensus.llm.encoder import TOKEN_DTYPE, get_tokenizer_path
from netcensus.llm.tables import repartition_if_underutilized, materialize_table
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, random_text
from tests.support.plans import executed_operators
from tests.support.tables import assert_tables_equal, run_query, collect_sorted_rows

SQL_BY_JOB = {
    jobs.near_duplicate_documents: definitions.NEAR_DUPLICATE_DOCUMENTS_SQL,
    jobs.repeated_passage_removal: definitions.REPEATED_PASSAGE_REMOVAL_SQL,
    jobs.document_rule_verdicts: definitions.DOCUMENT_RULE_VERDICTS_SQL,
}
JOBS = [
    corpus_pipeline.run,
    *SQL_BY_JOB,
    jobs.document_token_counts,
    jobs.document_licenses,
    jobs.page_main_texts,
    jobs.packed_documents,
    jobs.benchmark_leaks,
    jobs.text_languages,
    jobs.text_quality_scores,
]


def write_tables(output_dir, like: str, **rows_by_table: list[tuple]) -> str:
    """Write tables with the schemas in `like` plus conflicting columns; empty unless given rows."""
    for name in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{like}/{name}.parquet")
        schema = pa.schema(
            [
                *schema,
                *[(column, pa.string()) for column in CONFLICTING_COLUMNS.split()],
            ]
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_all_jobs(spark, data_dir: str) -> dict:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(JOBS, pool.map(lambda job: job(spark, data_dir).toArrow(), JOBS))
        )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with executed_operators(spark) as operators:
        results_by_job = run_all_jobs(spark, sample_dir)
    assert not operators & {
        "BatchEvalPython",
        "BroadcastNestedLoopJoin",
        "CartesianProduct",
    }
    return results_by_job


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(jobs.TRAINING_VOCABULARY))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(results, sample_dir, job):
    assert_tables_equal(results[job], run_query(sample_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", [jobs.document_licenses, jobs.document_rule_verdicts])
def test_native_jobs_use_no_python_operators(spark, sample_dir, job):
    with executed_operators(spark) as operators:
        job(spark, sample_dir).collect()
    assert not re.search("Python|Arrow|Pandas|RDD", " ".join(operators))


def test_repartitions_only_tables_with_few_row_groups(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 2**14})
    table = pa.table(
        {"doc_id": range(400), "text": [random_text(100, seed) for seed in range(400)]}
    )
    for name, row_group_size in (("whole", 400), ("divided", 20)):
        pq.write_table(
            table, tmp_path / f"{name}.parquet", row_group_size=row_group_size
        )
    single_group_df, multi_group_df = (
        jobs.read_table(spark, str(tmp_path), name) for name in ("whole", "divided")
    )
    partition_counts = (
        repartition_if_underutilized(single_group_df, "doc_id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) == spark.sparkContext.defaultParallelism
    assert sum(count for _, count in partition_counts) == len(table)
    assert repartition_if_underutilized(multi_group_df, "doc_id") is multi_group_df


def test_extracts_article_text_from_sample_pages(results, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    actual = results[jobs.page_main_texts].to_pylist()
    assert {page["page_id"]: page["text"] for page in actual} == expected


def test_detects_all_verbatim_benchmark_leaks(results, sample_dir):
    verbatim_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = run_query(sample_dir, verbatim_sql).to_pylist()
    actual = results[jobs.benchmark_leaks].select(["doc_id", "item_id"]).to_pylist()
    assert expected and all(leak in actual for leak in expected)


def test_chunk_checksums_match_token_ids(results, sample_dir, tokenizer):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], TOKEN_DTYPE)
        for doc in docs
    }
    chunks = results[jobs.packed_documents].to_pylist()
    assert sum(chunk["length"] for chunk in chunks) == sum(
        map(len, ids_by_doc.values())
    )
    for chunk in chunks:
        chunk_ids = ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(chunk_ids.tobytes())


def test_empty_tables_return_empty_results(spark, results, sample_dir, tmp_path):
    for job, table in run_all_jobs(spark, write_tables(tmp_path, sample_dir)).items():
        assert (len(table), table.column_names) == (0, results[job].column_names)


def test_handles_duplicate_all_null_rows(spark, sample_dir, tmp_path):
    null_rows = dict.fromkeys(("documents", "pages", "benchmark", "labels"), [()] * 2)
    results_by_job = run_all_jobs(
        spark, write_tables(tmp_path, sample_dir, **null_rows)
    )
    assert [len(table) for table in results_by_job.values()] == [
        0,
        2,
        2,
        2,
        2,
        2,
        2,
        2,
        0,
        4,
        4,
    ]


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, tokenizer
):
    shared_passage = random_text(60, "shared")
    benchmark_item = random_text(20, "item")
    texts = [
        random_text(200, 0),
        random_text(198, 0),
        f"{random_text(80, 2)}\n{shared_passage}",
        f"{shared_passage}\n{random_text(80, 3)}",
        f"{random_text(80, 4)} {benchmark_item}",
        shared_passage,
        random_text(90, 6),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, "made_up", text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path,
        sample_dir,
        documents=[*rows, rows[6]],
        benchmark=[(1, benchmark_item)],
    )
    docs_df, doc_ids_by_stage = jobs.read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_table(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        doc_ids_by_stage.append([doc_id for doc_id, *_ in collect_sorted_rows(docs_df)])
    assert doc_ids_by_stage == [
        [*range(7), 6],
        [0, 2, 3, 4, 5, 6],
        [0, 2, 3, 4, 6],
        [0, 2, 3, 6],
    ]
    assert docs_df.where("n_chars != length(text)").isEmpty()

    chunks = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select("doc_id", "ids")
    )
    decoded = [
        tokenizer.decode(np.frombuffer(ids, TOKEN_DTYPE)[:-1].tolist())
        for _, ids in chunks
    ]
    assert decoded == [
        random_text(200, 0),
        random_text(80, 2),
        random_text(80, 3),
        random_text(90, 6),
    ]
