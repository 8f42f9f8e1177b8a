"""Exact token counts, computed in a single pass without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import Columns, map_text_batches, broadcast_with_code
from netcensus.llm.encoder import BATCH_BYTES, Encoder
from netcensus.llm.tables import select_documents


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each row of `docs`.

    `tokenizer_path` points to a `.json` or `.model` vocabulary, which only the driver needs to read.
    No special tokens are added and no text is truncated; a null text has 0 bytes and 0 tokens.
    Batches are balanced by byte size, and only the counts are returned to Spark.
    """
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession, Encoder.load(tokenizer_path)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": broadcast_encoder.value.count(batch["text"]),
        }

    texts = select_documents(docs).select("doc_id", "text")
    counts = map_text_batches(
        texts,
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        limit=BATCH_BYTES,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
