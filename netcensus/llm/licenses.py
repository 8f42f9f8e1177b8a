"""Licence detection: MinHash LSH retrieves candidate templates, shingle containment verifies them.

A notice is a small part of its document, so texts are scanned in sliding windows, with one window
size per template size class. Windows keep only shingles that occur in a template, which preserves
containment and means most text produces no windows. The number of bands is derived from the
minimum Jaccard similarity between a window and a template that it contains.

Only built-in Spark expressions are used, and all broadcast data derives from the templates alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.llm.license_templates import TEMPLATES, LicenseTemplate
from netcensus.llm.tables import (
    ROW_KEY,
    null_safe_join,
    with_columns_once,
    select_documents,
    materialize_table,
)

# Window length in strides, chosen so that any span of two strides fits within a single window.
_STRIDES = 3


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match thresholds and LSH parameters for licence detection.

    Attributes:
        shingle_words: Number of words per shingle. Case and punctuation are ignored.
        percent: Minimum percentage of a template's shingles that a single window must contain.
        stretch: Maximum ratio of notice length to template length, allowing for inserted words.
        band_rows: Number of MinHash values per band.
        miss_rate: Upper bound on the probability that LSH fails to retrieve a match.
    """

    shingle_words: int = 3
    percent: int = 80
    stretch: float = 1.25
    band_rows: int = 2
    miss_rate: float = 1e-6


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return `doc_id`, the best match and all matched `licenses` for each row of `docs_df`.

    The best match has the most shared shingles; ties are broken by higher containment, then by
    name. It is reported as `license`, `terms`, `containment` and `position`, the index of the first
    word in its window that starts a template shingle. If nothing matches, as for a null or empty
    text, these are null and `licenses` is empty. Similar variants of a licence may all be listed.
    """
    templates_df = _prepare_templates(docs_df.sparkSession, templates, config)
    documents_df = select_documents(docs_df)
    windows_df = materialize_table(
        _find_candidate_windows(documents_df, templates_df, config), "windows"
    )

    # Deduplicate windows so a notice shared by many documents is hashed and verified only once.
    distinct_windows_df = windows_df.select("stride", "bands", "shingles").distinct()
    lsh_index_df = _with_lsh_buckets(templates_df, config).select("bucket", "template")
    candidates_df = _with_lsh_buckets(distinct_windows_df, config).join(
        F.broadcast(lsh_index_df), "bucket"
    )
    template_lookup_df = templates_df.selectExpr(
        "template", "license", "terms", "needed", "shingles AS wanted"
    )
    verified_df = (
        candidates_df.select("stride", "shingles", "template")
        .distinct()
        .join(F.broadcast(template_lookup_df), "template")
        .withColumn("shared", F.size(F.array_intersect("shingles", "wanted")))
        .filter("shared >= needed")
        .withColumn("containment", F.col("shared") / F.size("wanted"))
        .drop("wanted")
    )
    sort_key = "struct(-shared, -containment, license, position, terms, containment)"
    matches_df = (
        null_safe_join(windows_df, verified_df, ["stride", "shingles"])
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(f"min({sort_key}) AS best"),
            F.collect_set("license").alias("licenses"),
        )
    )
    return null_safe_join(
        documents_df.select(*ROW_KEY), matches_df, ROW_KEY, "left"
    ).selectExpr(
        "doc_id",
        *[
            f"best.{name} AS {name}"
            for name in ("license", "terms", "containment", "position")
        ],
        "coalesce(sort_array(licenses), array()) AS licenses",
    )


def _with_words(texts_df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return with_columns_once(texts_df, words=words)


def _shingle_at(index_expr: str, config: LicenseScanConfig) -> str:
    words = ", ".join(
        f"get(words, {index_expr} + {offset})" for offset in range(config.shingle_words)
    )
    return f"concat_ws(' ', {words})"


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LicenseScanConfig
) -> DataFrame:
    """Compute each template's `shingles`, match threshold (`needed`), `stride` and `bands`."""
    if not templates:
        raise ValueError("at least one template is needed")
    template_array = F.arrays_zip(*[F.lit(list(values)) for values in zip(*templates)])
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array))
        .select("pos", "col.*")
    )
    too_short_error = (
        f"raise_error('a template needs {config.shingle_words} words or more')"
    )
    length = f"size(words) - {config.shingle_words - 1}"
    shingles = f"transform(sequence(0, length - 1), at -> {_shingle_at('at', config)})"
    min_similarity = f"needed / ({_STRIDES} * stride + size(shingles) - needed)"
    num_bands = f"ceil(ln({config.miss_rate}D) / log1p(-pow({min_similarity}, {config.band_rows})))"
    prepared_df = (
        _with_words(templates_df.toDF("template", *LicenseTemplate._fields))
        .withColumn("length", F.expr(f"if({length} > 0, {length}, {too_short_error})"))
        .withColumn("shingles", F.expr(f"array_distinct({shingles})"))
        .withColumn(
            "needed", F.expr(f"(size(shingles) * {config.percent} + 99) DIV 100")
        )
        .withColumn(
            "stride",
            F.expr(f"ceil(pow(2, ceil(log2(length * {config.stretch}D / 2))))"),
        )
        .withColumn("bands", F.expr(f"max({num_bands}) OVER (PARTITION BY stride)"))
        .withColumn("fewest", F.expr("min(needed) OVER (PARTITION BY stride)"))
    )
    return materialize_table(prepared_df.drop("text", "words"), "templates")


def _find_candidate_windows(
    documents_df: DataFrame, templates_df: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return the windows with enough template `shingles` to match a template of their `stride`."""
    shingle_lookup_df = templates_df.select(
        F.explode("shingles").alias("shingle"), "stride", "bands", "fewest"
    )
    shingles = {row.shingle for row in shingle_lookup_df.select("shingle").collect()}
    first_words = {shingle.split(" ")[0] for shingle in shingles}
    hits = f"""filter(
        transform(words, (word, at) -> if(word IN ({_to_sql_literals(first_words)}),
            named_struct('at', at, 'shingle', {_shingle_at("at", config)}), NULL)),
        hit -> hit.shingle IN ({_to_sql_literals(shingles)}))"""
    window_ids = f"explode(sequence(at DIV stride - {_STRIDES - 1}, at DIV stride))"
    return (
        _with_words(documents_df)
        .select(*ROW_KEY, F.inline(F.expr(hits)))
        .join(F.broadcast(shingle_lookup_df.distinct()), "shingle")
        .withColumn("window", F.expr(window_ids))
        .groupBy(*ROW_KEY, "stride", "bands", "fewest", "window")
        .agg(
            F.sort_array(F.collect_set("shingle")).alias("shingles"),
            F.min("at").cast("long").alias("position"),
        )
        .filter("size(shingles) >= fewest")
    )


def _with_lsh_buckets(
    shingle_sets_df: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Explode each shingle set to one row per band, hashing its MinHash values into `bucket`."""

    def compute_minhash(row_index: int) -> Column:
        return F.expr(
            f"array_min(transform(shingles, shingle -> xxhash64(band, {row_index}, shingle)))"
        )

    banded_df = shingle_sets_df.withColumn(
        "band", F.expr("explode(sequence(1L, bands))")
    )
    minhashes = [compute_minhash(row_index) for row_index in range(config.band_rows)]
    return banded_df.withColumn("bucket", F.xxhash64("stride", "band", *minhashes))


def _to_sql_literals(values: Iterable[str]) -> str:
    # Values contain only letters, digits and spaces, so no escaping is needed.
    return ", ".join(f"'{value}'" for value in sorted(values))
