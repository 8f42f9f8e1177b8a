"""Language identification that combines a text model with metadata about the text's source.

By Bayes' rule, the posterior of a language is proportional to the product of

- the likelihood of the text, under a naive Bayes model of its byte trigrams,
- the likelihood of the language declared in the markup, and
- the host prior, which is smoothed hierarchically: host towards domain, domain towards top-level
  domain (TLD), and TLD towards the whole corpus.

The last two are leave-one-out estimates from the corpus, where each row votes using only its text.
The text likelihood dominates for long texts; the metadata decides for short or empty ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.llm import sites
from netcensus.llm.batches import (
    Columns,
    rebatch_by_bytes,
    get_utf8_buffers,
    map_partitions_in_arrow,
    map_text_batches,
    reduce_segments,
    broadcast_with_code,
)
from netcensus.llm.tables import with_columns_once, materialize_table, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The primary language of each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_NUM_BUCKETS = 2**16
_SMOOTHING = 0.5

# Prior probability that a TLD or a declared language identifies the actual language.
_INITIAL_TRUST = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model whose `log_likelihoods` matrix has shape (languages, trigram buckets)."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's likelihoods, normalised to sum to 1, and whether it has a trigram."""
        buckets, offsets = _hash_trigrams(texts)
        sums = [
            reduce_segments(weights.take(buckets), offsets)
            for weights in self.log_likelihoods
        ]
        # Divide by 3 because every byte appears in three trigrams, which are highly correlated.
        scores = np.column_stack(sums) / 3
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        informative = reduce_segments(buckets, offsets, np.maximum, buckets.dtype) > 0
        return exp_scores / exp_scores.sum(axis=1, keepdims=True), informative


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on the trigram counts of every `text` that has a `lang` label.

    With no training data, the model predicts UNDETERMINED for every text.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(_NUM_BUCKETS, np.int64)
        )
        for batch in rebatch_by_bytes(batches):
            for language in batch["lang"].unique():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                totals[language.as_py()] += np.bincount(buckets, minlength=_NUM_BUCKETS)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts[1:]) + 1
            yield {
                "lang": [language] * len(nonzero),
                "bucket": nonzero,
                "n": counts[nonzero],
            }

    training_df = labelled_df.select(
        _extract_primary_subtag("lang"), sanitize_text()
    ).filter("lang != ''")
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts_df = map_partitions_in_arrow(
        training_df, count_trigrams, "lang string, bucket long, n long"
    )
    table = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.full((len(languages), _NUM_BUCKETS), _SMOOTHING)
    language_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[language_indices, table["bucket"].to_numpy()] += table["n"].to_numpy()
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    weights[:, 0] = 0
    return LanguageModel(tuple(languages), weights)


def identify_languages(
    texts_df: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("doc_id",),
    prior_strength: float = 5.0,
) -> DataFrame:
    """Predict the language of each row of `texts_df` from its `text`, `url` and `declared_lang`.

    Returns the `ids` columns, the most probable `language` (ties are broken by name), its posterior
    as `confidence`, and `text_language`, the prediction from the text alone. If the text is null or
    has no letters, `text_language` is UNDETERMINED and `language` depends only on the metadata.
    A null `declared_lang` is ignored, and rows without a URL are grouped as a single host.

    `prior_strength` is the smoothing pseudo-count: the number of texts at which a level's own votes
    carry the same weight as its parent level.
    """
    num_languages = len(model.languages)
    scored_df = materialize_table(_score_texts(texts_df, model, ids), "likelihoods")
    vote_sum = sites.elementwise_sum("vote", num_languages)
    votes_df = materialize_table(
        scored_df.groupBy("suffix", "domain", "host", "declared").agg(
            vote_sum.alias("vote")
        ),
        "votes",
    )
    totals = dict(votes_df.groupBy(F.col("declared") != "").agg(vote_sum).collect())
    declared_totals, undeclared_totals = (
        np.array(totals.get(flag, [0.0] * num_languages)) for flag in (True, False)
    )
    corpus_prior = (declared_totals + undeclared_totals + 1) / (
        declared_totals + undeclared_totals + 1
    ).sum()
    languages = F.lit(list(model.languages))

    def build_prior(hint: Column, base_probs: Iterable[float]) -> Column:
        """Shift most of the probability mass in `base_probs` to the `hint` language, if known."""
        hint_weight = F.when(
            F.array_contains(languages, hint), _INITIAL_TRUST
        ).otherwise(0.0)
        return F.zip_with(
            languages,
            _double_array_literal(base_probs),
            lambda lang, prob: F.when(lang == hint, hint_weight).otherwise(0.0)
            + (1 - hint_weight) * prob,
        )

    df = scored_df
    for level in ("suffix", "domain", "host", "declared"):
        df = sites.build_group_totals_lookup(
            votes_df, [level], all_votes=vote_sum
        ).join(df)
        other_votes = F.zip_with(
            "all_votes", "vote", lambda total, own: F.abs(total - own)
        )
        df = df.withColumn(f"{level}_votes", other_votes).drop("all_votes")

    tld_languages = F.create_map(
        *[F.lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair]
    )
    df = df.withColumn(
        "prior", build_prior(F.try_element_at(tld_languages, "suffix"), corpus_prior)
    )
    for level in ("suffix", "domain", "host"):
        smoothed = F.zip_with(
            f"{level}_votes", "prior", lambda n, parent: n + prior_strength * parent
        )
        df = _with_normalised_weights(df, "prior", smoothed)

    # Estimate P(declared language | actual language) from the other texts that declare a language.
    declared_prior = build_prior(F.col("declared"), [1 / num_languages] * num_languages)
    match_counts = F.zip_with(
        "declared_votes", declared_prior, lambda n, prob: n + prior_strength * prob
    )
    total_counts = F.zip_with(
        _double_array_literal(declared_totals),
        "vote",
        lambda n, own: n - own + prior_strength,
    )
    is_undeclared = F.col("declared") == ""
    declared_likelihoods = F.zip_with(
        match_counts,
        total_counts,
        lambda n, total: F.when(is_undeclared, 1).otherwise(n / total),
    )
    metadata_weights = F.zip_with(
        "prior", declared_likelihoods, lambda prior, likelihood: prior * likelihood
    )
    posterior_weights = F.zip_with(
        metadata_weights, "likelihoods", lambda prior, likelihood: prior * likelihood
    )

    def argmax_language(column: str) -> Column:
        return F.element_at(
            languages, F.array_position(column, F.array_max(column)).cast("int")
        )

    text_language = F.when(
        F.col("informative"), argmax_language("likelihoods")
    ).otherwise(UNDETERMINED)
    return _with_normalised_weights(df, "posterior", posterior_weights).select(
        "ids.*",
        argmax_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        text_language.alias("text_language"),
    )


def _score_texts(
    texts_df: DataFrame, model: LanguageModel, ids: Sequence[str]
) -> DataFrame:
    """Return each row's source metadata, text `likelihoods` and `vote`.

    `vote` equals `likelihoods`, or is all zeros if the text has no informative trigram.
    """
    broadcast_model = broadcast_with_code(texts_df.sparkSession, model)
    input_df = texts_df.select(
        F.struct(*ids).alias("ids"),
        sites.extract_tld(),
        sites.extract_domain(),
        sites.extract_host(),
        _extract_primary_subtag("declared_lang").alias("declared"),
        sanitize_text(),
    )
    passthrough_schema = input_df.drop("text").schema

    def score_batch(batch: pa.RecordBatch) -> Columns:
        likelihoods, informative = broadcast_model.value.likelihoods(batch["text"])
        score_columns = {"likelihoods": list(likelihoods), "informative": informative}
        return {name: batch[name] for name in passthrough_schema.names} | score_columns

    schema = f"{passthrough_schema.toNullable().toDDL()}, likelihoods array<double>, informative boolean"
    vote = F.expr("transform(likelihoods, share -> if(informative, share, 0D))")
    return map_text_batches(input_df, score_batch, schema).withColumn("vote", vote)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram starting at each byte, and the text offsets.

    Bucket 0 marks uninformative trigrams: those with no letter or that run past the end of a text.
    """
    data, offsets = get_utf8_buffers(texts)
    table = bytes(
        code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
    ).lower()
    codes = np.frombuffer(data.tobytes().translate(table) + bytes(2), np.uint8).astype(
        np.uint32
    )
    buckets = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> 16
    tail_positions = np.concatenate([offsets - 1, offsets - 2])
    buckets[tail_positions[tail_positions >= 0]] = 0
    return buckets.astype(np.intp), offsets


def _extract_primary_subtag(column: str) -> Column:
    """Extract the lowercase primary subtag (`en` from `en-GB`), or an empty string for null."""
    return F.regexp_extract(F.lower(sanitize_text(column)), r"^\s*([a-z]*)", 1).alias(
        column
    )


def _double_array_literal(values: Iterable[float]) -> Column:
    return F.lit([float(value) for value in values])


def _with_normalised_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    weighted_df = with_columns_once(df, weights=weights)
    summed_df = with_columns_once(
        weighted_df, total=F.expr("aggregate(weights, 0D, (sum, w) -> sum + w)")
    )
    normalised = F.expr("transform(weights, weight -> weight / total)")
    return summed_df.withColumn(output_col, normalised).drop("weights", "total")
