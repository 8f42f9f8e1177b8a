"""A lightweight document classifier for arbitrary binary labels.

Features combine text statistics, such as symbol and repetition ratios, with word scores from a
lexicon of learned log odds. Half of the labelled sample builds the lexicon. The other half fits a
logistic regression, piecewise linear in each feature, so word scores are out of sample in training
just as they are at inference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.batches import (
    Columns,
    rebatch_by_bytes,
    sizes_to_offsets,
    get_utf8_buffers,
    map_partitions_in_arrow,
    map_text_batches,
    reduce_segments,
    broadcast_with_code,
)
from netcensus.llm.tables import select_documents, materialize_table
from netcensus.llm.words import WordHashes, rolling_hashes

MAX_LABELLED_DOCS = 50_000

_NUM_BUCKETS = 2**20
_CHARACTER_CLASSES = (ascii_uppercase, digits, punctuation, ".,", "!?", "\n")

# Pseudocount, in documents, that smooths each word's odds towards the base rate.
_WORD_PRIOR = 4.0
_INFORMATIVE_LOG_ODDS = 2.0
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class PiecewiseLogisticModel:
    """A logistic regression that is piecewise linear between the `knots` of each feature."""

    knots: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> PiecewiseLogisticModel:
        """Fit by Newton's method. The L2 penalty keeps weights finite even for single-class data."""
        knot_samples = features if len(features) else np.zeros((1, features.shape[1]))
        knots = np.quantile(knot_samples, _KNOT_QUANTILES, axis=0)
        design = _design_matrix(features, knots)
        weights = np.zeros(design.shape[1])
        for _ in range(50):
            probs = _sigmoid(design @ weights)
            gradient = design.T @ (labels - probs) - _L2_PENALTY * weights
            hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, gradient)
            weights += step / max(1, np.abs(step).max() / 4)
            if np.abs(step).max() < 1e-8:
                break
        return cls(knots, weights, float(labels.sum() + 1) / (len(labels) + 2))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return _design_matrix(features, self.knots) @ self.weights


@dataclass(frozen=True)
class TextClassifier:
    """A multi-label classifier with one entry in `lexicons` and `regressions` per label."""

    labels: tuple[str, ...]
    lexicons: np.ndarray
    regressions: tuple[PiecewiseLogisticModel, ...]

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds as a matrix with one row per text and one column per label."""
        features = _extract_features(texts, self.lexicons)
        return np.column_stack(
            [model.log_odds(x) for model, x in zip(self.regressions, features)]
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_labelled: int = MAX_LABELLED_DOCS,
) -> TextClassifier:
    """Train a classifier on the texts of `docs` and the `label_cols` of `labels`, joined on `doc_id`.

    At most `max_labelled` labelled documents are sampled, by a hash of their id. Null labels and
    ids are ignored, and duplicate labels are resolved by majority vote. A label with no training
    examples gets even odds.
    """
    votes = F.array(
        *[F.round(F.avg(F.col(name).cast("double"))) for name in label_cols]
    )
    majority_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        votes.alias("labels")
    )
    valid_labels = majority_labels.filter(
        "doc_id IS NOT NULL AND exists(labels, label -> label IS NOT NULL)"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    sample_df = materialize_table(
        select_documents(docs).join(F.broadcast(sampled_labels), "doc_id"), "labelled"
    )

    in_lexicon_split = F.pmod(F.xxhash64("text"), 2) == 0
    lexicons = _fit_lexicons(sample_df.filter(in_lexicon_split), len(label_cols))
    broadcast_lexicons = broadcast_with_code(docs.sparkSession, lexicons)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = np.hstack(_extract_features(batch["text"], broadcast_lexicons.value))
        return {
            "row": batch["row_hash"],
            "labels": batch["labels"],
            "features": list(features),
        }

    schema = "row long, labels array<double>, features array<double>"
    features_df = map_text_batches(
        sample_df.filter(~in_lexicon_split), featurize_batch, schema
    )
    table = features_df.orderBy("row").limit(max_labelled).toArrow()
    num_features = _extract_features(pa.array([""]), lexicons)[0].shape[1]
    features = _to_matrix(
        table["features"].combine_chunks(), len(label_cols) * num_features
    )
    targets = _to_matrix(table["labels"].combine_chunks(), len(label_cols))
    regressions = [
        PiecewiseLogisticModel.fit(x[~np.isnan(y)], y[~np.isnan(y)] > 0)
        for x, y in zip(np.hsplit(features, len(label_cols)), targets.T)
    ]
    return TextClassifier(tuple(label_cols), lexicons, tuple(regressions))


def _fit_lexicons(sample_df: DataFrame, num_labels: int) -> np.ndarray:
    """Return the smoothed log odds ratio for each label and word hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra last bucket holds the document count.
        counts = np.zeros((num_labels, 2, _NUM_BUCKETS + 1), np.int32)
        for batch in rebatch_by_bytes(batches):
            words = _deduplicate_words(WordHashes.folded(batch["text"]))
            for label_idx, targets in enumerate(
                _to_matrix(batch["labels"], num_labels).T
            ):
                for class_idx, class_mask in enumerate((targets <= 0, targets > 0)):
                    buckets = _bucket_indices(words)[np.repeat(class_mask, words.sizes)]
                    np.add.at(counts[label_idx, class_idx], buckets, np.int32(1))
                    counts[label_idx, class_idx, -1] += class_mask.sum()
        nonzero_indices = np.flatnonzero(counts)
        yield {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}

    partial_counts = map_partitions_in_arrow(
        sample_df, count_partition, "cell long, n long"
    )
    table = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((num_labels, 2, _NUM_BUCKETS + 1), np.float32)
    counts.ravel()[table["cell"].to_numpy()] = table["n"].to_numpy()
    doc_counts = counts[:, :, -1:] + 1
    class_priors = doc_counts / doc_counts.sum(axis=1, keepdims=True)
    log_counts = np.log(counts[:, :, :-1] / class_priors + _WORD_PRIOR)
    return log_counts[:, 1] - log_counts[:, 0]


def _extract_features(texts: pa.Array, lexicons: np.ndarray) -> list[np.ndarray]:
    """Return one feature matrix per lexicon, with one row per text."""
    data, offsets = get_utf8_buffers(texts)
    words = WordHashes.folded(texts)
    unique_words = _deduplicate_words(words)
    n_bytes = np.diff(offsets) + 1
    n_words = words.sizes + 1
    byte_counts = np.array(
        [np.bincount(chunk, minlength=256) for chunk in np.split(data, offsets[1:-1])]
    )
    n_unique_trigrams = [
        len(_sorted_unique(rolling_hashes(words.of(i), 3))) for i in range(len(texts))
    ]
    text_stats = [
        np.log(n_words),
        np.log(n_bytes / n_words),
        unique_words.sizes / n_words,
        np.array(n_unique_trigrams) / n_words,
        *[
            byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes
            for chars in _CHARACTER_CLASSES
        ],
    ]

    def aggregate_scores(log_odds: np.ndarray) -> list[np.ndarray]:
        return [
            reduce_segments(log_odds, unique_words.bounds) / (unique_words.sizes + 1),
            reduce_segments(log_odds, unique_words.bounds, np.maximum),
            reduce_segments(log_odds, unique_words.bounds, np.minimum),
            np.log1p(
                reduce_segments(log_odds > _INFORMATIVE_LOG_ODDS, unique_words.bounds)
            ),
            np.log1p(
                reduce_segments(log_odds < -_INFORMATIVE_LOG_ODDS, unique_words.bounds)
            ),
        ]

    return [
        np.column_stack(
            text_stats + aggregate_scores(lex.take(_bucket_indices(unique_words)))
        )
        for lex in lexicons
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _deduplicate_words(words: WordHashes) -> WordHashes:
    unique_per_text = [
        _sorted_unique(hashes) for hashes in np.split(words.hashes, words.bounds[1:-1])
    ]
    return WordHashes(
        np.concatenate(unique_per_text),
        sizes_to_offsets([len(hashes) for hashes in unique_per_text]),
    )


def _bucket_indices(words: WordHashes) -> np.ndarray:
    return words.hashes.view(np.int64) & (_NUM_BUCKETS - 1)


def _to_matrix(list_array: pa.Array, num_columns: int) -> np.ndarray:
    """Convert equal-length numeric lists to matrix rows, with nulls as NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_columns)


def _design_matrix(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    scaled = (features[:, None] - knots[:-1]) / np.maximum(np.diff(knots, axis=0), 1e-9)
    basis = np.clip(scaled, 0, 1).reshape(len(features), knots[:-1].size)
    return np.column_stack([np.ones(len(features)), basis])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
