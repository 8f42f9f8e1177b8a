"""Combine text classifier scores with site-level priors using hierarchical empirical Bayes.

The classifier's odds assume the base rate of its training sample. This module replaces that rate
with the posterior mean of the text's section within its host. Section means are shrunk towards the
host and host means towards the corpus, so a site with few texts has little influence. The shrinkage
is also estimated from the corpus: the lower the variance between sites, the stronger it is.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.llm import sites
from netcensus.llm.batches import Columns, map_text_batches, broadcast_with_code
from netcensus.llm.tables import null_safe_join, materialize_table, sanitize_text
from netcensus.llm.text_classifier import TextClassifier

_LEVEL_KEYS = {"host": ["host"], "section": ["host", "section"]}

# Lower and upper bounds on prior strength, as a pseudo-count of texts.
_WEAKEST, _STRONGEST = 1.0, 1e12

# Clamp rates away from 0 and 1 so that a site prior cannot override strong evidence in the text.
_MIN_RATE = 0.01


def score_with_site_priors(
    texts: DataFrame,
    classifier: TextClassifier,
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row of `texts`, which must have `text` and `url`, for each label of `classifier`.

    Returns the `id_columns`, `host`, `section` (the URL path's first directory) and three
    probabilities per label: `<label>_text` from the text only, `<label>_site` from the site's other
    texts only, and `<label>` from both. Null text is scored as empty, rows without a URL are
    grouped under one host, and duplicate rows are counted separately.
    """
    n_labels = len(classifier.labels)
    scored = materialize_table(_score_texts(texts, classifier, id_columns), "evidence")
    text_probs = [F.col("chances")[i] for i in range(n_labels)]
    # Array layout once summed: text count, per-label probability sums, per-label sums of squares.
    moments = F.expr(
        "concat(array(1D), chances, transform(chances, chance -> chance * chance))"
    )
    moment_sums = sites.elementwise_sum("moments", 1 + 2 * n_labels)
    section_lookup = sites.build_group_totals_lookup(
        scored.withColumn("moments", moments), ["host", "section"], moments=moment_sums
    )
    host_lookup = sites.build_group_totals_lookup(
        section_lookup.table, ["host"], moments=moment_sums
    )
    corpus_moments = F.lit(host_lookup.table.agg(moment_sums).first()[0])

    def compute_posterior_means(
        group_moments: Column, priors: list, strengths: list[float]
    ) -> list[Column]:
        """Return the leave-one-out posterior mean of each label in a group."""
        return [
            (group_moments[1 + i] - text_probs[i] + strength * prior)
            / (group_moments[0] - 1 + strength)
            for i, (prior, strength) in enumerate(zip(priors, strengths))
        ]

    rates = compute_posterior_means(
        corpus_moments,
        [model.base_rate for model in classifier.regressions],
        [2 * _WEAKEST] * n_labels,
    )
    host_moments = host_lookup.table.withColumnRenamed("moments", "parent")
    for level, lookup, with_parents in (
        (
            "of_host",
            host_lookup,
            host_lookup.table.withColumn("parent", corpus_moments),
        ),
        (
            "of_section",
            section_lookup,
            null_safe_join(section_lookup.table, host_moments, ["host"]),
        ),
    ):
        scored = lookup.join(scored).withColumnRenamed("moments", level)
        rates = compute_posterior_means(
            F.col(level), rates, _estimate_prior_strengths(with_parents, n_labels)
        )

    score_columns = []
    for i, (label, model) in enumerate(zip(classifier.labels, classifier.regressions)):
        prior_shift = _logit(rates[i]) - _logit(F.lit(model.base_rate))
        score_columns += [
            text_probs[i].alias(f"{label}_text"),
            rates[i].alias(f"{label}_site"),
            _sigmoid(F.col("log_odds")[i] + prior_shift).alias(label),
        ]
    return scored.select("ids.*", "host", "section", *score_columns)


def _score_texts(
    texts: DataFrame, classifier: TextClassifier, id_columns: Sequence[str]
) -> DataFrame:
    broadcast_classifier = broadcast_with_code(texts.sparkSession, classifier)
    inputs = texts.select(
        F.struct(*id_columns).alias("ids"),
        sites.extract_host(),
        sites.extract_section(),
        sanitize_text(),
    )
    passthrough_schema = inputs.drop("text").schema

    def score_batch(batch: pa.RecordBatch) -> Columns:
        log_odds = list(broadcast_classifier.value.log_odds(batch["text"]))
        return {name: batch[name] for name in passthrough_schema.names} | {
            "log_odds": log_odds
        }

    scored = map_text_batches(
        inputs,
        score_batch,
        f"{passthrough_schema.toNullable().toDDL()}, log_odds array<double>",
    )
    return scored.withColumn("chances", F.transform("log_odds", _sigmoid))


def _estimate_prior_strengths(groups: DataFrame, n_labels: int) -> list[float]:
    """Estimate each label's ratio of within-group variance to variance between sibling groups.

    Uses the method of moments for a nested ANOVA. `groups` holds the `moments` of each group and of
    its `parent`. Groups that differ only by sampling noise get the maximum prior strength.
    """
    weight = "moments[0] / parent[0]"

    def build_strength_sql(label_idx: int) -> str:
        group_mean, parent_mean = (
            f"{name}[{1 + label_idx}] / {name}[0]" for name in ("moments", "parent")
        )
        residual_ss = f"sum(moments[{1 + n_labels + label_idx}] - moments[0] * pow({group_mean}, 2))"
        within_var = f"try_divide({residual_ss}, sum(moments[0] - 1))"
        excess_ss = f"sum(moments[0] * pow({group_mean} - {parent_mean}, 2)) - {within_var} * sum(1 - {weight})"
        between_var = f"try_divide({excess_ss}, sum(moments[0] * (1 - {weight})))"
        estimate = f"greatest({within_var} / {between_var}, {_WEAKEST}D)"
        return f"if({between_var} > {1 / _STRONGEST}D, {estimate}, {_STRONGEST}D)"

    return list(groups.selectExpr(*map(build_strength_sql, range(n_labels))).first())


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    clamped = F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return -F.log(1 / clamped - 1)
