"""Rule-based quality filtering: compute metrics once, then apply any policy without rereading text.

The ledger table stores each document's metrics and a bitmask of the rules it fails. A policy is a
versioned mask over those bits, and per-rule impact is computed by aggregating the bitmasks.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.llm.tables import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    with_columns_once,
    select_documents,
    materialize_table,
    row_as_struct,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_finished_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document fails when the SQL predicate `fails` is true for its `METRIC_COLUMNS`.

    Persisted ledgers must stay valid across code versions, so never reuse a `bit` for another rule.
    """

    bit: int
    name: str
    fails: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError("a rule's bit must lie between 0 and 62")


# The thresholds follow Rae et al., "Scaling language models", and Penedo et al., "FineWeb", and are
# relaxed where those assume English prose.
RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * word_chars"),
    QualityRule(3, "mostly_capitals", "100 * n_capitals > 50 * word_chars"),
    QualityRule(4, "letterless_words", "100 * n_letterless_words > 30 * n_words"),
    QualityRule(
        5, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(6, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(7, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(8, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(9, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    QualityRule(10, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set that rejects documents failing any of its rules."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return the ledger's `failed_rules` bitmask restricted to this policy's rules."""
        return F.col("failed_rules").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy("base-1", RULES[:2])
STANDARD_POLICY = QualityPolicy("standard-1", RULES[:8])
STRICT_POLICY = QualityPolicy("strict-1", RULES[:11])


def build_ledger(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, path: str | None = None
) -> DataFrame:
    """Evaluate `rules` in one pass and write the ledger to a new `path` or to the shared directory.

    Returns one row per row of `docs`, including duplicates: `doc_id`, the `METRIC_COLUMNS`, and the
    bitmasks `failed_rules` and `evaluated_rules`. All metrics are 0 for a null or empty text.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds and must contain a
    word. `word_chars` counts code points, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines`
    duplicates of an earlier line, and `n_repeat_words` the words covered by a repeated trigram.
    """
    ledger = _with_quality_metrics(select_documents(docs)).select(
        "doc_id",
        *METRIC_COLUMNS,
        _failed_rules_bitmask(rules),
        F.lit(QualityPolicy("", tuple(rules)).mask)
        .cast("long")
        .alias("evaluated_rules"),
    )
    if path is None:
        return materialize_table(ledger, "ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept` and the `policy` version. The job fails if a policy rule was not evaluated."""
    return ledger.withColumns(
        {"kept": _checked_violations(policy) == 0, "policy": F.lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the impact of each rule in `policy`: one row per rule, or none for an empty ledger.

    `n_failed` counts the documents that fail the rule. `n_recovered` and `words_recovered` count
    the documents and words that would be kept without it. `fails_with` is the bitmask of the
    policy's other rules that any of the failing documents also fails.
    """
    mask_counts = ledger.groupBy(_checked_violations(policy).alias("mask")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for rule in policy.rules
    ]
    return (
        mask_counts.select("*", F.inline(F.array(*rule_structs)))
        .groupBy(F.lit(policy.version).alias("policy"), "rule", "flag")
        .agg(
            F.expr("sum(if(mask & flag != 0, docs, 0)) AS n_failed"),
            F.expr("sum(if(mask = flag, docs, 0)) AS n_recovered"),
            F.expr("sum(if(mask = flag, words, 0)) AS words_recovered"),
            F.expr("bit_or(if(mask & flag != 0, mask ^ flag, 0)) AS fails_with"),
        )
    )


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, evaluating rules inline without a shuffle."""
    with_metrics = _with_quality_metrics(select_documents(docs, row_as_struct()))
    evaluated = with_metrics.select("row", _failed_rules_bitmask(policy.rules))
    return evaluated.filter(policy.violations() == 0).select("row.*")


def _checked_violations(policy: QualityPolicy) -> Column:
    all_evaluated = F.col("evaluated_rules").bitwiseAND(policy.mask) == policy.mask
    error = F.raise_error(
        f"the ledger was built without a rule of policy {policy.version}"
    )
    return F.when(all_evaluated, policy.violations()).otherwise(error)


def _failed_rules_bitmask(rules: Sequence[QualityRule]) -> Column:
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("each rule needs a bit of its own")
    flags = [f"if({rule.fails}, {1 << rule.bit}L, 0L)" for rule in rules]
    return F.expr(" | ".join(["0L", *flags])).alias("failed_rules")


def _with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the `METRIC_COLUMNS`, computed from `text`."""

    def count_chars(pattern: str) -> Column:
        return F.length(
            F.concat_ws("", F.regexp_extract_all("text", F.lit(f"{pattern}+"), 0))
        )

    def count_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        return F.size(
            F.filter("line_ends", lambda suffix: suffix.rlike(pattern + r"\z"))
        )

    tokenized = with_columns_once(
        documents,
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    line_suffixes = F.transform(
        "lines", lambda line: F.substring(F.rtrim(line, F.lit(" \t\r")), -3, 3)
    )
    non_alpha_word_pattern = (
        rf"[{WHITESPACE_CHARS}][^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "aggregate(transform(repeats, (at, i) -> least(3, get(repeats, i + 1) - at)),"
            " 0, (total, covered) -> total + covered)"
        ),
        "n_lines": F.size("lines"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), "text"), F.lit(non_alpha_word_pattern)
        ),
        "n_bullet_lines": count_lines(r"^\s*+[-*•‣◦·]\s"),
        "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)"),
        "n_finished_lines": count_lines_ending_with(r"""[.!?…。！？"'”’»)]"""),
    }
    prepared = with_columns_once(
        _with_repeated_trigrams(tokenized), line_ends=line_suffixes
    )
    return with_columns_once(
        prepared, **{name: metrics[name].cast("long") for name in METRIC_COLUMNS}
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add `repeats`: the sorted positions in `words` at which a repeated trigram starts.

    Sorting makes equal trigrams adjacent. Integers sort much faster than strings, so trigrams are
    first sorted by a long that packs their hash (high 32 bits) and position (low 32 bits). Only
    those that share a hash with an adjacent entry are then sorted by their text.
    """
    column_exprs = {
        "hashed": """if(size(words) < 3, array(), sort_array(transform(
            sequence(0, size(words) - 3),
            at -> shiftleft(xxhash64(words[at], words[at + 1], words[at + 2]), 32) | at)))""",
        "suspects": """transform(
            filter(hashed, (run, i) -> shiftright(run ^ get(hashed, i - 1), 32) = 0
                                    OR shiftright(run ^ get(hashed, i + 1), 32) = 0),
            run -> int(run & 2147483647))""",
        "spelled": """sort_array(transform(suspects, at -> named_struct(
            'run', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at)))""",
        "repeats": """sort_array(
            filter(spelled, (one, i) -> one.run = get(spelled, i - 1).run
                                     OR one.run = get(spelled, i + 1).run).at)""",
    }
    for name, expr in column_exprs.items():
        df = with_columns_once(df, **{name: F.expr(expr)})
    return df
