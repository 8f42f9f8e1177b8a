"""Detection of label leakage in features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.functions.columns import build_report_grid, union_all
from netcensus.workspace import checkpoint


def audit_label_leakage(
    df: DataFrame,
    label_col: str,
    low_card_cols: Sequence[str],
    high_card_cols: Sequence[str],
) -> DataFrame:
    """Measure how well each numeric feature and feature pair predicts the label as a lookup table.

    A pair `reveals_label` if the label varies overall but is constant within each of the pair's
    value `combinations`. Only the high-cardinality features are paired row by row. All other pairs
    use pre-aggregated rows, so `low_card_cols` should have a low combined cardinality.
    """
    feature_names = sorted([*high_card_cols, *low_card_cols])
    labelled_df = checkpoint(
        df.select(*feature_names, F.col(label_col).alias("label"), F.lit(1).alias("n"))
    )

    def count_by(*features: str) -> DataFrame:
        return labelled_df.groupBy(*features, "label").agg(F.sum("n").alias("n"))

    dedup_filter = "first_at <= second_at"
    pair_dfs = [
        _feature_value_pairs(
            labelled_df, high_card_cols, high_card_cols, feature_names
        ).filter(dedup_filter),
        _feature_value_pairs(
            count_by(*low_card_cols), low_card_cols, low_card_cols, feature_names
        ).filter(dedup_filter),
        *[
            _feature_value_pairs(
                count_by(c, *low_card_cols), [c], low_card_cols, feature_names
            )
            for c in high_card_cols
        ],
    ]
    lookup_counts = (
        union_all(pair_dfs)
        .groupBy("a", "b", "first", "second", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("a", "b", "first", "second")
        .agg(F.max("n").alias("correct"), F.sum("n").alias("n"))
    )
    majority_rate, label_varies = (
        count_by().selectExpr("max(n) / sum(n)", "count(*) > 1").first()
    )
    pair_grid = build_report_grid(
        df.sparkSession, a=range(len(feature_names)), b=range(len(feature_names))
    )
    name_array = F.lit(feature_names)
    return (
        union_all([pair_grid.filter("a <= b"), lookup_counts])
        .groupBy(
            name_array[F.col("a")].alias("feature_a"),
            name_array[F.col("b")].alias("feature_b"),
        )
        .agg(
            F.count("n").alias("combinations"),
            (F.sum("correct") / F.sum("n")).alias("lookup_accuracy"),
            F.lit(majority_rate).cast("double").alias("majority_rate"),
            (F.lit(label_varies) & (F.sum("correct") == F.sum("n"))).alias(
                "reveals_label"
            ),
        )
    )


def _feature_value_pairs(
    df: DataFrame,
    first_cols: Sequence[str],
    second_cols: Sequence[str],
    feature_names: list[str],
) -> DataFrame:
    """Unpivot each row into `first` and `second` values for every pair in `first_cols` x `second_cols`.

    `a` and `b` are the indices of the two features in `feature_names`, with `a <= b`.
    """

    def unpivot(features: Sequence[str], alias: str) -> str:
        values = ", ".join(
            f"{feature_names.index(name)}, double({name})" for name in features
        )
        return f"stack({len(features)}, {values}) AS ({alias}_at, {alias})"

    return (
        df.selectExpr("*", unpivot(first_cols, "first"))
        .selectExpr("label", "n", "first_at", "first", unpivot(second_cols, "second"))
        .selectExpr(
            "*", "least(first_at, second_at) AS a", "greatest(first_at, second_at) AS b"
        )
    )
