"""Exact classification metrics for gap scores, computed for any number of groups in one pass.

The metrics derive from one table of distinct scores in descending order with cumulative gap and
non-gap counts. Results differ from MLlib's evaluators, which bin scores and interpolate precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import GAP_LABEL, GAP_SCORE, GAP_THRESHOLD
from gapscout.operators.ordering import running_totals
from gapscout.planning.build_list import baseline_predictions

MIN_RECALL = 0.70
METRICS = ("roc_auc", "average_precision", "gap_precision", "gap_recall", "f1")
CONFUSION_MATRIX_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)

_THRESHOLD_METRICS = (
    "coalesce(try_divide(true_positives, true_positives + false_positives), 0) AS gap_precision",
    "coalesce(try_divide(true_positives, true_positives + false_negatives), 0) AS gap_recall",
    "coalesce(try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives), 0) AS f1",
)


def join_scores_with_labels(predictions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join baseline predictions to their labels on cell and date."""
    labels = snapshot.selectExpr(
        "h3_index", "feature_date AS scenario_date", GAP_LABEL
    ).filter(F.isnotnull(GAP_LABEL))
    return baseline_predictions(predictions).join(labels, ["h3_index", "scenario_date"])


def _with_class_indicators(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(
        "*", f"bigint({GAP_LABEL} = 1) AS gaps", f"bigint({GAP_LABEL} != 1) AS others"
    )


def _confusion_counts(threshold: float) -> list[Column]:
    predicted_gap = f"{GAP_SCORE} >= double({threshold})"
    exprs = [
        f"if({predicted_gap}, gaps, 0)",
        f"if({predicted_gap}, others, 0)",
        f"if({predicted_gap}, 0, gaps)",
        f"if({predicted_gap}, 0, others)",
    ]
    return [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in zip(CONFUSION_MATRIX_COLUMNS, exprs)
    ]


def _cumulative_counts_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = (
        _with_class_indicators(scored_df)
        .groupBy(*keys, GAP_SCORE)
        .agg(F.expr("sum(gaps) AS gaps"), F.expr("sum(others) AS others"))
        .selectExpr("*", f"-{GAP_SCORE} AS highest_first")
    )
    sums = {"point_no": "1", "gaps_called": "gaps", "others_called": "others"}
    return running_totals(counts, keys, ["highest_first"], sums)


def classification_metrics(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute ``cells``, ``gap_cells`` and :data:`METRICS` for each group of labelled scores.

    ROC AUC gives ties half credit and requires both classes; average precision requires at least one gap.
    The other metrics classify scores at or above ``threshold`` as gaps and return 0 on division by zero.
    """
    concordant_pairs = "sum(others * (gaps_called - gaps / 2))"
    weighted_precision_sum = "sum(gaps_called / (gaps_called + others_called) * gaps)"
    return (
        _cumulative_counts_by_score(scored_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(gaps + others) AS cells"),
            F.expr("sum(gaps) AS gap_cells"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(gaps)) * sum(others)) AS roc_auc"
            ),
            F.expr(
                f"try_divide({weighted_precision_sum}, sum(gaps)) AS average_precision"
            ),
            *_confusion_counts(threshold),
        )
        .selectExpr(
            *keys,
            "cells",
            "gap_cells",
            "roc_auc",
            "average_precision",
            *_THRESHOLD_METRICS,
        )
    )


def threshold_metrics(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per group, without sorting by score."""
    return (
        _with_class_indicators(scored_df)
        .groupBy(*keys)
        .agg(*_confusion_counts(threshold))
        .selectExpr("*", *_THRESHOLD_METRICS)
    )


def precision_recall_curve(
    scored_df: DataFrame, min_recall: float = MIN_RECALL
) -> DataFrame:
    """Compute precision and recall at each distinct score, flagging the highest threshold that meets ``min_recall``."""

    def build_recall_sql(true_positives: str) -> str:
        return f"coalesce(try_divide({true_positives}, gaps_called_total), 0)"

    previous_point_passed = f"point_no > 1 AND {build_recall_sql('gaps_called - gaps')} >= double({min_recall})"
    return _cumulative_counts_by_score(scored_df, []).selectExpr(
        "point_no",
        f"{GAP_SCORE} AS threshold",
        "gaps_called AS true_positives",
        "others_called AS false_positives",
        "gaps_called / (gaps_called + others_called) AS gap_precision",
        f"{build_recall_sql('gaps_called')} AS gap_recall",
        "coalesce(try_divide(others_called, others_called_total), 0) AS false_positive_rate",
        f"gap_recall >= double({min_recall}) AND NOT ({previous_point_passed}) AS strictest_passing",
    )


def evaluate_recall_gate(
    scored_df: DataFrame, runs: DataFrame, min_recall: float = MIN_RECALL
) -> DataFrame:
    """Check each ``scenario_date`` in ``runs`` against ``min_recall`` and mark the latest passing run as current.

    A run without labelled scores has a recall of 0.
    """
    metrics = threshold_metrics(scored_df, ["scenario_date"])
    return (
        runs.select("scenario_date")
        .distinct()
        .join(metrics, "scenario_date", "left")
        .fillna(0)
        .selectExpr("*", f"gap_recall >= double({min_recall}) AS passed")
        .selectExpr(
            "*",
            "passed AND scenario_date = max(scenario_date) OVER (PARTITION BY passed) AS is_current",
        )
    )
