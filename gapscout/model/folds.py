"""Spatial block cross-validation folds.

Neighbouring cells are highly correlated, so a random split would leak near-duplicates of training
rows into the test set. Folds are therefore made of whole blocks of adjacent cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL
from gapscout.functions.cells import block_key
from gapscout.operators.ordering import running_totals

N_FOLDS = 5


def get_labeled_rows(snapshot: DataFrame) -> DataFrame:
    """Filter the current snapshot to rows with a gap label and add ``block_id``."""
    return snapshot.filter(f"{GAP_LABEL} IS NOT NULL").withColumn(
        "block_id", block_key()
    )


def number_blocks(df: DataFrame) -> DataFrame:
    """Return each distinct ``block_id`` with its 1-based ``block_no`` in id order, and ``block_no_total``."""
    blocks = df.select("block_id").distinct().filter("block_id IS NOT NULL")
    return running_totals(blocks, [], ["block_id"], {"block_no": "1"})


def assign_block_folds(labeled: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign an equal number of consecutive blocks to each ``fold``. Leftover blocks get null and are train-only."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    fold_expr = f"(block_no - 1) DIV greatest(1, block_no_total DIV {n_folds})"
    block_folds = number_blocks(labeled).selectExpr(
        "block_id", f"if({fold_expr} < {n_folds}, {fold_expr}, NULL) AS fold"
    )
    return labeled.join(block_folds, "block_id", "left")


def usable_folds(cells_with_folds: DataFrame) -> dict[int, int]:
    """Return the test set size of each fold that has a non-empty training set."""
    sizes = dict(cells_with_folds.groupBy("fold").count().collect())
    return (
        {fold: sizes[fold] for fold in sorted(set(sizes) - {None})}
        if len(sizes) > 1
        else {}
    )


def split_fold(cells_with_folds: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets for one fold."""
    return cells_with_folds.filter(
        f"NOT fold <=> {int(fold)}"
    ), cells_with_folds.filter(f"fold = {int(fold)}")


def summarize_fold_splits(
    cells_with_folds: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return the size and gap count of the train and test sets for every fold that has both."""
    fold_counts = cells_with_folds.groupBy(F.expr("fold AS own_fold")).agg(
        F.expr("count(DISTINCT block_id) AS blocks"),
        F.expr("count(*) AS cells"),
        F.expr(f"count_if({GAP_LABEL} = 1) AS gap_cells"),
    )
    return (
        fold_counts.selectExpr("*", f"explode(sequence(0L, {n_folds - 1}L)) AS fold")
        .groupBy("fold", F.expr("if(own_fold = fold, 'test', 'train') AS side"))
        .agg(
            *[
                F.expr(f"sum({count_col}) AS {count_col}")
                for count_col in ("blocks", "cells", "gap_cells")
            ]
        )
        .selectExpr(
            "*",
            "gap_cells / cells AS positive_rate",
            "count(*) OVER (PARTITION BY fold) AS sides",
        )
        .filter("sides = 2")
        .drop("sides")
    )


def fold_report(labeled: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return training set statistics for each date. ``min_fold_samples`` is the size of the smallest block."""
    return (
        labeled.groupBy("feature_date", "block_id")
        .agg(F.expr("count(*) AS cells"), F.expr(f"sum({GAP_LABEL}) AS gaps"))
        .groupBy("feature_date")
        .agg(
            F.expr("sum(cells) AS n_samples"),
            F.expr("sum(gaps) / sum(cells) AS label_positive_rate"),
            F.expr(f"{len(FEATURE_NAMES)}L AS n_features"),
            F.expr("count(*) AS n_blocks"),
            F.expr(f"{n_folds}L AS n_folds"),
            F.expr(f"greatest(1, count(*) DIV {n_folds}) AS avg_fold_size"),
            F.expr("min(cells) AS min_fold_samples"),
            F.expr(f"if(count(*) = 1, 0, least({n_folds}, count(*))) AS usable_folds"),
        )
    )
