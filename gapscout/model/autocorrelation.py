"""Spatial autocorrelation of gap labels between adjacent cells, measured by Moran's I (Moran, 1950)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import GAP_LABEL
from gapscout.features.grid import find_neighbour_pairs
from gapscout.sources.scratch import materialize

# Integer aggregates over neighbour pairs, used to derive the covariance once the mean is known.
_PAIR_SUMS = (
    "count(*) AS pairs",
    "sum(label * neighbour_label) AS products",
    "sum(label + neighbour_label) AS ends",
)
_MOMENTS = ("avg(label) AS mean", "avg(label * label) - pow(avg(label), 2) AS variance")
_MORANS_I = (
    "try_divide((products - mean * ends) / pairs + mean * mean, variance) AS morans_i"
)


def market_morans_i(labeled: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute Moran's I of the gap labels in each market, and its expected value under spatial randomness."""
    cells = materialize(
        grid.join(labeled.selectExpr("h3_index", f"{GAP_LABEL} AS label"), "h3_index")
    )
    pair_sums = (
        find_neighbour_pairs(cells, neighbour_label="label")
        .groupBy("market_id")
        .agg(*map(F.expr, _PAIR_SUMS))
    )
    return (
        cells.groupBy("market_id")
        .agg(F.expr("count(*) AS cells"), *map(F.expr, _MOMENTS))
        .join(pair_sums, "market_id", "left")
        .selectExpr("market_id", "cells", "coalesce(pairs, 0) AS links", _MORANS_I)
        .withColumn("expected_i", F.expr("try_divide(-1, cells - 1)"))
    )


def fold_boundary_morans_i(folded: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute Moran's I across each fold's boundary. A high value indicates train/test leakage."""
    cells = materialize(folded.selectExpr("h3_index", "fold", f"{GAP_LABEL} AS label"))
    moments = {
        name: F.lit(value).cast("double")
        for name, value in cells.selectExpr(*_MOMENTS).first().asDict().items()
    }
    boundary_stats = (
        find_neighbour_pairs(
            grid.join(cells, "h3_index"), neighbour_label="label", neighbour_fold="fold"
        )
        .filter("NOT fold <=> neighbour_fold")
        .groupBy("fold")
        .agg(F.expr("count(DISTINCT h3_index) AS cells"), *map(F.expr, _PAIR_SUMS))
    )
    return (
        cells.select("fold")
        .filter("fold IS NOT NULL")
        .distinct()
        .join(boundary_stats, "fold", "left")
        .withColumns(moments)
        .selectExpr(
            "fold",
            "coalesce(pairs, 0) AS boundary_pairs",
            "coalesce(cells, 0) AS boundary_cells",
            _MORANS_I,
        )
    )
