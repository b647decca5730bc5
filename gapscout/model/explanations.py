"""Reports built on a model's per-feature attributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import (
    SYNTHETIC_FEATURES,
    feature_array,
    feature_family,
    feature_name_array,
)
from gapscout.model.ensemble import TreeEnsemble
from gapscout.planning.lookups import best_ranked_cells, top_features_by_attribution


def explain_cells(snapshot: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return attributions in the storage schema: single precision, with the snapshot date as ``run_date``."""
    return model.explain(snapshot, keep=["h3_index", "feature_date"]).selectExpr(
        "h3_index",
        "feature_date AS run_date",
        "feature_name",
        "float(shap_value) AS shap_value",
        "float(base_value) AS base_value",
    )


def feature_importance(snapshot: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank features within each market by their mean absolute attribution over its cells."""
    return (
        model.explain(snapshot, keep=["market_id"])
        .groupBy("market_id", "feature_name")
        .agg(F.expr("avg(abs(shap_value)) AS mean_abs_shap"))
        .withColumn("feature_family", feature_family())
        .selectExpr(
            "market_id",
            "feature_name",
            "feature_family",
            f"feature_name IN {SYNTHETIC_FEATURES} AS is_synthetic",
            "mean_abs_shap",
            "try_divide(mean_abs_shap, sum(mean_abs_shap) OVER (PARTITION BY market_id)) AS importance_share",
            "bigint(row_number() OVER (PARTITION BY market_id ORDER BY mean_abs_shap DESC, feature_name))"
            " AS importance_rank",
        )
    )


def compute_attribution_arrays(snapshot: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return one row per cell with an ``attributions`` array holding one entry per feature."""
    shap_arrays = model.shapley_arrays(snapshot, keep=["h3_index"])
    return shap_arrays.select("h3_index", _zip_feature_arrays().alias("attributions"))


def explain_top_cells(
    build_list: DataFrame, snapshot: DataFrame, model: TreeEnsemble, max_rank: int = 100
) -> DataFrame:
    """Return the top features by attribution, with their values, for cells ranked up to ``max_rank`` per market.

    SHAP values are computed only for those cells.
    """
    top_cells = snapshot.join(best_ranked_cells(build_list, max_rank), "h3_index")
    return (
        model.shapley_arrays(
            top_cells.withColumn("values", feature_array()),
            keep=["h3_index", "best_rank", "values"],
        )
        .select(
            "*",
            F.posexplode(
                top_features_by_attribution(_zip_feature_arrays("values"))
            ).alias("position", "entry"),
        )
        .selectExpr(
            "h3_index",
            "position + 1L AS list_position",
            "best_rank",
            "entry.feature_name",
            "entry.values AS feature_value",
            "entry.shap_value",
        )
    )


def _zip_feature_arrays(*extra_array_cols: str) -> Column:
    names = feature_name_array().alias("feature_name")
    values = F.col("shap_values").alias("shap_value")
    return F.arrays_zip(names, values, *extra_array_cols)
