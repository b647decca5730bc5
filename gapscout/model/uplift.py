"""Regression model that predicts the realised revenue uplift of builds from cell features."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES
from gapscout.functions.cells import block_key
from gapscout.model.boosting import SEED, repartition_for_training, tree_feature_vector
from gapscout.model.folds import number_blocks

UPLIFT_LABEL = "roi_label_usd"


def mark_holdout_blocks(snapshot: DataFrame, holdout_interval: int = 5) -> DataFrame:
    """Flag the cells in one of every ``holdout_interval`` blocks as ``is_held_out``."""
    cells = snapshot.withColumn("block_id", block_key())
    return cells.join(number_blocks(cells), "block_id", "left").selectExpr(
        "h3_index",
        "market_id",
        f"block_no % {int(holdout_interval)} <=> 0 AS is_held_out",
        UPLIFT_LABEL,
        *FEATURE_NAMES,
    )


def fit_uplift_model(cells: DataFrame, seed: int = SEED) -> RandomForestRegressionModel:
    """Fit a random forest on labelled cells outside the holdout set. The trees are trained in parallel."""
    train_df = cells.filter(f"NOT is_held_out AND {UPLIFT_LABEL} IS NOT NULL")
    forest = RandomForestRegressor(
        labelCol=UPLIFT_LABEL,
        numTrees=40,
        maxDepth=7,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.6",
        seed=seed,
    )
    return forest.fit(
        repartition_for_training(
            train_df.select(
                "h3_index", UPLIFT_LABEL, tree_feature_vector().alias("features")
            )
        )
    )


def predict_uplift(cells: DataFrame, model: RandomForestRegressionModel) -> DataFrame:
    """Return each cell's ``predicted_uplift_usd`` along with its observed uplift, if any."""
    return model.transform(
        cells.withColumn("features", tree_feature_vector())
    ).selectExpr(
        "h3_index",
        "market_id",
        "is_held_out",
        UPLIFT_LABEL,
        "prediction AS predicted_uplift_usd",
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Compute holdout mean absolute error for the model and for a baseline that predicts the training mean."""
    training_mean = (
        predictions.filter("NOT is_held_out").agg(F.avg(UPLIFT_LABEL)).first()[0]
    )
    return predictions.filter("is_held_out").selectExpr(
        f"count({UPLIFT_LABEL}) AS held_out_cells",
        f"avg(abs({UPLIFT_LABEL} - predicted_uplift_usd)) AS mean_absolute_error",
        f"avg(abs({UPLIFT_LABEL} - double({training_mean}))) AS error_of_training_mean",
    )
