"""Train gradient-boosted trees with MLlib and convert them to a model table."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, GAP_SCORE, feature_array
from gapscout.sources.schemas import TREE_NODES_TYPE
from gapscout.sources.scratch import enable_checkpoints, new_scratch_path

SEED = 42
# MLlib trees do not support missing values. This sentinel is below every real value, so it always goes left.
MISSING_VALUE = -1e30
# Smaller tasks are dominated by scheduling overhead; larger ones need too much memory.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 5_000, 250_000
_MAX_CONCURRENT_FITS = 64


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``subsample`` is the fraction of rows sampled, ``colsample`` of features."""

    n_estimators: int = 20
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    scale_pos_weight: float = 2.0
    min_leaf_rows: int = 1
    min_gain: float = 0.0


SETTINGS_SCHEMA = (
    "n_estimators bigint, max_depth bigint, learning_rate double, subsample double, colsample double,"
    " scale_pos_weight double, min_leaf_rows bigint, min_gain double"
)


def tree_feature_vector() -> Column:
    """Assemble the catalog features into an MLlib vector, replacing nulls and NaNs with ``MISSING_VALUE``."""
    missing = F.lit(MISSING_VALUE)
    return array_to_vector(
        F.transform(
            feature_array(), lambda value: F.nanvl(F.coalesce(value, missing), missing)
        )
    )


def num_training_partitions(num_rows: int, num_cores: int) -> int:
    """Return a fit's partition count: at least two, one per core given enough rows, and more for large inputs."""
    return max(
        2,
        min(num_cores, math.ceil(num_rows / _MIN_TASK_ROWS)),
        math.ceil(num_rows / _MAX_TASK_ROWS),
    )


def num_concurrent_fits(spark: SparkSession, num_rows: int) -> int:
    """Return how many fits of this size saturate the cluster. Each is a series of short jobs, idle half the time."""
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        _MAX_CONCURRENT_FITS,
        max(2, 2 * num_cores // num_training_partitions(num_rows, num_cores)),
    )


def repartition_for_training(df: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Repartition and sort by cell id, so a seeded fit is reproducible on a given cluster for any input layout."""
    num_rows = df.count() if num_rows is None else num_rows
    if num_rows == 0:
        raise ValueError("there are no labelled rows to learn from")
    num_partitions = num_training_partitions(
        num_rows, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, "h3_index").sortWithinPartitions("h3_index")


def prepare_training_examples(
    labeled: DataFrame, num_rows: int | None = None
) -> DataFrame:
    """Vectorize and repartition labelled cells for training. The result does not depend on the hyperparameters."""
    label = F.expr(f"double({GAP_LABEL} = 1) AS label")
    return repartition_for_training(
        labeled.select("h3_index", tree_feature_vector().alias("features"), label),
        num_rows,
    )


def fit_boosted_trees(
    labeled: DataFrame, settings: BoostingSettings, seed: int = SEED
) -> GBTClassificationModel:
    """Train a gap classifier on the catalog features, weighting positive examples by ``scale_pos_weight``."""
    return fit_on_examples(prepare_training_examples(labeled), settings, seed)


def fit_on_examples(
    examples: DataFrame, settings: BoostingSettings, seed: int = SEED
) -> GBTClassificationModel:
    """Like :func:`fit_boosted_trees`, but takes :func:`prepare_training_examples` output, reusable across fits."""
    estimator = GBTClassifier(
        maxIter=settings.n_estimators,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=(
            "all" if settings.colsample == 1 else str(settings.colsample)
        ),
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.min_gain,
        weightCol="weight",
        seed=seed,
    )
    enable_checkpoints(examples.sparkSession)
    weight = F.when(F.col("label") == 1, float(settings.scale_pos_weight)).otherwise(
        1.0
    )
    return estimator.fit(examples.withColumn("weight", weight))


def with_probability(
    df: DataFrame,
    model: Model,
    output_col: str = GAP_SCORE,
    features: Column | None = None,
) -> DataFrame:
    """Add an MLlib classifier's gap probability. ``features`` defaults to :func:`tree_feature_vector`."""
    predictions = model.transform(
        df.withColumn(
            "features", tree_feature_vector() if features is None else features
        )
    )
    scored = predictions.withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )
    return scored.selectExpr(*df.columns, output_col)


def to_model_table(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """Convert a fitted model to a table of ``tree_no`` and ``nodes`` that predicts the same probabilities.

    MLlib's margin is half the log-odds, so leaf values are doubled. MLlib routes a value equal to a threshold
    left whereas a model table routes it right, so thresholds are raised to the next representable double.
    """
    path = new_scratch_path(spark)
    model.save(path)
    tree_weight = (
        f"array({', '.join(f'{weight}D' for weight in model.treeWeights)})[treeID]"
    )
    threshold = "split.leftCategoriesOrThreshold[0]"
    next_double = f"{threshold} + greatest(abs({threshold}) * {math.nextafter(2**-53, 1)}D, {math.ulp(0.0)}D)"
    node = f"""if(leftChild < 0,
        struct(NULL, NULL, NULL, NULL, NULL, 2 * {tree_weight} * prediction, impurityStats[0]),
        struct(array{FEATURE_NAMES}[split.featureIndex], {next_double}, leftChild + 0, rightChild + 0, true,
               NULL, impurityStats[0]))"""
    sorted_nodes = f"array_sort(collect_list(struct(id, {node} AS node)), (one, other) -> one.id - other.id).node"
    return (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .groupBy(F.expr("bigint(treeID) AS tree_no"))
        .agg(F.expr(f"CAST({sorted_nodes} AS {TREE_NODES_TYPE}) AS nodes"))
    )
