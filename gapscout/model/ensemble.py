"""Batch scoring and SHAP explanations for a saved gap model.

Every model, regardless of how it was trained, is stored as a table with one row of ``nodes`` per ``tree_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gapscout.catalog import GAP_SCORE, feature_array, feature_name_at
from gapscout.model.trees import (
    decode_trees,
    expected_log_odds,
    feature_columns,
    gap_probability,
    shapley_values,
)
from gapscout.session import get_shuffle_partitions

# About 150 MB once broadcast; eight times the largest model that tuning can produce.
MAX_NODES = 4_000_000
# The name of a model produced by a training run.
TRAINED = "trained"


class TreeEnsemble:
    """A tree ensemble that is validated for size and broadcast to the executors."""

    def __init__(self, trees: DataFrame, name: str = TRAINED):
        self.name = name
        model_table = trees.select("tree_no", "nodes")
        node_count = model_table.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
        if node_count == 0:
            raise ValueError(f"no tree nodes are saved for the model {name!r}")
        if node_count > MAX_NODES:
            raise ValueError(
                f"the model {name!r} has {node_count} nodes; at most {MAX_NODES} can be broadcast"
            )
        decoded_trees = decode_trees(model_table.toArrow())
        self.base_value = expected_log_odds(decoded_trees)
        self._trees = trees.sparkSession.sparkContext.broadcast(decoded_trees)

    @classmethod
    def named(cls, model_trees: DataFrame, model_name: str) -> TreeEnsemble:
        """Load a model by ``model_name`` from a table that holds several models."""
        return cls(model_trees.filter(F.col("model_name") == model_name), model_name)

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the predicted gap probability for each row."""
        return self._per_batch(
            df, keep, StructField(GAP_SCORE, DoubleType()), _predict_probabilities
        )

    def shapley_arrays(self, snapshot: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and each cell's exact ``shap_values`` (log-odds), in catalog order."""
        # Repartition explicitly: SHAP costs far more per byte than AQE assumes when it sizes partitions.
        repartitioned = snapshot.repartition(
            get_shuffle_partitions(snapshot.sparkSession), "h3_index"
        )
        return self._per_batch(
            repartitioned,
            keep,
            StructField("shap_values", ArrayType(DoubleType())),
            _compute_attributions,
        )

    def explain(
        self, snapshot: DataFrame, keep: Sequence[str] = ("h3_index",)
    ) -> DataFrame:
        """Return one row per cell and ``feature_name`` with its ``shap_value``.

        A cell's SHAP values and ``base_value`` sum to its predicted log-odds.
        """
        shap_arrays = self.shapley_arrays(snapshot, keep)
        return shap_arrays.selectExpr(
            *keep, "posexplode(shap_values) AS (position, shap_value)"
        ).select(
            *keep,
            feature_name_at("position").alias("feature_name"),
            "shap_value",
            F.lit(self.base_value).alias("base_value"),
        )

    def _per_batch(
        self,
        df: DataFrame,
        keep: Sequence[str],
        output_field: StructField,
        batch_fn: Callable,
    ) -> DataFrame:
        broadcast_trees = self._trees
        keep_cols = list(keep)

        def append_output_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                output = batch_fn(
                    broadcast_trees.value, feature_columns(batch["_features"])
                )
                yield batch.select(keep_cols).append_column(output_field.name, output)

        inputs = df.select(*keep_cols, feature_array().alias("_features"))
        return inputs.mapInArrow(
            append_output_column, StructType([*inputs.schema.fields[:-1], output_field])
        )


def _predict_probabilities(
    trees: Sequence[np.recarray], columns: np.ndarray
) -> pa.Array:
    return pa.array(gap_probability(trees, columns))


def _compute_attributions(
    trees: Sequence[np.recarray], columns: np.ndarray
) -> pa.Array:
    num_features, num_cells = columns.shape
    offsets = np.arange(num_cells + 1, dtype=np.int32) * num_features
    return pa.ListArray.from_arrays(offsets, shapley_values(trees, columns).T.ravel())
