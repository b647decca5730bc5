"""Per-market gap models. The number of models grows with the data, so they are kept in DataFrames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, GAP_SCORE, feature_array
from gapscout.model.boosting import SEED, BoostingSettings
from gapscout.model.market_boosting import fit_boosted_trees_by_market
from gapscout.model.trees import decode_trees, feature_columns, gap_probability
from gapscout.operators.skew import LookupTable

MIN_ROWS_PER_CLASS = 25
MAX_ROWS_IN_TASK = 100_000


def markets_with_enough_labels(
    snapshot: DataFrame, min_rows_per_class: int = MIN_ROWS_PER_CLASS
) -> DataFrame:
    """Return markets with enough labels per class to train on, with ``cells`` and ``training_cells`` counts."""
    minority_count_sql = (
        f"least(count_if({GAP_LABEL} = 1), count_if({GAP_LABEL} = 0)) AS smaller_class"
    )
    return (
        snapshot.groupBy("market_id")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(f"count({GAP_LABEL}) AS training_cells"),
            F.expr(minority_count_sql),
        )
        .filter(f"smaller_class >= {int(min_rows_per_class)}")
        .drop("smaller_class")
    )


def fit_market_models(
    labeled_df: DataFrame,
    markets: DataFrame,
    settings: BoostingSettings,
    seed: int = SEED,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Fit boosted trees for each market in ``markets``, using only that market's rows.

    All markets are trained in the same Spark jobs. Each is split into shards of at most roughly
    ``max_rows_in_task`` rows. Sharding does not affect the fitted trees.
    """
    return fit_boosted_trees_by_market(
        labeled_df, markets, settings, seed, max_rows_in_task
    )


def score_with_market_models(
    snapshot: DataFrame,
    markets: DataFrame,
    trees: DataFrame,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Score the cells in ``markets``, sharding each market and replicating its trees to every shard."""
    shard_counts = markets.selectExpr(
        "market_id",
        "training_cells",
        f"int(ceil(cells / {int(max_rows_in_task)})) AS shards",
    )
    output_columns = ["h3_index", "market_id", GAP_LABEL, "training_cells"]
    market_cells = LookupTable(shard_counts, ["market_id"]).attach_to(snapshot, "inner")
    cells = market_cells.select(
        *output_columns,
        F.expr("pmod(hash(h3_index), shards) AS shard"),
        feature_array().alias("features"),
    )
    models = trees.join(shard_counts, "market_id").selectExpr(
        "market_id AS model_market",
        "explode(sequence(0, shards - 1)) AS model_shard",
        "tree_no",
        "nodes",
    )

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        scores = (
            gap_probability(decode_trees(model), feature_columns(shard["features"]))
            if len(shard)
            else np.empty(0)
        )
        return shard.select(output_columns).append_column(GAP_SCORE, pa.array(scores))

    schema = f"h3_index string, market_id string, {GAP_LABEL} bigint, training_cells bigint, {GAP_SCORE} double"
    by_shard = cells.groupBy("market_id", "shard").cogroup(
        models.groupBy("model_market", "model_shard")
    )
    return by_shard.applyInArrow(score_shard, schema)
