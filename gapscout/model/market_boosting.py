"""Train one gradient-boosted model per market, with all markets sharing the same Spark jobs.

Cells are binned once and packed into shards of bounded size, one row per shard. Each tree level is
grown from histograms computed per shard and aggregated by market. The sums are exact, so the
trees do not depend on the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, feature_array
from gapscout.model import histograms
from gapscout.model.boosting import MISSING_VALUE, BoostingSettings
from gapscout.model.histograms import BINS, NODE_DTYPE, INITIAL_TREE, SLOTS_PER_LEAF
from gapscout.model.trees import LEAF, feature_columns, find_leaf_indices
from gapscout.operators.skew import LookupTable
from gapscout.session import get_shuffle_partitions
from gapscout.sources.schemas import TREE_NODES_TYPE
from gapscout.sources.scratch import drop_scratch_table, materialize

# As in MLlib, a market's bin edges come from a sample of about this size. All cells are binned and used for training.
_BIN_EDGE_SAMPLE_SIZE = 10_000
_MODEL_SCHEMA = "market_id string, trees array<binary>"
_HISTOGRAM_COLUMNS = ("cells", "weight", "residual")


def fit_boosted_trees_by_market(
    labeled: DataFrame,
    markets: DataFrame,
    settings: BoostingSettings,
    seed: int,
    cells_per_shard: int,
) -> DataFrame:
    """Return fitted ``tree_no`` and ``nodes`` per ``market_id`` in ``markets``, which must have ``training_cells``."""
    fractions = (settings.learning_rate, settings.subsample, settings.colsample)
    non_negative_params = (
        settings.n_estimators - 1,
        settings.min_leaf_rows - 1,
        settings.max_depth,
        settings.min_gain,
    )
    if (
        not all(0 < fraction <= 1 for fraction in fractions)
        or min(*non_negative_params, settings.scale_pos_weight) < 0
    ):
        raise ValueError(f"a boosting setting is out of range: {settings}")

    shard_counts = markets.selectExpr(
        "market_id",
        "training_cells",
        f"int(ceil(training_cells / {int(cells_per_shard)})) AS shards",
    )
    total_cells, max_shards = shard_counts.selectExpr(
        "coalesce(sum(training_cells), 0)", "coalesce(max(shards), 0)"
    ).first()
    # Set the partition count explicitly: boosting costs far more per byte than AQE assumes when it sizes partitions.
    num_partitions = max(
        get_shuffle_partitions(labeled.sparkSession), total_cells // cells_per_shard
    )
    cells = (
        LookupTable(shard_counts, ["market_id"])
        .attach_to(labeled, "inner")
        .select(
            *shard_counts.columns,
            F.expr("pmod(hash(h3_index), shards) AS shard"),
            F.xxhash64(F.lit(seed), "h3_index").alias("draw"),
            F.expr(f"{GAP_LABEL} = 1 AS is_gap"),
            feature_array().alias("features"),
        )
    )
    edges = materialize(_compute_market_bin_edges(cells, settings, num_partitions))
    shards = materialize(
        _build_binned_shards(
            cells, edges.join(shard_counts, "market_id"), num_partitions
        )
    )

    models = _boost_without_shuffle(
        shards.where("shards = 1").repartition(num_partitions, "market_id"),
        settings,
        seed,
    )
    if max_shards > 1:
        large_market_shards = materialize(
            shards.where("shards > 1").repartition(num_partitions)
        )
        models = models.unionByName(
            _boost_across_shards(large_market_shards, settings, seed)
        )
    return _to_model_table(models.join(edges, "market_id"))


def _compute_market_bin_edges(
    cells: DataFrame, settings: BoostingSettings, num_partitions: int
) -> DataFrame:
    """Return one row per market with the bin ``edges`` of all features."""

    def compute_edges(market: pa.Table) -> pa.Table:
        weights = np.where(market["is_gap"].to_numpy(), settings.scale_pos_weight, 1.0)
        edges = np.array(
            [
                histograms.compute_bin_edges(values, weights)
                for values in _imputed_feature_columns(market)
            ]
        )
        return pa.table(
            {"market_id": market["market_id"][:1], "edges": [edges.tobytes()]}
        )

    sample = cells.where(
        f"pmod(draw, training_cells) < {_BIN_EDGE_SAMPLE_SIZE}"
    ).select("market_id", "is_gap", "features")
    by_market = sample.repartition(num_partitions, "market_id").groupBy("market_id")
    return by_market.applyInArrow(compute_edges, "market_id string, edges binary")


def _build_binned_shards(
    cells: DataFrame, edges: DataFrame, num_partitions: int
) -> DataFrame:
    """Bin the features and pack them into one row per shard, using one byte per cell and feature."""

    def pack_shard(shard: pa.Table, market: pa.Table) -> pa.Table:
        bin_edges = np.frombuffer(market["edges"][0].as_py()).reshape(-1, BINS)
        bins = np.array(
            [
                np.searchsorted(*edges_and_values)
                for edges_and_values in zip(bin_edges, _imputed_feature_columns(shard))
            ],
            np.uint8,
        )
        arrays = {
            "bins": bins,
            "is_gap": shard["is_gap"].to_numpy(),
            "draws": shard["draw"].to_numpy(),
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {"market_id": market["edge_market"], "shards": market["shards"], **packed}
        )

    shard_keys = ["market_id", "shard"]
    edge_keys = ["edge_market", "edge_shard"]
    replicated_edges = edges.selectExpr(
        "market_id AS edge_market",
        "explode(sequence(0, shards - 1)) AS edge_shard",
        "shards",
        "edges",
    )
    by_shard = (
        cells.select(*shard_keys, "draw", "is_gap", "features")
        .repartition(num_partitions, *shard_keys)
        .groupBy(*shard_keys)
    )
    cogrouped = by_shard.cogroup(
        replicated_edges.repartition(num_partitions, *edge_keys).groupBy(*edge_keys)
    )
    return cogrouped.applyInArrow(
        pack_shard,
        "market_id string, shards int, bins binary, is_gap binary, draws binary",
    )


def _boost_across_shards(
    shards: DataFrame, settings: BoostingSettings, seed: int
) -> DataFrame:
    """Train multi-shard markets, growing each market's current tree by one level per pass over the shards."""
    models = (
        shards.select("market_id")
        .distinct()
        .withColumn("trees", F.array().cast("array<binary>"))
    )
    last_checkpoint = models = materialize(models)
    for _ in range(settings.n_estimators):
        models = models.withColumn(
            "trees", F.array_append("trees", F.lit(INITIAL_TREE.tobytes()))
        )
        for _ in range(max(settings.max_depth, 1)):
            models = materialize(
                _grow_one_level(
                    models,
                    _aggregate_market_histograms(shards, models, settings),
                    settings,
                    seed,
                )
            )
            drop_scratch_table(last_checkpoint)
            last_checkpoint = models
    return models


def _aggregate_market_histograms(
    shards: DataFrame, models: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Aggregate the leaf histograms of each market's current tree by market and ``slot``."""

    def build_shard_histograms(shard: dict) -> dict:
        bins, is_gap, sampling_hashes = _unpack_shard(shard)
        *fitted_trees, tree = _deserialize_trees(shard["trees"])
        log_odds = sum(
            (_leaf_values(fitted_tree, bins) for fitted_tree in fitted_trees),
            np.zeros(len(is_gap)),
        )
        leaf_histograms = histograms.build_leaf_histograms(
            tree,
            bins,
            histograms.compute_gradient_stats(
                is_gap, sampling_hashes, log_odds, len(fitted_trees), settings
            ),
        )
        slots = np.flatnonzero(leaf_histograms[0])
        return {
            "market_id": [shard["market_id"]] * len(slots),
            "slot": slots,
            **dict(zip(_HISTOGRAM_COLUMNS, leaf_histograms[:, slots])),
        }

    schema = f"market_id string, slot bigint, {', '.join(f'{name} double' for name in _HISTOGRAM_COLUMNS)}"
    shard_histograms = _map_rows(
        shards.join(models, "market_id"), build_shard_histograms, schema
    )
    return shard_histograms.groupBy("market_id", "slot").agg(
        *[F.sum(name).alias(name) for name in _HISTOGRAM_COLUMNS]
    )


def _grow_one_level(
    models: DataFrame,
    market_histograms: DataFrame,
    settings: BoostingSettings,
    seed: int,
) -> DataFrame:
    """Split the leaves of each model's current tree and return the updated models."""

    def grow_tree(slots: pa.Table, model: pa.Table) -> pa.Table:
        *fitted_trees, tree = _deserialize_trees(model["trees"][0].as_py())
        leaf_histograms = np.zeros(
            (
                len(_HISTOGRAM_COLUMNS),
                SLOTS_PER_LEAF * np.count_nonzero(tree["feature"] == LEAF),
            )
        )
        leaf_histograms[:, slots["slot"].to_numpy()] = [
            slots[name].to_numpy() for name in _HISTOGRAM_COLUMNS
        ]
        fitted_trees.append(
            histograms.split_leaves(
                tree, leaf_histograms, len(fitted_trees), settings, seed
            )
        )
        return pa.table(
            {
                "market_id": model["model_market"],
                "trees": [[tree.tobytes() for tree in fitted_trees]],
            }
        )

    by_market = models.selectExpr("market_id AS model_market", "trees").groupBy(
        "model_market"
    )
    return (
        market_histograms.groupBy("market_id")
        .cogroup(by_market)
        .applyInArrow(grow_tree, _MODEL_SCHEMA)
    )


def _boost_without_shuffle(
    shards: DataFrame, settings: BoostingSettings, seed: int
) -> DataFrame:
    """Train single-shard markets, whose histograms are complete without a shuffle between tree levels."""

    def fit_shard(shard: dict) -> dict:
        bins, is_gap, sampling_hashes = _unpack_shard(shard)
        fitted_trees, log_odds = [], np.zeros(len(is_gap))
        for tree_no in range(settings.n_estimators):
            tree = INITIAL_TREE
            gradient_stats = histograms.compute_gradient_stats(
                is_gap, sampling_hashes, log_odds, tree_no, settings
            )
            for _ in range(max(settings.max_depth, 1)):
                tree = histograms.split_leaves(
                    tree,
                    histograms.build_leaf_histograms(tree, bins, gradient_stats),
                    tree_no,
                    settings,
                    seed,
                )
            log_odds += _leaf_values(tree, bins)
            fitted_trees.append(tree.tobytes())
        return {"market_id": [shard["market_id"]], "trees": [fitted_trees]}

    return _map_rows(shards, fit_shard, _MODEL_SCHEMA)


def _to_model_table(models: DataFrame) -> DataFrame:
    """Return one row per tree, converting thresholds from bin indices to feature values with the market's ``edges``."""

    def unpack_model(model: dict) -> dict:
        edges = np.frombuffer(model["edges"]).reshape(-1, BINS)
        nodes = [
            histograms.to_model_table_nodes(tree, edges)
            for tree in _deserialize_trees(model["trees"])
        ]
        return {
            "market_id": [model["market_id"]] * len(nodes),
            "tree_no": range(len(nodes)),
            "nodes": nodes,
        }

    return _map_rows(
        models,
        unpack_model,
        f"market_id string, tree_no bigint, nodes {TREE_NODES_TYPE}",
    )


def _map_rows(df: DataFrame, row_fn: Callable[[dict], dict], schema: str) -> DataFrame:
    """Flat-map each row through ``row_fn``, which returns its output rows as a dict of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict(row_fn(row), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _imputed_feature_columns(cells: pa.Table) -> np.ndarray:
    return np.fmax(feature_columns(cells["features"]), MISSING_VALUE)


def _unpack_shard(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bins = np.frombuffer(shard["bins"], np.uint8).reshape(len(FEATURE_NAMES), -1)
    return (
        bins,
        np.frombuffer(shard["is_gap"], bool),
        np.frombuffer(shard["draws"], np.uint64),
    )


def _deserialize_trees(trees: Sequence[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(tree, NODE_DTYPE) for tree in trees]


def _leaf_values(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return tree["value"].take(find_leaf_indices(tree, bins))
