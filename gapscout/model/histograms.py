"""Histogram-based gradient boosting primitives: per-shard histograms and split finding.

Binning, loss and gain match MLlib's ``GBTClassifier``. During training, a tree's
thresholds are bin indices.
"""

from __future__ import annotations

import math

import numpy as np

from gapscout.catalog import FEATURE_NAMES
from gapscout.model.boosting import BoostingSettings
from gapscout.model.trees import LEAF, find_leaf_indices

BINS = 32
NODE_DTYPE = np.dtype(
    {
        "names": [
            "feature",
            "threshold",
            "missing_left",
            "left",
            "right",
            "value",
            "cover",
        ],
        "formats": ["<i4", "<i4", "?", "<i4", "<i4", "<f8", "<f8"],
    }
)
INITIAL_TREE = np.array([(LEAF, 0, True, LEAF, LEAF, 0.0, 0.0)], NODE_DTYPE)
SLOTS_PER_LEAF = len(FEATURE_NAMES) * BINS
# Multiples of this step sum exactly up to 2**29, so totals do not depend on how cells are sharded.
_QUANTIZATION_STEP = 2.0**-24


def compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the upper edges of one feature's weighted quantile bins, padded with infinity."""
    distinct_values, inverse = np.unique(values, return_inverse=True)
    edges = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(edges) >= BINS:
        cum_weights = np.bincount(inverse, weights).cumsum()
        bin_numbers = np.arange(1, BINS)
        nearest_indices = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2,
            bin_numbers * cum_weights[-1] / BINS,
            "right",
        )
        edge_indices = bin_numbers + np.maximum.accumulate(
            nearest_indices - bin_numbers
        )
        edges = edges[edge_indices[edge_indices < len(edges)]]
    return np.append(edges, np.full(BINS - len(edges), np.inf))


def compute_gradient_stats(
    is_gap: np.ndarray,
    sampling_hashes: np.ndarray,
    log_odds: np.ndarray,
    tree_no: int,
    settings: BoostingSettings,
) -> np.ndarray:
    """Return each cell's contribution to a tree's histograms: count, weight and weighted residual."""
    counts = np.ones(len(is_gap))
    if settings.subsample < 1:
        odd_multiplier = (
            np.random.SeedSequence(tree_no).generate_state(1, np.uint64) | 1
        )
        counts *= sampling_hashes * odd_multiplier / 2.0**64 < settings.subsample
    weights = counts * np.where(is_gap, settings.scale_pos_weight, 1.0)
    residuals = (2 if tree_no else 1) * (2.0 * is_gap - 1 - np.tanh(log_odds / 2))
    return (
        np.rint(np.array([counts, weights, weights * residuals]) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def build_leaf_histograms(
    tree: np.ndarray, bins: np.ndarray, gradient_stats: np.ndarray
) -> np.ndarray:
    """Sum each of the ``gradient_stats`` by slot, a flattened (leaf, feature, bin) index."""
    leaf_no = np.cumsum(tree["feature"] == LEAF) - 1
    slots = (
        bins
        + np.arange(0, SLOTS_PER_LEAF, BINS)[:, None]
        + SLOTS_PER_LEAF * leaf_no[find_leaf_indices(tree, bins)]
    )
    num_slots = SLOTS_PER_LEAF * (leaf_no[-1] + 1)
    return np.array(
        [
            np.bincount(slots.ravel(), np.tile(stat, len(bins)), num_slots)
            for stat in gradient_stats
        ]
    )


def split_leaves(
    tree: np.ndarray,
    leaf_histograms: np.ndarray,
    tree_no: int,
    settings: BoostingSettings,
    seed: int,
) -> np.ndarray:
    """Grow the tree by one level, given the :func:`build_leaf_histograms` output for all its cells."""
    left = leaf_histograms.reshape(3, -1, len(FEATURE_NAMES), BINS).cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
        )
    gains = np.where(
        (np.minimum(left[0], right[0]) >= settings.min_leaf_rows)
        & (gains >= settings.min_gain),
        gains,
        0,
    )
    step_size = 2 * (settings.learning_rate if tree_no else 1)

    def make_leaf(weight: float, residual: float) -> tuple:
        return (
            LEAF,
            0,
            True,
            LEAF,
            LEAF,
            step_size * residual / weight if weight else 0.0,
            weight,
        )

    nodes = tree.tolist()
    for leaf_no, node_idx in enumerate(np.flatnonzero(tree["feature"] == LEAF)):
        if settings.colsample < 1:
            shuffled_features = np.random.default_rng(
                [seed % 2**64, tree_no, node_idx]
            ).permutation(len(FEATURE_NAMES))
            gains[
                leaf_no,
                shuffled_features[
                    math.ceil(settings.colsample * len(shuffled_features)) :
                ],
            ] = 0
        feature, last_left_bin = divmod(gains[leaf_no].argmax(), BINS)
        nodes[node_idx] = make_leaf(*total[1:, leaf_no, 0, 0])
        if settings.max_depth > 0 and gains[leaf_no, feature, last_left_bin] > 0:
            nodes[node_idx] = (
                feature,
                last_left_bin + 1,
                True,
                len(nodes),
                len(nodes) + 1,
                0.0,
                total[1, leaf_no, 0, 0],
            )
            nodes += [
                make_leaf(*child_stats[1:, leaf_no, feature, last_left_bin])
                for child_stats in (left, right)
            ]
    return np.array(nodes, NODE_DTYPE)


def to_model_table_nodes(tree: np.ndarray, edges: np.ndarray) -> list[dict]:
    """Convert a fitted tree to model table ``nodes``, where a value equal to a threshold is routed right."""
    return [
        (
            {"leaf_value": value, "cover": cover}
            if feature == LEAF
            else {
                "feature_name": FEATURE_NAMES[feature],
                "threshold": math.nextafter(
                    edges[feature, first_right_bin - 1], math.inf
                ),
                "left_child": left,
                "right_child": right,
                "missing_left": missing_left,
                "cover": cover,
            }
        )
        for feature, first_right_bin, missing_left, left, right, value, cover in tree.tolist()
    ]
