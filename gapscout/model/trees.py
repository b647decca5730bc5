"""Decision trees as NumPy arrays, with vectorised scoring and SHAP values for a batch of cells.

Throughout this module, ``feature_matrix`` has one row per catalog feature and one column per cell.
Missing values are NaN.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapscout.catalog import FEATURE_NAMES

LEAF = -1
# Descending one level costs about five split evaluations, so small trees evaluate every split instead.
_SMALL_TREE_NODES = 70

# Gauss-Legendre points and weights on [0, 1], keyed by the number of points.
_QUADRATURES = {
    count: ((points + 1) / 2, weights / 2)
    for count in range(1, len(FEATURE_NAMES) // 2 + 2)
    for points, weights in [np.polynomial.legendre.leggauss(count)]
}


def decode_trees(model_table: pa.Table) -> list[np.recarray]:
    """Decode a model table into one node array per tree, in ``tree_no`` order, mapping feature names to indices."""
    trees = model_table.sort_by("tree_no")["nodes"].combine_chunks()
    nodes = trees.flatten()
    names = nodes.field("feature_name")
    unknown_features = set(names.drop_null().unique().to_pylist()).difference(
        FEATURE_NAMES
    )
    if unknown_features:
        raise ValueError(
            f"the model splits on features outside the catalog: {sorted(unknown_features)}"
        )
    fields = {
        "feature": pc.index_in(names, pa.array(FEATURE_NAMES, names.type)).fill_null(
            LEAF
        ),
        "threshold": nodes.field("threshold"),
        "missing_left": nodes.field("missing_left").fill_null(False),
        "left": nodes.field("left_child").fill_null(LEAF),
        "right": nodes.field("right_child").fill_null(LEAF),
        "value": nodes.field("leaf_value").fill_null(0.0),
        "cover": nodes.field("cover"),
    }
    node_records = np.rec.fromarrays(
        [field.to_numpy(zero_copy_only=False) for field in fields.values()],
        names=list(fields),
    )
    return np.split(node_records, np.cumsum(trees.value_lengths().to_numpy())[:-1])


def feature_columns(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of feature arrays to a ``feature_matrix``."""
    values = pc.list_flatten(features).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(-1, len(FEATURE_NAMES)).T)


def _goes_left(values: np.ndarray, threshold: float, missing_left: bool) -> np.ndarray:
    return ~(values >= threshold) if missing_left else values < threshold


def find_leaf_indices(tree: np.recarray, feature_matrix: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each cell reaches."""
    return (
        _traverse_by_levels(tree, feature_matrix)
        if len(tree) > _SMALL_TREE_NODES
        else _traverse_by_splits(tree.tolist(), 0, feature_matrix)
    )


def _traverse_by_splits(
    nodes: list[tuple], node_idx: int, feature_matrix: np.ndarray
) -> np.ndarray:
    """Find leaf indices by evaluating every split on all cells."""
    feature, threshold, missing_left, left, right, _, _ = nodes[node_idx]
    if feature == LEAF:
        return np.int32(node_idx)
    left_leaves = _traverse_by_splits(nodes, left, feature_matrix)
    right_leaves = _traverse_by_splits(nodes, right, feature_matrix)
    return right_leaves + _goes_left(
        feature_matrix[feature], threshold, missing_left
    ) * (left_leaves - right_leaves)


def _traverse_by_levels(tree: np.recarray, feature_matrix: np.ndarray) -> np.ndarray:
    """Find leaf indices level by level, evaluating only the splits on each cell's decision path."""
    is_leaf = tree["feature"] == LEAF
    cell_idx = np.arange(feature_matrix.shape[1])
    children = np.where(
        is_leaf, np.arange(len(tree)), [tree["right"], tree["left"]]
    ).T.ravel()
    row_offsets = np.where(is_leaf, 0, tree["feature"]).astype(np.intp) * len(cell_idx)
    thresholds = tree["threshold"].copy()
    missing_left = tree["missing_left"].copy()
    node_idx = np.zeros(len(cell_idx), np.intp)
    while not is_leaf.take(node_idx).all():
        values = feature_matrix.take(row_offsets.take(node_idx) + cell_idx)
        node_idx = children.take(
            2 * node_idx
            + (
                (values < thresholds.take(node_idx))
                | np.isnan(values) & missing_left.take(node_idx)
            )
        )
    return node_idx


def gap_probability(
    trees: Sequence[np.recarray], feature_matrix: np.ndarray
) -> np.ndarray:
    """Return each cell's gap probability, the sigmoid of its summed leaf values."""
    log_odds = np.zeros(feature_matrix.shape[1])
    for tree in trees:
        log_odds += tree["value"].take(find_leaf_indices(tree, feature_matrix))
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def expected_log_odds(trees: Sequence[np.recarray]) -> float:
    """Return the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
    leaves_by_tree = [tree[tree["feature"] == LEAF] for tree in trees]
    return float(
        sum(
            np.average(leaves["value"], weights=leaves["cover"])
            for leaves in leaves_by_tree
        )
    )


def shapley_values(
    trees: Sequence[np.recarray], feature_matrix: np.ndarray
) -> np.ndarray:
    """Compute exact path-dependent Shapley values (Lundberg, Erion and Lee, 2018), shaped like ``feature_matrix``.

    A leaf's contribution to a cell depends only on which path features satisfy their split
    conditions. Contributions are therefore precomputed once per match pattern and then looked
    up for each cell (Yang, 2021).
    """
    values = np.zeros(feature_matrix.shape)
    for tree in trees:
        for leaf_value, path in _leaf_paths(tree.tolist(), 0, feature_matrix, {}):
            cover_fractions = np.array([fraction for fraction, _ in path.values()])
            match_masks = np.array([mask for _, mask in path.values()])
            if 2 ** len(path) > feature_matrix.shape[1]:
                values[list(path)] += leaf_value * _marginal_gains(
                    cover_fractions, match_masks
                )
                continue
            bits = np.arange(len(path), dtype=np.min_scalar_type(2 ** len(path) - 1))[
                :, None
            ]
            gains = leaf_value * _marginal_gains(
                cover_fractions, (np.arange(2 ** len(path)) >> bits) & 1
            )
            pattern = np.bitwise_or.reduce(match_masks * (1 << bits)).astype(np.intp)
            for feature, gain_by_pattern in zip(path, gains):
                values[feature] += gain_by_pattern.take(pattern, mode="clip")
    return values


def _leaf_paths(
    nodes: list[tuple], node_idx: int, feature_matrix: np.ndarray, path: dict
) -> Iterator[tuple[float, dict]]:
    """Yield the value and decision path of each leaf below a split.

    A path maps each split feature to the fraction of training weight that satisfies all of that
    feature's conditions, and a boolean mask of the cells that satisfy them.
    """
    feature, threshold, missing_left, left, right, value, cover = nodes[node_idx]
    if feature == LEAF:
        if path:
            yield value, path
        return
    cover_fraction, match_mask = path.get(feature, (1.0, True))
    goes_left = _goes_left(feature_matrix[feature], threshold, missing_left)
    for child, branch_mask in ((left, goes_left), (right, ~goes_left)):
        path_entry = (
            cover_fraction * nodes[child][-1] / cover,
            match_mask & branch_mask,
        )
        yield from _leaf_paths(
            nodes, child, feature_matrix, {**path, feature: path_entry}
        )


def _marginal_gains(cover_fractions: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Compute each path feature's Shapley value for the probability of reaching the leaf, per ``match_masks`` column.

    The probability is a product with one factor per feature: its cover fraction if absent from the coalition,
    otherwise 0 or 1. The Shapley value is the integral of a polynomial over the probability that each other
    feature is included (Owen, 1972). The number of quadrature points is chosen to make the integral exact.
    """
    inclusion_probs, weights = _QUADRATURES[(len(cover_fractions) + 1) // 2]
    delta = match_masks - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + delta[:, :, None] * inclusion_probs
    return delta * (factors.prod(axis=0) / factors * weights).sum(axis=2)
