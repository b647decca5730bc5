"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

A node partitions fingerprints by their distance to a vantage point. By the triangle inequality, the
distances of two fingerprints that are ``r`` bits apart differ by at most ``r``. If the two branches
overlap by ``r``, every matching pair is therefore contained in one of them, and no cross-branch comparison
is needed. The top levels of the tree partition fingerprints into overlapping shards; tasks build the subtrees.

Distances between random fingerprints concentrate around their mean, so a wide overlap would replicate most
fingerprints at every level. Instead, the root forks into two trees, one for each half of the bits. A pair within
radius 3 differs by at most 1 bit in one of the halves, and that tree needs an overlap of only 1. A dense
cluster that no vantage point can split forks again in the same way until no overlap is needed. A large
group of near-duplicates is therefore distributed across shards like any other fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.session import get_shuffle_partitions

MAX_SAMPLE_ROWS = 1_000_000
MAX_SHARD_ROWS = 500_000
_MIN_SHARD_ROWS = 256
_SAMPLES_PER_SHARD = 32
_LEAF_ROWS = 256
# A fork doubles the fingerprints. Up to this size, brute-force comparison is cheaper.
_MAX_UNSPLIT_ROWS = 4_096
_VANTAGE_TRIALS = 3
# An overlapping split is worthwhile if its branches retain at most this fraction of the node's candidate pairs.
_MAX_REMAINING_PAIR_RATIO = 0.8
_ALL_BITS = (1 << 64) - 1
_SPLIT_FIELDS = [
    ("vantage", "u8"),
    ("mask", "u8"),
    ("inner_max", "i2"),
    ("outer_min", "i2"),
]
_NODE_DTYPE = np.dtype([*_SPLIT_FIELDS, ("reach", "i2"), ("first_child", "i4")])


class SearchScope(NamedTuple):
    """The matching pairs a node must find: those within Hamming distance ``reach`` on the bits of ``mask``."""

    mask: int
    reach: int

    def halves(self) -> tuple[SearchScope, SearchScope]:
        """Split into two narrower scopes that together cover all pairs in this one. ``reach`` must be positive."""
        bits = [1 << bit for bit in range(64) if self.mask >> bit & 1]
        return SearchScope(sum(bits[::2]), self.reach // 2), SearchScope(
            sum(bits[1::2]), (self.reach - 1) // 2
        )


class Split(NamedTuple):
    """Two overlapping ranges of the distance to ``vantage``, measured on the bits of ``mask``."""

    vantage: np.uint64
    mask: np.uint64
    inner_max: int
    outer_min: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points in the inner and outer branches."""
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return points[distance <= self.inner_max], points[distance >= self.outer_min]


# With an empty mask every distance is zero, so both branches receive all points.
_FORK_SPLIT = Split(np.uint64(0), np.uint64(0), 0, 0)


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    max_shard_rows: int = MAX_SHARD_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` is a materialized table of distinct ``bits``. Each shard finds all its pairs but emits at
    most one edge per fingerprint, avoiding quadratic output for dense clusters. For the row limits, see
    :func:`build_overlapping_shards`.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["bits"].to_numpy())
        parents = np.arange(len(points))
        scope = SearchScope(
            *top_tree.value[["mask", "reach"]][shard["shard"][0].as_py()].item()
        )
        for pair in find_pairs_within_radius(points.view(np.uint64), radius, scope):
            _union(
                parents,
                *(np.searchsorted(points, side.view(np.int64)) for side in pair),
            )
        non_roots = np.flatnonzero(parents != np.arange(len(points)))
        return pa.table(
            {"one": points[non_roots], "other": points[_find(parents, non_roots)]}
        )

    sharded_df, top_tree = build_overlapping_shards(
        fingerprints, radius, max_shard_rows, max_sample_rows
    )
    by_shard = sharded_df.repartition(
        get_shuffle_partitions(sharded_df.sparkSession), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(find_shard_edges, "one bigint, other bigint")


def build_overlapping_shards(
    fingerprints: DataFrame,
    radius: int,
    max_shard_rows: int = MAX_SHARD_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> tuple[DataFrame, Broadcast]:
    """Assign fingerprints to overlapping shards so that every pair within ``radius`` shares a shard.

    Returns rows of ``shard`` and ``bits``, and the broadcast top tree. The tree is built from a sample of
    at most ``max_sample_rows``, which bounds the broadcast size and affects only how closely shards
    respect ``max_shard_rows``. Every fingerprint is assigned to a shard.
    """
    spark = fingerprints.sparkSession
    total_rows = fingerprints.count()
    shard_rows = min(
        max_shard_rows,
        max(total_rows // get_shuffle_partitions(spark), _MIN_SHARD_ROWS),
    )
    fraction = min(
        _SAMPLES_PER_SHARD / shard_rows, max_sample_rows / max(total_rows, 1)
    )
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("bits"), F.lit(1 << 40)) < fraction * (1 << 40)
    ).select("bits")
    sample = np.sort(
        sample_df.limit(max_sample_rows).toArrow()["bits"].to_numpy()
    ).view(np.uint64)
    top_tree = spark.sparkContext.broadcast(
        _build_top_tree(sample, radius, fraction * _MAX_UNSPLIT_ROWS)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf_ids, points in _route_to_leaves(
                top_tree.value, batch["bits"].to_numpy().view(np.uint64)
            ):
                yield pa.record_batch(
                    {"shard": leaf_ids, "bits": points.view(np.int64)}
                )

    return (
        fingerprints.select("bits").mapInArrow(
            assign_shards, "shard bigint, bits bigint"
        ),
        top_tree,
    )


def find_pairs_within_radius(
    points: np.ndarray,
    radius: int,
    scope: SearchScope | None = None,
    max_undivided: int = _MAX_UNSPLIT_ROWS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within ``radius``, possibly with duplicates.

    If ``scope`` is given, only the pairs in that scope are guaranteed to be included.
    """
    stack = [(points, scope or SearchScope(_ALL_BITS, radius))]
    while stack:
        node_points, scope = stack.pop()
        if len(node_points) > _LEAF_ROWS and (
            split_result := _split_node(node_points, scope, radius, max_undivided)
        ):
            split, child_scopes = split_result
            stack += zip(split.branches(node_points), child_scopes)
        else:
            yield from _find_leaf_pairs(node_points, radius)


def _find_leaf_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare all pairs block by block, since a leaf that cannot be split may hold thousands of points."""
    blocks = [
        points[start : start + _LEAF_ROWS]
        for start in range(0, len(points), _LEAF_ROWS)
    ]
    for left, right in combinations_with_replacement(blocks, 2):
        left_idx, right_idx = np.divmod(
            np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
            len(right),
        )
        if (pair_mask := (left_idx < right_idx) | (left is not right)).any():
            yield left[left_idx[pair_mask]], right[right_idx[pair_mask]]


def _split_node(
    points: np.ndarray, scope: SearchScope, radius: int, max_undivided: float
) -> tuple[Split, Sequence[SearchScope]] | None:
    """Return a node's split and the scopes of its two children, or ``None`` for a leaf."""
    if radius and scope.mask == _ALL_BITS:
        return _FORK_SPLIT, scope.halves()
    varying_bits = int(np.bitwise_or.reduce(points ^ points[0]))
    if varying_bits.bit_count() <= radius:
        return None
    # Once all points are within ``scope.reach`` of each other on the masked bits, only other bits can separate them.
    is_exhausted = (scope.mask & varying_bits).bit_count() <= scope.reach
    scope = (
        SearchScope(varying_bits, radius)
        if is_exhausted
        else SearchScope(scope.mask & varying_bits, scope.reach)
    )
    if split := _choose_split(points, scope):
        return split, (scope, scope)
    return (_FORK_SPLIT, scope.halves()) if len(points) > max_undivided else None


def _choose_split(points: np.ndarray, scope: SearchScope) -> Split | None:
    """Return the candidate split that leaves the fewest pairs, or ``None`` if it prunes too few.

    A split without overlap is always accepted.
    """
    mask, overlap = np.uint64(scope.mask), scope.reach
    vantages = points[
        np.arange(_VANTAGE_TRIALS) * (len(points) - 1) // (_VANTAGE_TRIALS - 1)
    ]
    histograms = [
        np.bincount(np.bitwise_count((points ^ vantage) & mask), minlength=65)
        for vantage in vantages
    ]
    cdf = np.cumsum(histograms, axis=1) / len(points)
    pair_ratios = cdf[:, overlap:] ** 2 + (1 - cdf[:, : 65 - overlap]) ** 2
    best_trial, inner_only_max = np.unravel_index(
        pair_ratios.argmin(), pair_ratios.shape
    )
    if overlap and pair_ratios[best_trial, inner_only_max] > _MAX_REMAINING_PAIR_RATIO:
        return None
    return Split(
        vantages[best_trial],
        mask,
        int(inner_only_max) + overlap,
        int(inner_only_max) + 1,
    )


def _build_top_tree(
    sample: np.ndarray, radius: int, max_undivided: float
) -> np.ndarray:
    """Build a node array from the sample. Siblings are adjacent; a leaf has ``first_child`` 0 and stores its scope."""
    nodes = [None]
    stack = [(0, (sample, SearchScope(_ALL_BITS, radius)))]
    while stack:
        node_id, (points, scope) = stack.pop()
        if len(points) > _SAMPLES_PER_SHARD and (
            split_result := _split_node(points, scope, radius, max_undivided)
        ):
            split, child_scopes = split_result
            nodes[node_id] = (*split, scope.reach, len(nodes))
            stack += enumerate(zip(split.branches(points), child_scopes), len(nodes))
            nodes += [None, None]
        else:
            nodes[node_id] = (0, scope.mask, 0, 0, scope.reach, 0)
    return np.array(nodes, _NODE_DTYPE)


def _route_to_leaves(
    nodes: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the tree level by level, yielding leaf ids and the points routed to them."""
    node_ids = np.zeros(len(points), np.int64)
    while len(points):
        is_leaf = nodes["first_child"][node_ids] == 0
        if is_leaf.any():
            yield node_ids[is_leaf], points[is_leaf]
        node = nodes[node_ids[~is_leaf]]
        points = points[~is_leaf]
        distance = np.bitwise_count((points ^ node["vantage"]) & node["mask"])
        is_inner = distance <= node["inner_max"]
        is_outer = distance >= node["outer_min"]
        node_ids = np.concatenate(
            [node["first_child"][is_inner], node["first_child"][is_outer] + 1],
            dtype=np.int64,
        )
        points = np.concatenate([points[is_inner], points[is_outer]])


def _find(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return the roots of ``members`` in a union-find forest, applying path halving in place."""
    while ((member_parents := parents[members]) != members).any():
        parents[members] = parents[member_parents]
        members = parents[members]
    return members


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while ((left := _find(parents, left)) != (right := _find(parents, right))).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
