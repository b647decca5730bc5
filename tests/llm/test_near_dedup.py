import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gapscout.llm.components import find_connected_components
from gapscout.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from gapscout.llm.vantage import (
    find_pairs_within_radius,
    build_overlapping_shards,
    find_spanning_edges,
)
from gapscout.sources.scratch import materialize
from tests.helpers import collect_column_by_key, create_df, collect_records
from tests.llm.corpora import (
    create_documents_df,
    nulls_last_key,
    make_edge_case_rows,
    random_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def reference_connected_components(adjacency):
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def hamming_adjacency_matrix(points, radius):
    unsigned = np.asarray(points).astype(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius


def make_edge_case_points():
    """Return random points with near neighbours, a long chain, a dense cluster, and points with identical high bits."""
    rng = random.Random(1)

    def flip_bits(point, num_bits, positions=range(64)):
        return point ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    points = [rng.getrandbits(64) for _ in range(900)]
    points += [flip_bits(point, rng.randint(1, 6)) for point in points]
    for _ in range(200):
        points.append(flip_bits(points[-1], 3))
    points += [
        flip_bits(points[0], rng.randint(0, 7), range(0, 64, 4)) for _ in range(700)
    ]
    points += [rng.getrandbits(18) for _ in range(600)]
    return np.unique(np.array(points, np.uint64).view(np.int64))


def make_dense_cluster(size, max_flips):
    """Return distinct points within Hamming distance ``max_flips`` of a fixed centre, varying any of the 64 bits."""
    positions = np.random.default_rng(0).integers(0, 64, (size, max_flips), np.uint64)
    return np.unique(
        (
            np.bitwise_xor.reduce(np.uint64(1) << positions, axis=1) ^ np.uint64(3**40)
        ).view(np.int64)
    )


@pytest.mark.parametrize("max_undivided", [0, 10_000])
@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_radius_search_matches_brute_force(radius, max_undivided):
    points = np.unique(
        np.append(make_edge_case_points(), make_dense_cluster(1500, 3)).view(np.uint64)
    )
    actual = {
        pair
        for batch in find_pairs_within_radius(
            points, radius, max_undivided=max_undivided
        )
        for pair in zip(*batch)
    }
    assert actual == {
        tuple(points[pair])
        for pair in np.argwhere(np.triu(hamming_adjacency_matrix(points, radius), 1))
    }


def test_dense_cluster_is_split_across_shards_without_losing_connectivity(spark):
    points = make_dense_cluster(24_000, 6)
    points_df = materialize(spark.createDataFrame(pa.table({"bits": points})))
    sharded_df, _ = build_overlapping_shards(points_df, radius=3)
    assert (
        max(
            collect_column_by_key(
                sharded_df.groupBy("shard").count(), "shard", "count"
            ).values()
        )
        < len(points) / 4
    )

    unsigned = points.view(np.uint64)
    neighbours = [
        np.flatnonzero(np.bitwise_count(unsigned ^ point) <= 3) for point in unsigned
    ]
    labels = np.arange(len(points))
    while (
        (min_labels := np.array([labels[indices].min() for indices in neighbours]))
        != labels
    ).any():
        labels = min_labels[min_labels]
    roots = collect_column_by_key(
        find_connected_components(find_spanning_edges(points_df, radius=3)),
        "node",
        "root",
    )
    assert [roots.get(point, point) for point in points.tolist()] == points[
        labels
    ].tolist()


def test_overlapping_shards_preserve_connectivity(spark):
    points = make_edge_case_points()
    edges_df = find_spanning_edges(
        create_df(spark, "bits bigint", zip(points.tolist())),
        radius=3,
        max_shard_rows=100,
    )
    roots = collect_column_by_key(find_connected_components(edges_df), "node", "root")
    expected = points[
        reference_connected_components(hamming_adjacency_matrix(points, 3))
    ]
    assert [roots.get(point, point) for point in points.tolist()] == expected.tolist()


def test_connected_components_of_shuffled_path_and_star_graphs(spark, like_large_data):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(400, 600)],
        (700, 700),
    ]
    roots = collect_column_by_key(
        find_connected_components(create_df(spark, "a bigint, b bigint", edges)),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(40), 0) | dict.fromkeys(range(400, 600), 400)


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [random_text(random.Random(seed), 25) for seed in range(1, 13)]
    variants = [text + " more" * extra for text in originals for extra in range(4)] + [
        "Two WORDS",
        "two\twords",
    ]
    rows = sorted(
        [*enumerate(variants), *make_edge_case_rows()],
        key=lambda row: nulls_last_key(row[0]),
    )
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    labels = reference_connected_components(hamming_adjacency_matrix(fingerprints, 3))
    assert len(set(labels)) < len(set(fingerprints))

    expected = Counter(
        (doc_id, f"{fingerprint:016x}", rows[root][0], (labels == root).sum())
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, labels)
    )
    docs_df = create_documents_df(spark, rows)
    assert (
        Counter(
            tuple(row.values())
            for row in collect_records(mark_near_duplicates(docs_df))
        )
        == expected
    )
    deduped_counts = Counter(
        (row["doc_id"], row["text"])
        for row in collect_records(drop_near_duplicates(docs_df))
    )
    assert deduped_counts == Counter(rows[root] for root in set(labels))


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []
