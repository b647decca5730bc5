"""Test scores and Shapley values against a brute-force reference that enumerates all feature subsets."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscout.catalog import FEATURE_NAMES, FEATURES
from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.trees import (
    decode_trees,
    expected_log_odds,
    gap_probability,
    shapley_values,
)
from gapscout.queries import modelling, planning
from tests.helpers import (
    assert_same_rows,
    run_expected_sql,
    collect_records,
    read_source_rows,
)


def expected_tree_value(
    nodes: list[dict], cell: dict, known_features: frozenset, node_index: int = 0
) -> float:
    node = nodes[node_index]
    if node["feature_name"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if node["feature_name"] not in known_features:
        return (
            sum(
                nodes[child]["cover"]
                * expected_tree_value(nodes, cell, known_features, child)
                for child in children
            )
            / node["cover"]
        )
    value = cell[node["feature_name"]]
    goes_left = node["missing_left"] if value is None else value < node["threshold"]
    return expected_tree_value(
        nodes, cell, known_features, children[0 if goes_left else 1]
    )


def brute_force_shapley(trees: list[list[dict]], cell: dict) -> dict[str, float]:
    shap_values = dict.fromkeys(FEATURE_NAMES, 0.0)
    for nodes in trees:
        split_features = {node["feature_name"] for node in nodes} - {None}
        subsets = [
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        ]
        subset_values = {
            subset: expected_tree_value(nodes, cell, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in split_features - subset:
                weight = 1 / (
                    len(split_features)
                    * math.comb(len(split_features) - 1, len(subset))
                )
                shap_values[feature] += weight * (
                    subset_values[subset | {feature}] - subset_values[subset]
                )
    return shap_values


def random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int, cover: float) -> int:
        node_index = len(nodes)
        split = dict.fromkeys(
            ["feature_name", "threshold", "left_child", "right_child", "missing_left"]
        )
        nodes.append({**split, "leaf_value": rng.uniform(-2, 2), "cover": cover})
        if remaining_depth and (node_index == 0 or rng.random() < 0.75):
            left_fraction = rng.uniform(0.01, 0.99)
            nodes[node_index].update(
                feature_name=rng.choice(FEATURE_NAMES[:6]),
                threshold=float(rng.randrange(4)),
                missing_left=rng.random() < 0.5,
                left_child=build_subtree(remaining_depth - 1, cover * left_fraction),
                right_child=build_subtree(
                    remaining_depth - 1, cover * (1 - left_fraction)
                ),
                leaf_value=None,
            )
        return node_index

    build_subtree(max_depth, 100.0)
    return nodes


@settings(max_examples=25, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), cell_count=st.sampled_from([1, 5, 40]))
def test_scores_and_shapley_values_match_brute_force_on_random_trees(seed, cell_count):
    rng = random.Random(seed)
    trees = [random_tree(rng, depth) for depth in (0, 1, 3, 6)]
    cells = [
        {name: rng.choice([None, 0.0, 1.0, 1.5, 3.0]) for name in FEATURE_NAMES}
        for _ in range(cell_count)
    ]
    model = decode_trees(pa.table({"tree_no": range(len(trees)), "nodes": trees}))
    feature_matrix = np.array(
        [[cell[name] for cell in cells] for name in FEATURE_NAMES], dtype=float
    )
    log_odds = np.array(
        [
            sum(
                expected_tree_value(nodes, cell, frozenset(FEATURE_NAMES))
                for nodes in trees
            )
            for cell in cells
        ]
    )
    expected = np.array(
        [list(brute_force_shapley(trees, cell).values()) for cell in cells]
    ).T
    assert shapley_values(model, feature_matrix) == pytest.approx(expected, abs=1e-10)
    assert expected_log_odds(model) + expected.sum(axis=0) == pytest.approx(log_odds)
    assert gap_probability(model, feature_matrix) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_rejects_unknown_model_name(tiny):
    with pytest.raises(ValueError, match="model"):
        TreeEnsemble.named(tiny.read("model_trees"), "no such model")


@pytest.fixture(scope="module")
def champion(tiny_dir):
    return [
        row["nodes"]
        for row in read_source_rows(tiny_dir, "model_trees")
        if row["model_name"] == "champion"
    ]


@pytest.fixture(scope="module")
def snapshots(tiny_dir):
    return {
        (row["h3_index"], row["feature_date"]): row
        for row in run_expected_sql("current_snapshots", tiny_dir)
    }


@pytest.fixture(scope="module")
def explained(spark, tiny_dir):
    attributions_by_cell = defaultdict(dict)
    for row in collect_records(modelling.explain_cells_job(spark, tiny_dir)):
        attributions_by_cell[row["h3_index"]][row["feature_name"]] = row
    return attributions_by_cell


def get_top_features(shap_values: dict[str, float]) -> list[str]:
    return sorted(shap_values, key=lambda name: (-abs(shap_values[name]), name))[:10]


def test_stored_attributions_match_brute_force_and_sum_to_log_odds(
    explained, champion, snapshots
):
    cells = {
        cell: row
        for (cell, feature_date), row in snapshots.items()
        if feature_date == date(2025, 3, 10)
    }
    assert set(explained) == set(cells)
    for cell, rows in explained.items():
        total = rows[FEATURE_NAMES[0]]["base_value"] + sum(
            rows[name]["shap_value"] for name in FEATURE_NAMES
        )
        log_odds = sum(
            expected_tree_value(nodes, cells[cell], frozenset(FEATURE_NAMES))
            for nodes in champion
        )
        assert total == pytest.approx(log_odds, abs=1e-5)
    cells_by_null_count = sorted(
        cells, key=lambda cell: sum(value is None for value in cells[cell].values())
    )
    for cell in (cells_by_null_count[0], cells_by_null_count[-1]):
        actual = {name: row["shap_value"] for name, row in explained[cell].items()}
        assert actual == pytest.approx(
            brute_force_shapley(champion, cells[cell]), abs=1e-6
        )


def test_feature_importance_is_mean_absolute_attribution(
    spark, tiny_dir, explained, snapshots
):
    actual = collect_records(modelling.feature_importance(spark, tiny_dir))
    families = {feature.name: feature.family for feature in FEATURES}
    market_by_cell = {
        cell: snapshots[cell, date(2025, 3, 10)]["market_id"] for cell in explained
    }
    for market in set(market_by_cell.values()):
        cells = [
            rows for cell, rows in explained.items() if market_by_cell[cell] == market
        ]
        mean_abs_shap = {
            name: sum(abs(rows[name]["shap_value"]) for rows in cells) / len(cells)
            for name in FEATURE_NAMES
        }
        expected = [
            {
                "market_id": market,
                "feature_name": name,
                "feature_family": families[name],
                "is_synthetic": name.startswith("sim_"),
                "mean_abs_shap": mean_abs_shap[name],
                "importance_share": mean_abs_shap[name] / sum(mean_abs_shap.values()),
                "importance_rank": rank,
            }
            for rank, name in enumerate(
                sorted(mean_abs_shap, key=lambda name: (-mean_abs_shap[name], name)), 1
            )
        ]
        assert_same_rows(
            [row for row in actual if row["market_id"] == market],
            expected,
            tolerance=1e-6,
        )


def test_cell_report_lists_top_features_with_latest_score(spark, tiny_dir, explained):
    expected = []
    for score in run_expected_sql("latest_cell_score", tiny_dir):
        shap_values = {
            name: row["shap_value"]
            for name, row in explained.get(score["h3_index"], {}).items()
        }
        del score["scenario_date"]
        top_features = [
            {"feature_name": name, "shap_value": shap_values[name]}
            for name in get_top_features(shap_values)
        ]
        expected.append({**score, "top_shap_features": top_features})
    assert_same_rows(planning.cell_report(spark, tiny_dir), expected, tolerance=1e-6)
    filtered_df = planning.cell_report(
        spark, tiny_dir, cells=[expected[0]["h3_index"], "8928308280fffff"]
    )
    assert_same_rows(filtered_df, expected[:1], tolerance=1e-6)


def test_cell_without_attributions_has_empty_top_features(spark, tiny_dir):
    actual = collect_records(
        planning.cell_report(spark, tiny_dir, run_date=date(2020, 1, 6))
    )
    assert actual and all(row["top_shap_features"] == [] for row in actual)


def test_top_attributions_include_only_cells_within_max_rank(
    spark, tiny_dir, champion, snapshots
):
    actual = collect_records(modelling.top_attributions(spark, tiny_dir, max_rank=2))
    build_list = sorted(
        run_expected_sql("build_list_job", tiny_dir),
        key=lambda build: -build["roi_rank_in_market"],
    )
    best_rank_by_cell = {
        build["h3_index"]: build["roi_rank_in_market"]
        for build in build_list
        if build["roi_rank_in_market"] <= 2
    }
    assert Counter(
        (row["h3_index"], row["best_rank"]) for row in actual
    ) == dict.fromkeys(best_rank_by_cell.items(), 10)
    cell = snapshots[min(best_rank_by_cell), date(2025, 3, 3)]
    shap_values = brute_force_shapley(champion, cell)
    rows = sorted(
        (row for row in actual if row["h3_index"] == min(best_rank_by_cell)),
        key=lambda row: row["list_position"],
    )
    assert [row["feature_name"] for row in rows] == get_top_features(shap_values)
    assert [row["feature_value"] for row in rows] == [
        cell[name] for name in get_top_features(shap_values)
    ]
    assert [row["shap_value"] for row in rows] == pytest.approx(
        [shap_values[name] for name in get_top_features(shap_values)]
    )
