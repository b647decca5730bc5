"""Test spatial joins and graph algorithms against brute force, including at the antimeridian and near a pole."""

import random
import statistics

import pytest

from gapscout.features.grid import find_neighbour_pairs
from gapscout.features.zones import constraint_overlay
from gapscout.functions.cells import block_key, parent_cell
from gapscout.operators import spatial
from gapscout.operators.graphs import (
    select_spaced_sites,
    connected_components,
    propagate_values,
)
from gapscout.operators.spatial import CellIndex, nearest_distance, join_within_radius
from gapscout.queries.planning import spaced_site_selection
from gapscout.sources.literals import create_literal_df
from gapscout.sources.schemas import TABLE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    collect_column_by_key,
    distance_km,
    run_expected_sql,
    create_df,
    make_grid_cell,
    make_hex_grid,
    collect_records,
    create_source_df,
    read_source_rows,
)

POINT_SCHEMA = "id bigint, latitude double, longitude double"
CELLS = [
    *make_hex_grid(5, 5, -0.01, -0.02),
    *make_hex_grid(5, 5, -41.0, 179.98, first_number=100),
    *make_hex_grid(5, 5, 78.2, 15.6, first_number=200),
    make_grid_cell(300, 89.995, 40.0),
]


def make_scattered_points(stddev_degrees: float) -> list[dict]:
    rng = random.Random(11)
    jittered_coords = [
        (
            min(90.0, cell["latitude"] + rng.gauss(0, stddev_degrees)),
            (cell["longitude"] + rng.gauss(0, stddev_degrees) + 180) % 360 - 180,
        )
        for cell in CELLS * 4
    ]
    edge_case_coords = [
        (90.0, -140.0),
        (89.996, -139.0),
        (-41.0, 180.0),
        (-41.0, -180.0),
        (10.0, 10.0),
    ]
    coords = [*jittered_coords, *edge_case_coords, jittered_coords[0]]
    return [
        {"id": point_id, "latitude": lat, "longitude": lon}
        for point_id, (lat, lon) in enumerate(coords)
    ]


INVALID_LOCATION_POINTS = [
    {"id": -1},
    {"id": -2, "latitude": 91.0, "longitude": 40.0},
    {"id": -3, "latitude": 0.0, "longitude": 360.0},
]


@pytest.mark.parametrize("max_broadcast_cells", [len(CELLS), len(CELLS) - 1])
def test_points_are_assigned_to_the_nearest_cell_within_range(
    spark, monkeypatch, max_broadcast_cells
):
    monkeypatch.setattr(spatial, "MAX_BROADCAST_CELLS", max_broadcast_cells)
    monkeypatch.setattr(spatial, "POINTS_PER_SHARD", 2)
    points = make_scattered_points(0.015)
    cell_index = CellIndex(create_source_df(spark, "grid_cells", CELLS))
    assigned_df = cell_index.assign_cells(
        create_literal_df(spark, points + INVALID_LOCATION_POINTS, POINT_SCHEMA), ["id"]
    )
    expected = {point["id"]: None for point in INVALID_LOCATION_POINTS}
    for point in points:
        distance, h3_index = min(
            (distance_km(point, cell), cell["h3_index"]) for cell in CELLS
        )
        expected[point["id"]] = h3_index if distance <= 1.5 else None
    assert sorted(assigned_df.select("id", "h3_index").collect()) == sorted(
        expected.items()
    )


def test_equidistant_point_is_assigned_to_the_smaller_cell_id(spark):
    grid = [make_grid_cell(2, 10.0, 20 - 2**-8), make_grid_cell(1, 10.0, 20 + 2**-8)]
    midpoint_df = create_df(spark, POINT_SCHEMA, [(1, 10.0, 20.0)])
    assigned_df = CellIndex(create_source_df(spark, "grid_cells", grid)).assign_cells(
        midpoint_df, ["id"]
    )
    assert assigned_df.first().h3_index == grid[1]["h3_index"]


def test_join_within_radius_returns_each_pair_once_when_tiles_are_sharded(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "POINTS_PER_SHARD", 5)
    points = make_scattered_points(0.04)
    centres_df = create_source_df(spark, "grid_cells", CELLS)
    pairs_df = join_within_radius(
        centres_df,
        create_literal_df(spark, points + INVALID_LOCATION_POINTS, POINT_SCHEMA),
        3.0,
    )
    expected = [
        (cell["h3_index"], point["id"])
        for cell in CELLS
        for point in points
        if distance_km(cell, point) <= 3
    ]
    assert sorted(pairs_df.select("h3_index", "id").collect()) == sorted(expected)


def test_nearest_distance_expands_the_search_radius_until_it_finds_a_point(spark):
    rng = random.Random(5)
    dense_cluster = [
        {"latitude": 0.1 + rng.gauss(0, 0.002), "longitude": rng.gauss(0, 0.002)}
        for _ in range(3000)
    ]
    points = make_scattered_points(0.25)[::6] + dense_cluster
    cells = [*CELLS, make_grid_cell(400, 50.0, 50.0)]
    roads_df = create_literal_df(
        spark, points + INVALID_LOCATION_POINTS, POINT_SCHEMA
    ).selectExpr("*", "'road' AS layer")
    column_by_layer = {"road": "road_km", "fiber": "fiber_km"}
    actual_df = nearest_distance(
        create_source_df(spark, "grid_cells", cells),
        roads_df,
        column_by_layer,
        (1.0, 4.0, 15.0),
    )
    nearest_km_by_cell = {
        cell["h3_index"]: min(distance_km(cell, point) for point in points)
        for cell in cells
    }
    expected = [
        {
            "h3_index": cell,
            "road_km": distance if distance <= 15 else None,
            "fiber_km": None,
        }
        for cell, distance in nearest_km_by_cell.items()
    ]
    assert_same_rows(actual_df, expected)


def test_nearest_distance_limits_candidate_pairs_for_a_dense_layer(spark, monkeypatch):
    rng = random.Random(6)
    cells = make_hex_grid(12, 12, 0.0, 0.0)
    points = [
        {"latitude": rng.uniform(0, 0.08), "longitude": rng.uniform(0, 0.08)}
        for _ in range(8000)
    ]
    pair_counts = []
    original_join = spatial.salted_join

    def counting_join(left_df, right_df, keys, *args):
        pair_counts.append(left_df.join(right_df, list(keys)).count())
        return original_join(left_df, right_df, keys, *args)

    monkeypatch.setattr(spatial, "salted_join", counting_join)
    roads_df = create_literal_df(spark, points, POINT_SCHEMA).selectExpr(
        "*", "'road' AS layer"
    )
    actual_df = nearest_distance(
        create_source_df(spark, "grid_cells", cells),
        roads_df,
        {"road": "km"},
        (25 / 6, 25),
    )
    expected = [
        {
            "h3_index": cell["h3_index"],
            "km": min(distance_km(cell, point) for point in points),
        }
        for cell in cells
    ]
    assert_same_rows(actual_df, expected)
    assert sum(pair_counts) < 8 * len(points)


def test_point_a_micrometre_beyond_the_radius_is_excluded(spark):
    centre = make_grid_cell(1, 47.0, 8.0)
    point = {"id": 1, "latitude": 47.01, "longitude": 8.01}
    join_inputs = create_source_df(spark, "grid_cells", [centre]), create_literal_df(
        spark, [point], POINT_SCHEMA
    )
    radii = [distance_km(centre, point) + epsilon for epsilon in (1e-9, -1e-9)]
    assert [
        join_within_radius(*join_inputs, radius, points_may_crowd=False).count()
        for radius in radii
    ] == [1, 0]


def test_parent_cell_and_block_key(spark):
    cell_ids_df = create_df(
        spark, "h3_index string", [("8928308280fffff",), ("junk",), ("",), (None,)]
    )
    actual = cell_ids_df.select(
        parent_cell(9), block_key(), block_key(prefix_length=2)
    ).collect()
    assert actual == [
        ("8928308280fffff", "85283083fffffff", "89"),
        (None, None, "ju"),
        (None, None, ""),
        (None,) * 3,
    ]


def test_zones_overlap_by_shape_not_by_bounding_box(spark):
    def make_outline(*vertices):
        return [
            {"latitude": float(lat), "longitude": float(lon)} for lat, lon in vertices
        ]

    u_shape = make_outline(
        (0, 0), (3, 0), (3, 1), (1, 1), (1, 2), (3, 2), (3, 3), (0, 3)
    )
    zones = [
        {"outline": u_shape},
        {"outline": [*reversed(u_shape), u_shape[-1]], "radius_km": 9000.0},
        {"outline": make_outline((0, 0), (9, 9)), "radius_km": 1.0},
        {"outline": make_outline((0, 0), (9, 0), (95, 9))},
        {"radius_km": 0.0},
    ]
    zone_defaults = {"layer": "zone", "latitude": 5.0, "longitude": 5.0}
    layers = [
        {"geo_id": geo_id, **zone_defaults, **zone} for geo_id, zone in enumerate(zones)
    ]
    overlap_counts = {
        (2, 0.5): 2,
        (1, 0.5): 2,
        (2, 1.5): 0,
        (2, 1.004): 2,
        (2, 1.005): 0,
        (-0.004, 1): 2,
    }
    overlap_counts |= {(5.013, 5): 1, (5.014, 5): 0}
    grid = [
        make_grid_cell(cell_no, float(lat), float(lon))
        for cell_no, (lat, lon) in enumerate(overlap_counts)
    ]
    actual_df = constraint_overlay(
        create_source_df(spark, "grid_cells", grid),
        create_source_df(spark, "geo_layers", layers * 2),
    )
    expected = {
        cell["h3_index"]: count for cell, count in zip(grid, overlap_counts.values())
    }
    assert collect_column_by_key(actual_df, "h3_index", "zones") == expected


def brute_force_neighbours(cells: list[dict]) -> dict[str, list[str]]:
    return {
        cell["h3_index"]: [
            other["h3_index"] for other in cells if 0 < distance_km(cell, other) <= 1.2
        ]
        for cell in cells
    }


def make_maze_grid() -> list[dict]:
    """Build a grid of irregular components across the antimeridian, with IDs shuffled independently of position."""
    rng = random.Random(2)
    cells = [cell for cell in make_hex_grid(14, 60, 20.0, 179.8) if rng.random() < 0.58]
    shuffled_ids = rng.sample([cell["h3_index"] for cell in cells], len(cells))
    return [{**cell, "h3_index": cell_id} for cell, cell_id in zip(cells, shuffled_ids)]


def test_connected_components_span_multiple_tiles(spark):
    cells = make_maze_grid()
    neighbours = brute_force_neighbours(cells)
    expected = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            cell = frontier.pop()
            if cell not in expected:
                expected[cell] = start
                frontier += neighbours[cell]
    grid_df = create_source_df(spark, "grid_cells", cells)
    edges_df = find_neighbour_pairs(grid_df).select("h3_index", "neighbour_index")
    assert (
        collect_column_by_key(
            connected_components(grid_df, edges_df, square_degrees=0.03),
            "h3_index",
            "component",
        )
        == expected
    )


def test_values_propagate_ring_by_ring_over_multiple_passes(spark):
    cells = make_maze_grid()
    neighbours = brute_force_neighbours(cells)
    seed_values = {
        cell["h3_index"]: float(-70 - i) for i, cell in enumerate(cells[::45])
    }
    values = dict(seed_values)
    ring_by_cell = {}
    ring = 1

    def get_donor_values() -> dict[str, list[float]]:
        neighbour_values = {
            cell: [values[other] for other in adjacent if other in values]
            for cell, adjacent in neighbours.items()
        }
        return {
            cell: donor_values
            for cell, donor_values in neighbour_values.items()
            if donor_values and cell not in values
        }

    while frontier := get_donor_values():
        values.update(
            {
                cell: statistics.fmean(donor_values)
                for cell, donor_values in frontier.items()
            }
        )
        ring_by_cell.update(dict.fromkeys(frontier, ring))
        ring += 1
    seeded_cells = [
        {**cell, "value": seed_values.get(cell["h3_index"])} for cell in cells
    ]
    grid_df = create_literal_df(
        spark, seeded_cells, f"{TABLE_SCHEMAS['grid_cells']}, value double"
    )
    filled_df = propagate_values(
        grid_df, find_neighbour_pairs(grid_df), link_km=1.2, rings_per_pass=4
    )
    assert max(ring_by_cell.values()) > 8 and len(values) < len(cells)
    assert collect_column_by_key(filled_df, "h3_index", "ring") == ring_by_cell
    assert collect_column_by_key(filled_df, "h3_index", "value") == pytest.approx(
        {cell: values[cell] for cell in ring_by_cell}
    )


def reference_site_assignment(
    sites: list[dict], priority_col: str, spacing_km: float
) -> dict[str, str]:
    selected_sites, assignments = [], {}
    for site in sorted(sites, key=lambda site: (-site[priority_col], site["h3_index"])):
        serving_site = next(
            (
                other
                for other in selected_sites
                if distance_km(site, other) <= spacing_km
            ),
            site,
        )
        selected_sites += [site] if serving_site is site else []
        assignments[site["h3_index"]] = serving_site["h3_index"]
    return assignments


@pytest.mark.parametrize("pattern", ["random with ties", "one long slope"])
def test_select_spaced_sites_matches_sequential_greedy_selection(spark, pattern):
    rng = random.Random(4)
    sites = [
        {
            **cell,
            "priority": (
                float(rng.randrange(9))
                if pattern == "random with ties"
                else cell["longitude"] % 360
            ),
        }
        for cell in make_maze_grid()
    ]
    sites_df = create_literal_df(
        spark,
        sites,
        "h3_index string, latitude double, longitude double, priority double",
    )
    selected_ids = [
        row["h3_index"]
        for row in collect_records(
            select_spaced_sites(sites_df, spacing_km=2.0, tile_spacings=6)
        )
    ]
    assert sorted(selected_ids) == sorted(
        set(reference_site_assignment(sites, "priority", 2.0).values())
    )


def test_each_build_list_tower_is_assigned_to_the_first_selected_site_within_range(
    spark, small_dir
):
    cells_by_id = {
        cell["h3_index"]: cell for cell in read_source_rows(small_dir, "grid_cells")
    }
    towers = [
        {**cells_by_id[build["h3_index"]], **build}
        for build in run_expected_sql("build_list_job", small_dir)
        if build["intervention_type"] == 1
        and build["roi_ratio"] is not None
        and build["h3_index"] in cells_by_id
    ]
    actual = collect_records(spaced_site_selection(spark, small_dir))
    assert {
        row["h3_index"]: row["served_by"] for row in actual
    } == reference_site_assignment(towers, "roi_ratio", 5.0)
    assert all(row["chosen"] == (row["served_by"] == row["h3_index"]) for row in actual)
