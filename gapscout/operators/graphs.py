"""Iterative graph algorithms over geospatial cells.

With one iteration per Spark job, these would need as many jobs as the longest path has cells. Links
are short, so most iterations involve only nearby cells. Cells are therefore grouped by tile, each
task runs many iterations locally, and only cross-tile dependencies need another pass. Cells do not
overlap, so the tile size bounds the group size.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.geo import (
    EARTH_RADIUS_KM,
    explode_nearby_tiles,
    point_to_tile_id,
)
from gapscout.sources.scratch import drop_scratch_table, materialize

_BITS_PER_MERGE_LEVEL = 3


def connected_components(
    cells: DataFrame, links: DataFrame, square_degrees: float = 1.0
) -> DataFrame:
    """Label each cell with ``component``, the smallest ``h3_index`` in its connected component.

    ``cells`` has coordinates, and ``links`` has ``h3_index`` and ``neighbour_index``. Components are
    first found within grid squares, then merged within squares eight times as wide, and so on.
    Each level processes only the links that cross the previous level's boundaries, so even the
    final, global level is small.
    """
    grid_coords = cells.selectExpr(
        "h3_index",
        f"floor((latitude + 90) / {square_degrees}D) AS y",
        f"floor((longitude + 180) / {square_degrees}D) AS x",
    )
    xor_bit_length = "length(bin((y ^ other_y) | (x ^ other_x)))"
    level = f"if(y = other_y AND x = other_x, 0, int(ceil({xor_bit_length} / {_BITS_PER_MERGE_LEVEL})))"
    shift = f"level * {_BITS_PER_MERGE_LEVEL}"
    links_with_level = materialize(
        links.join(grid_coords, "h3_index")
        .join(
            grid_coords.toDF("neighbour_index", "other_y", "other_x"), "neighbour_index"
        )
        .withColumn("level", F.expr(level))
        .selectExpr(
            "level",
            f"shiftright(y, {shift}) AS y",
            f"shiftright(x, {shift}) AS x",
            "h3_index",
            "neighbour_index",
        )
    )
    labels = cells.selectExpr("h3_index", "h3_index AS component")
    for level_no in sorted(links_with_level.agg(F.collect_set("level")).first()[0]):
        merges = (
            links_with_level.where(f"level = {level_no}")
            .join(labels.toDF("h3_index", "one"), "h3_index")
            .join(labels.toDF("neighbour_index", "other"), "neighbour_index")
            .groupBy("y", "x")
            .applyInPandas(_merge_components, "component string, merged_into string")
        )
        joined_df = labels.join(merges, "component", "left")
        labels = materialize(
            joined_df.selectExpr(
                "h3_index", "coalesce(merged_into, component) AS component"
            )
        )
    return labels


def _merge_components(links: pd.DataFrame) -> pd.DataFrame:
    codes, component_ids = pd.factorize(
        pd.concat([links["one"], links["other"]]), sort=True
    )
    src, dst = np.split(codes, 2)
    root = np.arange(len(component_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame(
        {"component": component_ids, "merged_into": component_ids[root]}
    )


def propagate_values(
    cells: DataFrame, links: DataFrame, link_km: float, rings_per_pass: int = 16
) -> DataFrame:
    """Impute null ``value`` entries ring by ring with the mean of the neighbours filled in earlier rings.

    ``links`` connects each unfilled ``h3_index`` to every ``neighbour_index``, at most ``link_km``
    away. Returns ``h3_index``, ``value`` and ``ring`` for the imputed cells. Values propagate one
    link per ring, so a tile with a margin of ``rings_per_pass`` links computes that many rings
    exactly for its own cells.
    """
    margin_km = rings_per_pass * link_km
    tile_km = 3 * margin_km
    null_cells = cells.where("value IS NULL").select(
        "h3_index", "latitude", "longitude"
    )
    pending_links = (
        links.select("h3_index", "neighbour_index")
        .join(null_cells, "h3_index")
        .join(
            cells.selectExpr("h3_index AS neighbour_index", "value"), "neighbour_index"
        )
    )
    pass_results: list[DataFrame] = []
    while True:
        completed_rings = len(pass_results) * rings_per_pass
        filled_df = materialize(
            _replicate_to_tiles(pending_links, tile_km, margin_km)
            .groupBy("tile")
            .applyInPandas(
                _make_ring_filler(rings_per_pass),
                "h3_index string, value double, ring bigint",
            )
            .withColumn("ring", F.expr(f"ring + {completed_rings}"))
        )
        pass_results.append(filled_df)
        if filled_df.where(f"ring = {completed_rings + rings_per_pass}").isEmpty():
            return reduce(DataFrame.unionByName, pass_results)
        # Cells that are still null had no filled neighbour before this pass, so only the new values are needed.
        unfilled_links = pending_links.drop("value").join(
            filled_df, "h3_index", "left_anti"
        )
        new_values = filled_df.selectExpr("h3_index AS neighbour_index", "value")
        previous_links = pending_links
        pending_links = materialize(
            unfilled_links.join(new_values, "neighbour_index", "left")
        )
        drop_scratch_table(previous_links)


def _make_ring_filler(num_rings: int):
    def fill_rings(links: pd.DataFrame) -> pd.DataFrame:
        codes, cell_ids = pd.factorize(
            pd.concat([links["h3_index"], links["neighbour_index"]])
        )
        cell_idx, neighbour_idx = np.split(codes, 2)
        values = np.full(len(cell_ids), np.nan)
        values[neighbour_idx] = links["value"]
        ring_by_cell = np.zeros(len(cell_ids), dtype=np.int64)
        for ring in range(1, num_rings + 1):
            is_frontier_link = np.isnan(values[cell_idx]) & ~np.isnan(
                values[neighbour_idx]
            )
            frontier, inverse, neighbour_counts = np.unique(
                cell_idx[is_frontier_link], return_inverse=True, return_counts=True
            )
            values[frontier] = (
                np.bincount(inverse, values[neighbour_idx[is_frontier_link]])
                / neighbour_counts
            )
            ring_by_cell[frontier] = ring
        output_idx = np.unique(
            cell_idx[links["is_home"].to_numpy() & (ring_by_cell[cell_idx] > 0)]
        )
        return pd.DataFrame(
            {
                "h3_index": cell_ids[output_idx],
                "value": values[output_idx],
                "ring": ring_by_cell[output_idx],
            }
        )

    return fill_rings


def select_spaced_sites(
    sites: DataFrame, spacing_km: float, tile_spacings: int = 16
) -> DataFrame:
    """Select sites greedily, skipping any within ``spacing_km`` of an already selected site.

    Sites are ordered by ``priority`` descending, then ``h3_index``. Each tile processes its own sites
    plus a margin, and resolves those that cannot depend on a site beyond the margin. The rest are
    deferred to the next pass. The highest-priority pending site is always resolved, so the loop terminates.
    """
    tile_km = tile_spacings * spacing_km
    margin_km = max(1, tile_spacings // 3) * spacing_km
    candidates = sites.selectExpr(
        "h3_index", "latitude", "longitude", "priority", "false AS chosen"
    )
    select_in_tile = partial(
        _select_sites_in_tile, spacing_km=spacing_km, margin_km=margin_km
    )
    while True:
        tiles = _replicate_to_tiles(candidates, tile_km, margin_km).groupBy("tile")
        previous_candidates = candidates
        candidates = materialize(
            tiles.applyInPandas(lambda tile: select_in_tile(tile), candidates.schema)
        )
        drop_scratch_table(previous_candidates)
        if candidates.where("NOT chosen").isEmpty():
            return candidates.drop("chosen")


def _select_sites_in_tile(
    tile: pd.DataFrame, spacing_km: float, margin_km: float
) -> pd.DataFrame:
    """Return the tile's own selected and pending sites, dropping rejected ones."""
    sites = tile.sort_values(
        ["priority", "h3_index"], ascending=[False, True], ignore_index=True
    )
    is_home = sites.pop("is_home").to_numpy()
    is_selected = sites["chosen"].to_numpy(copy=True)
    is_rejected = np.zeros(len(sites), dtype=bool)
    is_deferred = np.zeros(len(sites), dtype=bool)
    latitude, longitude = np.radians(sites[["latitude", "longitude"]].to_numpy().T)
    unit_vectors = np.array(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )
    spacing_sq = _squared_chord(spacing_km)
    safe_radius_sq = _squared_chord(margin_km - spacing_km)
    pending_home_idx = np.flatnonzero(is_home & ~is_selected)
    for site_idx in range(pending_home_idx.max(initial=-1) + 1):
        if is_rejected[site_idx]:
            continue
        distances_sq = np.square(unit_vectors - unit_vectors[:, [site_idx]]).sum(axis=0)
        # Within the safe radius of a home site, all conflicting sites lie inside the margin and are accounted for.
        is_selected[site_idx] |= (
            not is_deferred[site_idx] and distances_sq[is_home].min() <= safe_radius_sq
        )
        conflict_mask = is_rejected if is_selected[site_idx] else is_deferred
        conflict_mask[site_idx + 1 :] |= distances_sq[site_idx + 1 :] <= spacing_sq
    return sites.assign(chosen=is_selected).drop(columns="tile")[is_home & ~is_rejected]


def _squared_chord(distance_km: float) -> float:
    return (2 * math.sin(distance_km / EARTH_RADIUS_KM / 2)) ** 2


def _replicate_to_tiles(df: DataFrame, tile_km: float, margin_km: float) -> DataFrame:
    """Replicate each row to every ``tile`` within the margin; ``is_home`` marks the tile that contains it."""
    return explode_nearby_tiles(df, tile_km, margin_km).withColumn(
        "is_home", point_to_tile_id(tile_km) == F.col("tile")
    )
