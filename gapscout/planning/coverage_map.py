"""Map views of scores and builds: zoom-level rollups, contiguous gap regions and spaced tower site selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gapscout.catalog import GAP_THRESHOLD
from gapscout.features.grid import find_neighbour_pairs
from gapscout.functions.cells import parent_cell
from gapscout.ingest.geospatial import assign_records_to_cells
from gapscout.ingest.inventory import get_latest_sectors, get_tower_sites
from gapscout.operators.graphs import select_spaced_sites, connected_components
from gapscout.operators.skew import LookupTable
from gapscout.operators.spatial import CellIndex, join_within_radius
from gapscout.planning.build_list import baseline_predictions, opportunity_score
from gapscout.planning.scenarios import MACRO_TOWER
from gapscout.sources.scratch import materialize

ZOOM_RESOLUTIONS = (4, 5, 6)
TOWER_SPACING_KM = 5.0


def _group_by_zoom_level(
    finest_totals: DataFrame, resolutions: Sequence[int]
) -> GroupedData:
    """Explode each ``finest_parent`` row per resolution and group by ``zoom_resolution`` and ``parent_index``."""
    zoom_levels = [
        F.struct(
            F.expr(f"{level}L AS zoom_resolution"),
            parent_cell(level, "finest_parent").alias("parent_index"),
        )
        for level in resolutions
    ]
    return finest_totals.select("*", F.inline(F.array(*zoom_levels))).groupBy(
        "zoom_resolution", "parent_index"
    )


def score_heatmap(
    predictions: DataFrame,
    snapshot: DataFrame,
    resolutions: Sequence[int] = ZOOM_RESOLUTIONS,
) -> DataFrame:
    """Roll up one date's cell scores to their parent hexagons at each zoom resolution.

    Cells are pre-aggregated once at the finest resolution; coarser levels reuse those partial aggregates.
    """
    weights = snapshot.selectExpr(
        "h3_index", "if(pop_density_per_km2 > 0, pop_density_per_km2, NULL) AS weight"
    )
    finest_totals = (
        baseline_predictions(predictions)
        .select("h3_index", "predicted_gap_score", opportunity_score())
        .join(weights, "h3_index", "left")
        .groupBy(parent_cell(max(resolutions)).alias("finest_parent"))
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(f"count_if(predicted_gap_score >= {GAP_THRESHOLD}D) AS gap_cells"),
            F.expr("sum(coverage_opportunity_score) AS score_sum"),
            F.expr("max(coverage_opportunity_score) AS max_score"),
            F.expr("sum(coverage_opportunity_score * weight) AS weighted_sum"),
            F.expr("sum(weight) AS weight"),
        )
    )
    return _group_by_zoom_level(finest_totals, resolutions).agg(
        F.expr("sum(cells) AS cells"),
        F.expr("sum(gap_cells) AS gap_cells"),
        F.expr("sum(score_sum) / sum(cells) AS mean_score"),
        F.expr("max(max_score) AS max_score"),
        F.expr("sum(weighted_sum) / sum(weight) AS population_weighted_score"),
    )


def map_layers(
    inventory: DataFrame,
    geo_layers: DataFrame,
    cell_index: CellIndex,
    resolutions: Sequence[int] = ZOOM_RESOLUTIONS,
) -> DataFrame:
    """Aggregate overlays for :func:`score_heatmap`: active towers, competitors, residents and roads per hexagon.

    A tower is active if any of its sectors is, and takes the location of its latest active sector.
    """
    towers = cell_index.on_grid(
        get_tower_sites(get_latest_sectors(inventory).filter("status = 'active'")),
        ["tower_id"],
    )
    geo_records = assign_records_to_cells(
        geo_layers, cell_index, "competitor", "population", "road"
    )
    agg_exprs = {
        "towers": "count_if(layer = 'tower')",
        "competitor_sites": "count_if(layer = 'competitor')",
        "residents": "coalesce(sum(residents) FILTER (WHERE layer = 'population'), 0)",
        "road_points": "count_if(layer = 'road')",
    }
    finest_totals = (
        geo_records.unionByName(
            towers.selectExpr("h3_index", "'tower' AS layer"), allowMissingColumns=True
        )
        .groupBy(parent_cell(max(resolutions)).alias("finest_parent"))
        .agg(*[F.expr(expr).alias(name) for name, expr in agg_exprs.items()])
    )
    return _group_by_zoom_level(finest_totals, resolutions).agg(
        *[F.sum(name).alias(name) for name in agg_exprs]
    )


def coverage_gap_regions(
    predictions: DataFrame, grid: DataFrame, threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Return each predicted gap cell with the ID and statistics of its connected region of gap cells."""
    scores = baseline_predictions(predictions).filter(
        F.col("predicted_gap_score") >= threshold
    )
    gap_cells = materialize(
        grid.join(scores.select("h3_index", "predicted_gap_score"), "h3_index")
    )
    edges = (
        find_neighbour_pairs(gap_cells)
        .filter("h3_index < neighbour_index")
        .select("h3_index", "neighbour_index")
    )
    members = gap_cells.join(
        connected_components(gap_cells, edges).withColumnRenamed(
            "component", "region_id"
        ),
        "h3_index",
    )
    region_stats = members.groupBy("region_id").agg(
        F.expr("count(*) AS region_cells"),
        F.expr("sum(area_km2) AS region_area_km2"),
        F.expr("avg(predicted_gap_score) AS region_mean_score"),
    )
    enriched_cells = LookupTable(region_stats, ["region_id"]).attach_to(
        members.select("h3_index", "market_id", "region_id")
    )
    return enriched_cells.select("h3_index", "market_id", *region_stats.columns)


def spaced_site_selection(
    builds: DataFrame, grid: DataFrame, spacing_km: float = TOWER_SPACING_KM
) -> DataFrame:
    """Greedily select macro tower sites by descending ROI so that no two are within ``spacing_km``.

    Every candidate is returned. ``served_by`` is the highest-ROI selected site in range, which is the
    candidate itself if it was selected.
    """
    towers = builds.filter(
        f"intervention_type = {MACRO_TOWER.type} AND roi_ratio IS NOT NULL"
    )
    positions = grid.select("h3_index", "latitude", "longitude")
    candidates = materialize(
        towers.select("h3_index", "market_id", "roi_ratio").join(positions, "h3_index")
    )
    selected_sites = select_spaced_sites(
        candidates.withColumnRenamed("roi_ratio", "priority"), spacing_km
    )
    serving_sites = selected_sites.selectExpr(
        "latitude", "longitude", "struct(-priority AS rank, h3_index) AS server"
    )
    return (
        join_within_radius(
            candidates, serving_sites, spacing_km, points_may_crowd=False
        )
        .groupBy("h3_index", "market_id", "roi_ratio")
        .agg(F.expr("min(server).h3_index AS served_by"))
        .selectExpr(
            "h3_index",
            "market_id",
            "roi_ratio",
            "served_by = h3_index AS chosen",
            "served_by",
        )
    )
