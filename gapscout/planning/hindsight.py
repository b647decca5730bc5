"""Backtesting of the build list against actual builds, and measurement of their coverage impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.features.labels import filter_valid_drive_tests
from gapscout.features.radio import WEAK_RSRP_DBM
from gapscout.functions.clock import utc_date
from gapscout.ingest.inventory import get_tower_sites
from gapscout.ingest.telemetry import filter_attributable_samples, in_range_sql
from gapscout.operators.quantiles import AggregationSpec, median
from gapscout.operators.skew import LookupTable
from gapscout.operators.spatial import CellIndex, join_within_radius
from gapscout.planning.lookups import best_ranked_cells
from gapscout.sources.scratch import materialize

IMPACT_DAYS = 90
ALTERNATIVE_RADIUS_KM = 5.0


def backtest(
    build_list: DataFrame,
    inventory: DataFrame,
    cell_index: CellIndex,
    list_date: date,
    top_n: int = 100,
    months: int = 12,
) -> DataFrame:
    """Summarize, per market, the build list ranks of sites commissioned within ``months`` after ``list_date``."""
    start = f"DATE '{list_date}'"
    in_period = f"commissioned_date >= {start} AND commissioned_date < add_months({start}, {int(months)})"
    built_sites = cell_index.on_grid(
        get_tower_sites(inventory).filter(in_period), ["tower_id"]
    ).select("h3_index", "market_id")
    ranks = best_ranked_cells(build_list).selectExpr(
        "h3_index", "double(best_rank) AS rank"
    )
    agg_spec = AggregationSpec(
        quantiles={"median_rank": median("rank")},
        aggregates={
            "sites": "count(*)",
            "listed_sites": "count(rank)",
            "top_sites": f"count_if(rank <= {int(top_n)})",
        },
    )
    return agg_spec.by(
        materialize(LookupTable(ranks, ["h3_index"]).attach_to(built_sites)),
        ["market_id"],
    ).selectExpr(
        "market_id",
        "sites",
        "listed_sites",
        "top_sites",
        "top_sites / sites AS hit_rate",
        "median_rank",
    )


def planned_site_review(
    build_list: DataFrame,
    inventory: DataFrame,
    grid: DataFrame,
    top_n: int = 100,
    radius_km: float = ALTERNATIVE_RADIUS_KM,
) -> DataFrame:
    """Compare each planned tower on the grid with the build list and suggest a better-ranked cell nearby.

    The ``verdict`` is ``agrees`` if the tower's cell ranks in its market's ``top_n``, otherwise
    ``ranked_low`` or ``unlisted``. ``better_cell`` is the best of the market's top cells within
    ``radius_km``, if it outranks the tower's own cell.
    """
    rank_lookup = LookupTable(best_ranked_cells(build_list), ["h3_index"])
    planned_sites = CellIndex(grid).on_grid(
        get_tower_sites(inventory).filter("status = 'planned'"), ["tower_id"]
    )
    ranked_sites = materialize(rank_lookup.attach_to(planned_sites).drop("distance_km"))
    top_cells = grid.join(
        rank_lookup.table.filter(F.col("best_rank") <= top_n), "h3_index"
    ).selectExpr(
        "h3_index AS better_cell",
        "best_rank AS better_rank",
        "market_id",
        "latitude",
        "longitude",
    )
    alternatives = (
        join_within_radius(top_cells, ranked_sites, radius_km, same=["market_id"])
        .filter("better_rank < best_rank OR best_rank IS NULL")
        .groupBy("tower_id")
        .agg(F.min(F.struct("better_rank", "better_cell", "distance_km")).alias("best"))
    )
    verdict = F.when(F.col("best_rank") <= top_n, "agrees").when(
        F.col("best_rank") > top_n, "ranked_low"
    )
    return ranked_sites.join(alternatives, "tower_id", "left").select(
        "tower_id",
        "h3_index",
        "market_id",
        "best_rank",
        verdict.otherwise("unlisted").alias("verdict"),
        "best.better_cell",
        "best.better_rank",
        F.col("best.distance_km").alias("better_cell_km"),
    )


def drive_test_impact(
    inventory: DataFrame,
    geo_records: DataFrame,
    cell_index: CellIndex,
    days: int = IMPACT_DAYS,
) -> DataFrame:
    """Compare, per market, drive test gap rates in the ``days`` before and after each cell's latest site launch.

    This is a leading indicator, as revenue impact takes a year or more to show. Only cells tested in
    both periods are included, equally weighted, so a change in test locations cannot bias the result.
    ``geo_records`` holds geospatial records already assigned to cells.
    """
    towers = cell_index.on_grid(get_tower_sites(inventory), ["tower_id"])
    launch_lookup = LookupTable(
        towers.groupBy("h3_index").agg(F.max("commissioned_date").alias("launched")),
        ["h3_index"],
    )
    before_filter = "FILTER (WHERE observed_date < launched)"
    after_filter = "FILTER (WHERE observed_date >= launched)"
    return (
        launch_lookup.attach_to(filter_valid_drive_tests(geo_records), "inner")
        .filter(F.datediff("observed_date", "launched").between(-days, days - 1))
        .groupBy("market_id", "h3_index")
        .agg(
            F.expr(f"count(*) {before_filter} AS tests_before"),
            F.expr(f"count(*) {after_filter} AS tests_after"),
            F.expr(f"avg(double(gap_found)) {before_filter} AS gap_rate_before"),
            F.expr(f"avg(double(gap_found)) {after_filter} AS gap_rate_after"),
        )
        .filter("tests_before > 0 AND tests_after > 0")
        .groupBy("market_id")
        .agg(
            F.count("*").alias("paired_cells"),
            *[F.sum(name).alias(name) for name in ("tests_before", "tests_after")],
            *[
                F.avg(name).alias(name)
                for name in ("gap_rate_before", "gap_rate_after")
            ],
        )
        .withColumn(
            "gap_rate_change", F.col("gap_rate_after") - F.col("gap_rate_before")
        )
    )


def build_signal_impact(
    inventory: DataFrame,
    archive: DataFrame,
    cell_index: CellIndex,
    days: int = IMPACT_DAYS,
) -> DataFrame:
    """Compare signal strength in each site's cell in the ``days`` before and after commissioning.

    Sites need samples in both periods. Samples are pre-aggregated by cell, day and RSRP value, and
    metrics are computed once per cell and commissioning date. This bounds the work regardless of how
    many samples and towers a cell has.
    """
    launch_keys = ["h3_index", "commissioned_date"]
    commissioned_sites = get_tower_sites(inventory).filter(
        "commissioned_date IS NOT NULL"
    )
    sites = materialize(
        cell_index.on_grid(commissioned_sites, ["tower_id"]).select(
            "tower_id", *launch_keys
        )
    )

    def date_bucket(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / days)

    # Bucket the range join by ``days``: a launch only matches samples in its own and the two adjacent buckets.
    nearby_buckets = F.explode(
        F.sequence(
            date_bucket("commissioned_date") - 1, date_bucket("commissioned_date") + 1
        )
    )
    launch_lookup = LookupTable(
        sites.select(*launch_keys).distinct().withColumn("period", nearby_buckets),
        ["h3_index", "period"],
    )
    readings = (
        filter_attributable_samples(archive)
        .filter(in_range_sql("rsrp_dbm"))
        .select("h3_index", utc_date("event_time").alias("day"), "rsrp_dbm")
        .withColumn("period", date_bucket("day"))
    )
    sample_counts = (
        launch_lookup.attach_to(readings, "left_semi")
        .groupBy(*readings.columns)
        .agg(F.count("*").alias("samples"))
    )
    rsrp_histogram = materialize(
        launch_lookup.attach_to(sample_counts, "inner")
        .filter(F.datediff("day", "commissioned_date").between(-days, days - 1))
        .groupBy(
            *launch_keys,
            F.expr("if(day < commissioned_date, rsrp_dbm, NULL) AS before"),
            F.expr("if(day >= commissioned_date, rsrp_dbm, NULL) AS after"),
        )
        .agg(F.sum("samples").alias("samples"))
    )
    phases = ("before", "after")
    counts = {
        f"samples_{phase}": f"sum(if({phase} IS NULL, 0, samples))" for phase in phases
    }
    weak_counts = {
        f"weak_{phase}": f"sum(if({phase} < {WEAK_RSRP_DBM}, samples, 0))"
        for phase in phases
    }
    medians = {f"rsrp_median_{phase}": median(phase) for phase in phases}
    signal_stats = AggregationSpec(medians, {**counts, **weak_counts}).of_large_groups(
        rsrp_histogram, launch_keys, weight="samples"
    )
    paired_stats = LookupTable(
        signal_stats.filter("samples_before > 0 AND samples_after > 0"), launch_keys
    )
    return paired_stats.attach_to(sites, "inner").selectExpr(
        "tower_id",
        *launch_keys,
        *counts,
        *medians,
        *[f"weak_{phase} / samples_{phase} AS weak_pct_{phase}" for phase in phases],
        "round(rsrp_median_after - rsrp_median_before, 2) AS rsrp_gain_db",
    )
