"""Simulate a new tower at each cell centre: coverage radius, newly covered population and added interference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.features.grid import with_density_tier
from gapscout.functions.geo import has_valid_coordinates
from gapscout.ingest.geospatial import deduplicate_layer_records
from gapscout.operators.spatial import join_within_radius
from gapscout.session import run_concurrently
from gapscout.sources.scratch import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class PropagationModel:
    """Simplified Hata path loss model, with a fixed loss for each tenfold increase in distance.

    ``tier_gains_db`` is the signal gain of each density tier relative to the urban baseline.
    """

    dbm_at_one_km: float = -103.0
    loss_per_decade_db: float = 35.2
    tier_gains_db: Mapping[str, float] = field(
        default_factory=lambda: {"suburban": 9.8, "rural": 28.3}
    )
    usable_dbm: float = -110.0
    nearest_km: float = 0.1
    interference_km: float = 5.0

    def radius_km(self, tier: str | None = None) -> float:
        """Return the maximum distance at which the signal is usable."""
        margin_db = (
            self.dbm_at_one_km + self.tier_gains_db.get(tier, 0.0) - self.usable_dbm
        )
        return 10 ** (margin_db / self.loss_per_decade_db)

    def relative_power(self) -> Column:
        """Return received power at ``distance_km`` relative to 1 km. Other terms cancel in a ratio of two signals."""
        return F.pow(
            F.greatest("distance_km", F.lit(self.nearest_km)),
            -self.loss_per_decade_db / 10,
        )


def compute_simulation_features(
    grid: DataFrame,
    markets: DataFrame,
    sectors: DataFrame,
    geo_layers: DataFrame,
    model: PropagationModel,
) -> DataFrame:
    """Every cell's ``sim_coverage_radius_km``, ``sim_pop_reach`` and ``sim_interference_delta``.

    The reach counts the residents within the radius who have no live sector that near. The delta is the
    mean rise in received power, in dB, at the cell centres within the radius that hear a live sector.
    """
    radius = F.lit(model.radius_km())
    for tier in model.tier_gains_db:
        radius = F.when(F.col("density_tier") == tier, model.radius_km(tier)).otherwise(
            radius
        )
    candidate_sites = materialize(
        with_density_tier(grid, markets).select(
            "h3_index", *_COORDINATE_COLUMNS, radius.alias("radius_km")
        )
    )
    existing_sites = materialize(
        sectors.groupBy(*_COORDINATE_COLUMNS).agg(F.count("*").alias("sectors"))
    )
    radii = sorted(candidate_sites.agg(F.collect_set("radius_km")).first()[0]) or [
        model.radius_km()
    ]

    def compute_population_reach() -> DataFrame:
        pairs = join_within_radius(
            candidate_sites,
            _find_unserved_population(geo_layers, existing_sites, radii),
            "radius_km",
            same=["radius_km"],
        )
        return pairs.groupBy("h3_index").agg(F.sum("residents").alias("residents"))

    def compute_interference() -> DataFrame:
        cell_site_pairs = join_within_radius(
            candidate_sites.drop("radius_km"), existing_sites, model.interference_km
        )
        total_power = F.sum(F.col("sectors") * model.relative_power()).alias("power")
        power_by_cell = cell_site_pairs.groupBy("h3_index", *_COORDINATE_COLUMNS).agg(
            total_power
        )
        receivers = power_by_cell.drop("h3_index").withColumn(
            "radius_km", F.explode(F.lit(radii))
        )
        pairs = join_within_radius(
            candidate_sites,
            receivers,
            "radius_km",
            same=["radius_km"],
            points_may_crowd=False,
        )
        delta_db = 10 * F.log10(1 + model.relative_power() / F.col("power"))
        return materialize(
            pairs.groupBy("h3_index").agg(
                F.avg(delta_db).alias("sim_interference_delta")
            )
        )

    population_reach, interference = run_concurrently(
        grid.sparkSession, [compute_population_reach, compute_interference]
    )
    return (
        candidate_sites.join(population_reach, "h3_index", "left")
        .join(interference, "h3_index", "left")
        .selectExpr(
            "h3_index",
            "radius_km AS sim_coverage_radius_km",
            "coalesce(residents, 0D) AS sim_pop_reach",
            "sim_interference_delta",
        )
    )


def _find_unserved_population(
    geo_layers: DataFrame, existing_sites: DataFrame, radii_km: list[float]
) -> DataFrame:
    """For each ``radius_km``, return the population points with no existing site within that radius.

    ``radii_km`` must be ascending. Served points are dropped after each radius, so points in areas
    with many sites are only joined to the nearby ones.
    """
    population = deduplicate_layer_records(geo_layers, "population").filter(
        has_valid_coordinates() & F.isnotnull("residents")
    )
    unserved = population.select("geo_id", *_COORDINATE_COLUMNS, "residents")
    unserved_by_radius = []
    for radius_km in radii_km:
        served_ids = (
            join_within_radius(existing_sites, unserved, radius_km)
            .select("geo_id")
            .distinct()
        )
        unserved = materialize(unserved.join(served_ids, "geo_id", "left_anti"))
        unserved_by_radius.append(unserved.withColumn("radius_km", F.lit(radius_km)))
    return reduce(DataFrame.union, unserved_by_radius)
