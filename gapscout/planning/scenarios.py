"""What-if scenarios: simulated cell features for each possible build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES

SCENARIO_COLUMNS = (
    "h3_index",
    "market_id",
    "scenario_date",
    "intervention_type",
    "capex_usd",
)

# Values imputed for cells without radio measurements before applying a signal improvement.
UNMEASURED_RSRP_DBM = -115.0
UNMEASURED_WEAK_SHARE = 1.0


@dataclass(frozen=True)
class FeatureEffect:
    """An additive adjustment to one feature; ``change`` is a number or a SQL expression over the cell's features."""

    change: float | str
    at_least: float | None = None
    if_missing: float | None = None

    def on(self, feature: str) -> str:
        """Return the SQL expression for the adjusted feature. Nulls are preserved unless ``if_missing`` is set."""
        base_value = (
            feature
            if self.if_missing is None
            else f"coalesce({feature}, {self.if_missing}D)"
        )
        adjusted = f"{base_value} + double({self.change})"
        # Avoid greatest(), which skips nulls and would replace a null distance with the lower bound.
        return (
            adjusted
            if self.at_least is None
            else f"if({adjusted} < {self.at_least}D, {self.at_least}D, {adjusted})"
        )


@dataclass(frozen=True)
class Intervention:
    """A build option for a cell, with its capex and per-feature effects."""

    type: int
    name: str
    capex_usd: float
    effects: Mapping[str, FeatureEffect] = field(default_factory=dict)


def _signal_improvement_effects(
    gain_db: float, weak_share_cut: float
) -> dict[str, FeatureEffect]:
    return {
        "rsrp_median_dbm": FeatureEffect(gain_db, if_missing=UNMEASURED_RSRP_DBM),
        "weak_signal_pct": FeatureEffect(
            -weak_share_cut, at_least=0.0, if_missing=UNMEASURED_WEAK_SHARE
        ),
    }


# Available build options: type, name, capex and assumed feature effects.
BASELINE = Intervention(0, "baseline", 0.0)
MACRO_TOWER = Intervention(
    1,
    "macro_tower",
    350_000.0,
    {
        "dist_nearest_tower_km": FeatureEffect("-sim_coverage_radius_km", at_least=0.1),
        "tower_density_5km": FeatureEffect(1.0),
        **_signal_improvement_effects(gain_db=10.0, weak_share_cut=0.6),
    },
)
SMALL_CELL = Intervention(
    2,
    "small_cell",
    45_000.0,
    {
        "dist_nearest_tower_km": FeatureEffect(-0.3, at_least=0.05),
        "tower_density_5km": FeatureEffect(0.5),
        **_signal_improvement_effects(gain_db=6.0, weak_share_cut=0.4),
    },
)
SPECTRUM_UPGRADE = Intervention(
    3,
    "spectrum_upgrade",
    80_000.0,
    _signal_improvement_effects(gain_db=3.0, weak_share_cut=0.2),
)
FIBER_BACKHAUL = Intervention(
    4,
    "fiber_backhaul",
    120_000.0,
    {"dist_nearest_fiber_km": FeatureEffect(-1.0, at_least=0.1)},
)
BUILDS = (MACRO_TOWER, SMALL_CELL, SPECTRUM_UPGRADE, FIBER_BACKHAUL)


def get_intervention_name(type_column: str = "intervention_type") -> Column:
    """Map an intervention type to its name, or to null for the baseline and unknown types."""
    when_clauses = " ".join(
        f"WHEN {build.type} THEN '{build.name}'" for build in BUILDS
    )
    return F.expr(f"CASE {type_column} {when_clauses} END")


def scenario_candidates(snapshot: DataFrame) -> DataFrame:
    """Filter to cells without regulatory constraints, excluding those where the flag is null."""
    return snapshot.filter("NOT is_regulatory_constrained")


def expand_interventions(
    cells: DataFrame, builds: Sequence[Intervention] = BUILDS
) -> DataFrame:
    """Explode each cell into a baseline row and one row per build, without a shuffle."""
    option_structs = ", ".join(
        f"struct({option.type}L AS intervention_type, double({option.capex_usd}) AS capex_usd)"
        for option in (BASELINE, *builds)
    )
    return cells.selectExpr(
        "*", "feature_date AS scenario_date", f"inline(array({option_structs}))"
    )


def apply_interventions(
    scenarios: DataFrame, builds: Sequence[Intervention] = BUILDS
) -> DataFrame:
    """Apply each row's build effects to its features, leaving unaffected features unchanged."""

    def feature_sql(feature: str) -> str:
        when_clauses = [
            f"WHEN {b.type} THEN {b.effects[feature].on(feature)}"
            for b in builds
            if feature in b.effects
        ]
        return (
            f"CASE intervention_type {' '.join(when_clauses)} ELSE {feature} END AS {feature}"
            if when_clauses
            else feature
        )

    return scenarios.selectExpr(*SCENARIO_COLUMNS, *map(feature_sql, FEATURE_NAMES))


def scenario_features(
    snapshot: DataFrame, builds: Sequence[Intervention] = BUILDS
) -> DataFrame:
    """Return each buildable cell's baseline features and its simulated features for each build."""
    return apply_interventions(
        expand_interventions(scenario_candidates(snapshot), builds), builds
    )
