"""Feature catalog: the single source of truth for feature names, types, families and model input order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feature:
    """Definition of a model input feature."""

    name: str
    family: str
    meaning: str
    data_type: str = "double"

    @property
    def is_synthetic(self) -> bool:
        """Whether the feature is simulated for a hypothetical tower."""
        return self.family == "simulation"


FEATURES = (
    Feature(
        "dist_nearest_tower_km",
        "distance",
        "from the cell's centre to our closest live sector",
    ),
    Feature(
        "dist_nearest_competitor_km",
        "distance",
        "to the closest site of another operator",
    ),
    Feature("dist_nearest_road_km", "distance", "to the closest point on a road"),
    Feature(
        "dist_nearest_residential_km",
        "distance",
        "to the closest centre of a housing area",
    ),
    Feature(
        "dist_nearest_fiber_km",
        "distance",
        "to the closest place where fiber can be tapped",
    ),
    Feature("pop_density_per_km2", "density", "residents over the cell's area"),
    Feature(
        "subscriber_density_per_km2", "density", "active accounts over the cell's area"
    ),
    Feature("building_density_per_km2", "density", "buildings over the cell's area"),
    Feature("tower_density_5km", "density", "how many of our towers stand within 5 km"),
    Feature(
        "competitor_density_5km",
        "density",
        "how many sites of others stand within 5 km",
    ),
    Feature("rsrp_median_dbm", "rf", "typical signal strength"),
    Feature("rsrp_p10_dbm", "rf", "signal strength at the weak end"),
    Feature("rsrp_p90_dbm", "rf", "signal strength at the strong end"),
    Feature("sinr_median_db", "rf", "typical signal quality"),
    Feature("sinr_p10_db", "rf", "signal quality at the poor end"),
    Feature("cqi_median", "rf", "typical channel quality"),
    Feature("weak_signal_pct", "rf", "fraction of readings that are weak"),
    Feature("dropped_call_rate", "rf", "fraction of attempted calls that dropped"),
    Feature(
        "throughput_degradation_ratio", "rf", "busy-hour speed over quiet-hour speed"
    ),
    Feature("revenue_per_km2", "business", "a month's takings over the cell's area"),
    Feature("churn_rate", "business", "fraction of accounts that left"),
    Feature(
        "complaint_rate_per_1k", "business", "complaints for every thousand accounts"
    ),
    Feature(
        "nps_promoter_pct", "business", "fraction of satisfaction answers of 9 or 10"
    ),
    Feature(
        "nps_detractor_pct", "business", "fraction of satisfaction answers of 0 to 6"
    ),
    Feature(
        "arpu_tier", "business", "mean takings per account, graded 1 to 3", "bigint"
    ),
    Feature(
        "sim_coverage_radius_km", "simulation", "how far a new tower here would reach"
    ),
    Feature("sim_pop_reach", "simulation", "how many people it would reach"),
    Feature("sim_interference_delta", "simulation", "how it would change interference"),
    Feature("terrain_elevation_m", "terrain", "typical height of the ground"),
    Feature("terrain_slope_deg", "terrain", "mean steepness of the ground"),
    Feature("urban_clutter_index", "terrain", "how much stands in a signal's way"),
    Feature(
        "is_regulatory_constrained",
        "meta",
        "whether building is restricted here",
        "boolean",
    ),
    Feature(
        "has_coverage_hole",
        "meta",
        "whether every live sector is out of range",
        "boolean",
    ),
)

FEATURE_NAMES = tuple(feature.name for feature in FEATURES)
NUMERIC_FEATURES = tuple(
    feature.name for feature in FEATURES if feature.data_type != "boolean"
)
BOOLEAN_FEATURES = tuple(
    feature.name for feature in FEATURES if feature.data_type == "boolean"
)
SYNTHETIC_FEATURES = tuple(feature.name for feature in FEATURES if feature.is_synthetic)

GAP_LABEL = "coverage_gap_label"
GAP_SCORE = "predicted_gap_score"
# Cells at or above this probability are classified as gaps. Set below 0.5 to favour recall.
GAP_THRESHOLD = 0.40


def sort_by_catalog_order(names: Iterable[str]) -> list[str]:
    """Return the feature names in catalog order. Raise ``ValueError`` for unknown names."""
    requested = set(names)
    unknown = sorted(requested.difference(FEATURE_NAMES))
    if unknown:
        raise ValueError(f"not in the feature catalog: {', '.join(unknown)}")
    return [name for name in FEATURE_NAMES if name in requested]


def validate_feature_schema(schema: StructType) -> None:
    """Raise ``ValueError`` if any catalog feature is missing from the schema or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{feature.name} should be {feature.data_type} but is {actual_types.get(feature.name, 'missing')}"
        for feature in FEATURES
        if actual_types.get(feature.name) != feature.data_type
    ]
    if errors:
        raise ValueError("; ".join(errors))


def feature_array(names: Sequence[str] = FEATURE_NAMES) -> Column:
    """Return the given features as an array of doubles. Booleans become 0 or 1, and nulls are preserved."""
    return F.expr(f"array({', '.join(f'double({name})' for name in names)})")


def feature_name_array(names: Sequence[str] = FEATURE_NAMES) -> Column:
    """Return an array of feature names in the same order as :func:`feature_array`."""
    return F.expr(f"array({', '.join(map(repr, names))})")


def feature_name_at(
    position_column: str, names: Sequence[str] = FEATURE_NAMES
) -> Column:
    """Return the feature name at a zero-based position in :func:`feature_array`."""
    return F.get(feature_name_array(names), position_column)


def feature_family(name_column: str = "feature_name") -> Column:
    """Look up the family of the feature named in ``name_column``."""
    map_entries = ", ".join(
        f"'{feature.name}', '{feature.family}'" for feature in FEATURES
    )
    return F.expr(f"map({map_entries})[{name_column}]")


def unpivot_features(
    snapshot: DataFrame, keys: Sequence[str], names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Unpivot the snapshot to long format: ``keys``, ``feature_name`` and ``value`` as a double."""
    exploded = snapshot.select(
        *keys, F.posexplode(feature_array(names)).alias("position", "value")
    )
    return exploded.select(
        *keys, feature_name_at("position", names).alias("feature_name"), "value"
    )


def build_feature_matrix(snapshot: DataFrame) -> DataFrame:
    """Build each cell's full feature vector and one vector per feature group, in catalog order."""
    return snapshot.select(
        "h3_index",
        "market_id",
        GAP_LABEL,
        feature_array().alias("features"),
        feature_array(NUMERIC_FEATURES).alias("numeric_features"),
        feature_array(BOOLEAN_FEATURES).alias("bool_features"),
        feature_array(SYNTHETIC_FEATURES).alias("synthetic_features"),
    )
