"""Data quality gates, audits and drift monitoring.

Build list checks use the list published for the given date in one of the input directories.
If none exists, or ``direction`` is set, the list is computed from the stored predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscout.catalog import validate_feature_schema
from gapscout.ingest import customers, geospatial, inventory, telemetry
from gapscout.operators.spatial import CellIndex
from gapscout.planning.build_list import UpliftDirection
from gapscout.planning.lookups import cell_scores
from gapscout.planning.scenarios import MACRO_TOWER
from gapscout.plans.monitoring import monitor_drift
from gapscout.plans.serving import BuildLists
from gapscout.quality import audits, drift, gates
from gapscout.queries.defaults import (
    LAST_RUN_DATE,
    NEXT_RUN_DATE,
    REBUILD_DATE,
    RUN_DATE,
    snapshot_dates,
    open_warehouse,
)
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables

REQUIRED_FEATURES = ("dist_nearest_tower_km", "pop_density_per_km2", "rsrp_median_dbm")


def _get_macro_tower_builds(
    tables: SourceTables, direction: UpliftDirection | None, *dates: date
) -> DataFrame:
    return BuildLists(tables, direction).builds(
        *dates, intervention_type=MACRO_TOWER.type
    )


def freshness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of_dates: Sequence[date] = (RUN_DATE, NEXT_RUN_DATE),
) -> DataFrame:
    """Check the freshness of each source domain as of each given date.

    A run on stale data would publish a list that looks current. The maximum age is 2 days for inventory,
    1 for radio data, 7 for customer data and 30 for geospatial data.
    """
    return gates.freshness_gate(SourceTables(spark, data_dir), as_of_dates)


def completeness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_dates: Sequence[date] = (NEXT_RUN_DATE,),
    out: str | None = None,
) -> DataFrame:
    """Check signal and population completeness for each snapshot and write the report as JSON.

    Both must be non-null in 95% of the stored rows. An expected date with no rows fails.
    """
    snapshots_df = SourceTables(spark, data_dir).read("feature_snapshots")
    report_df = materialize(gates.completeness_gate(snapshots_df, expected_dates))
    open_warehouse(spark, out).replace_partitions(
        "reports/completeness", report_df, ["feature_date"], file_format="json"
    )
    return report_df


def output_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_dates: Sequence[date] = (RUN_DATE,),
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Check that each run's build list meets the minimum row count.

    A list of 1,000 rows or fewer usually indicates upstream data loss.
    """
    tables = SourceTables(spark, data_dir)
    run_dates = (
        tables.read("scenario_predictions")
        .selectExpr("collect_set(scenario_date)")
        .first()[0]
    )
    return gates.output_gate(
        BuildLists(tables, direction).builds(), [*run_dates, *expected_dates]
    )


def validate_features(
    spark: SparkSession, data_dir: str, *, required: Sequence[str] = REQUIRED_FEATURES
) -> DataFrame:
    """Validate the snapshot schema against the catalog and return rows missing a required feature.

    Training and scoring read features by catalog position, so a missing column or type mismatch raises
    an error.
    """
    tables = SourceTables(spark, data_dir)
    validate_feature_schema(tables.stored_schema("feature_snapshots"))
    return gates.validate_features(tables.snapshot(), required)


def reconcile_counts(
    spark: SparkSession, data_dir: str, *, max_loss_share: float = audits.MAX_LOSS_SHARE
) -> DataFrame:
    """Compute each domain's ingestion rejection rate and check it against ``max_loss_share``.

    Dead-lettered records do not fail a load, so without this check a broken feed could cause silent data loss.
    """
    tables = SourceTables(spark, data_dir)
    cell_index = CellIndex(tables.read("grid_cells"))
    messages_df = telemetry.parse_telemetry(tables.read("rf_messages"))
    validated_by_domain = {
        inventory.DOMAIN: inventory.validate_inventory(tables.read("inventory_lines")),
        telemetry.DOMAIN: messages_df.select("message_id", "error").distinct(),
        customers.DOMAIN: customers.validate_customers(
            tables.read("subscriber_records"), cell_index
        ),
        geospatial.DOMAIN: geospatial.validate_geospatial(tables.read("geo_layers")),
    }
    return audits.reconcile_counts(validated_by_domain, max_loss_share)


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness for the critical fields of each source table.

    Shows when a feed began dropping a field. A day passes if the field is populated in more than 95% of rows.
    """
    return audits.source_completeness(SourceTables(spark, data_dir))


def snapshot_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that are missing or lack critical features, per market and snapshot.

    A missing cell can never be recommended, and a national gate would not detect gaps in one small
    market.
    """
    tables = SourceTables(spark, data_dir)
    return audits.snapshot_grid_coverage(
        tables.snapshot(), tables.read("grid_cells"), snapshot_dates(tables)
    )


def leakage_audit(
    spark: SparkSession, data_dir: str, *, feature_date: date = REBUILD_DATE
) -> DataFrame:
    """Count eligible and ineligible source rows for each stored snapshot date and ``feature_date``.

    Rows on or after the date would leak future data. Late rows fall in the lookback window but arrived
    after the date, and explain why a rebuilt snapshot differs from the original.
    """
    tables = SourceTables(spark, data_dir)
    return audits.leakage_audit(tables, [*snapshot_dates(tables), feature_date])


def feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values that were corrected after training read them.

    Each is a case of training-serving skew for the same cell and date.
    """
    return audits.feature_parity(
        SourceTables(spark, data_dir).read("feature_snapshots")
    )


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the monitored features for each snapshot.

    This is the cheapest way to detect a change in a feed's units or population.
    """
    return drift.feature_stats(SourceTables(spark, data_dir).snapshot())


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate, range and approximate percentiles of all features for each snapshot.

    Feeds the data quality dashboard. Booleans are treated as 0 and 1.
    """
    return drift.feature_profile(SourceTables(spark, data_dir).snapshot())


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    baseline_date: date | None = None,
) -> DataFrame:
    """Measure drift in each market's monitored features against the baseline (default: four weeks earlier).

    Drift is measured in baseline standard deviations, so features with different units are comparable.
    An increase in the null rate is also flagged.
    """
    dates = run_date, baseline_date or run_date - drift.BASELINE_AGE
    return drift.feature_drift(SourceTables(spark, data_dir).snapshot(*dates), *dates)


def score_distribution(
    spark: SparkSession, data_dir: str, *, direction: UpliftDirection | None = None
) -> DataFrame:
    """Summarize the distribution of macro-tower scores in the build list, per market and run.

    Uses a single intervention type so that each cell is counted once. Percentiles are approximate; all
    other statistics are exact.
    """
    builds_df = _get_macro_tower_builds(SourceTables(spark, data_dir), direction)
    return drift.score_distribution(drift.macro_tower_scores(builds_df))


def score_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    baseline_date: date | None = None,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Measure drift in each market's mean macro-tower score against the baseline (default: four weeks earlier).

    A change of more than ten points triggers an alert. Markets without a baseline never alert.
    """
    dates = run_date, baseline_date or run_date - drift.BASELINE_AGE
    builds_df = _get_macro_tower_builds(
        SourceTables(spark, data_dir), direction, *dates
    )
    return drift.score_drift(drift.macro_tower_scores(builds_df), *dates)


def score_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    baseline_date: date | None = None,
) -> DataFrame:
    """Compare each market's score distribution with the baseline (default: four weeks earlier).

    Covers all scored cells, including those not in the build list. A population stability index (PSI)
    above 0.25 triggers an alert.
    """
    dates = run_date, baseline_date or run_date - drift.BASELINE_AGE
    return drift.score_stability(
        cell_scores(SourceTables(spark, data_dir).predictions(*dates)), *dates
    )


def drift_monitor_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    baseline_date: date | None = None,
    direction: UpliftDirection | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish a run's score and feature metrics, and write an alert for each market that drifted.

    Schedule this after every weekly run: labels arrive months later, so score drift is the first sign
    of model degradation. Monitors the published build lists, including those under ``out``.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    dates = run_date, baseline_date or run_date - drift.BASELINE_AGE
    builds_df = _get_macro_tower_builds(
        tables.behind(warehouse.root), direction, *dates
    )
    return monitor_drift(builds_df, tables.snapshot(run_date), warehouse, *dates)
