"""Reports that identify poor radio network performance by spectrum band and by sector."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.features.radio import (
    CALL_SUMS,
    RSRP_SUMS,
    SINR_SUMS,
    filter_lookback_samples,
    with_signal_ratios,
)
from gapscout.ingest.telemetry import (
    filter_attributable_samples,
    in_range_sql,
    nullify_out_of_range,
)
from gapscout.operators.ordering import top_n_per_group
from gapscout.operators.quantiles import AggregationSpec, median, percentile
from gapscout.operators.skew import LookupTable
from gapscout.operators.versions import as_of_join, build_validity_periods
from gapscout.sources.scratch import materialize

MIN_SAMPLES_PER_SECTOR = 20


def band_performance(archive: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute signal metrics per market and band, using the inventory as of each sample's event time.

    The archive is scanned once and pre-aggregated into two small grouping sets per band: by sector and by RSRP value.
    """
    band_keys = ["market_id", "spectrum_band"]
    sum_exprs = {"samples": "1", **RSRP_SUMS, **CALL_SUMS}
    samples = nullify_out_of_range(filter_attributable_samples(archive)).select(
        "sector_id", "event_time", "rsrp_dbm", "call_attempts", "dropped_calls"
    )
    assignments = build_validity_periods(
        inventory, "sector_id", "ingested_at", band_keys
    ).drop("version_no", "times_loaded")
    partial_aggs = materialize(
        as_of_join(samples, assignments, "sector_id", "event_time")
        .fillna("unknown", band_keys)
        .groupingSets(
            [[*band_keys, "sector_id"], [*band_keys, "rsrp_dbm"]],
            *band_keys,
            "sector_id",
            "rsrp_dbm",
        )
        .agg(*[F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()])
    )
    total_exprs = {
        name: f"sum({name}) FILTER (WHERE sector_id IS NOT NULL)" for name in sum_exprs
    }
    agg_spec = AggregationSpec(
        {"rsrp_median_dbm": median("rsrp_dbm")},
        {"sectors": "count(sector_id)", **total_exprs},
    )
    return with_signal_ratios(
        agg_spec.of_large_groups(partial_aggs, band_keys, weight="samples")
    ).select(
        *band_keys,
        "samples",
        "sectors",
        "rsrp_median_dbm",
        "weak_signal_pct",
        "dropped_call_rate",
    )


def worst_sectors(
    archive: DataFrame,
    grid: DataFrame,
    as_of: date,
    top_n: int = 10,
    min_samples: int = MIN_SAMPLES_PER_SECTOR,
) -> DataFrame:
    """Return each market's sectors with the highest rate of poor-SINR samples in the lookback window.

    Sectors are ranked using counts only; the SINR percentile is computed just for the top ``top_n`` per market.
    """
    sector_keys = ["market_id", "sector_id"]
    samples = filter_lookback_samples(archive, as_of).filter(in_range_sql("sinr_db"))
    per_cell = materialize(
        samples.groupBy("h3_index", "sector_id")
        .agg(*[F.sum(F.expr(expr)).alias(name) for name, expr in SINR_SUMS.items()])
        .join(grid.select("h3_index", "market_id"), "h3_index")
    )
    per_sector = with_signal_ratios(
        per_cell.groupBy(*sector_keys).agg(
            *[F.sum(name).alias(name) for name in SINR_SUMS]
        )
    )
    sort_cols = [F.desc("poor_sinr_pct"), F.desc("sinr_samples"), "sector_id"]
    ranked = top_n_per_group(
        per_sector.filter(F.col("sinr_samples") >= min_samples),
        ["market_id"],
        sort_cols,
        top_n,
    )
    output_cols = [
        "market_id",
        "list_position",
        "sector_id",
        "sinr_samples",
        "poor_sinr_pct",
    ]
    ranked_sector_cells = per_cell.select("h3_index", *sector_keys).join(
        ranked.select(*output_cols), sector_keys
    )
    readings = LookupTable(ranked_sector_cells, ["h3_index", "sector_id"]).attach_to(
        samples.select("h3_index", "sector_id", "event_time", "sinr_db"), "inner"
    )
    return AggregationSpec({"sinr_p10_db": percentile("sinr_db", 10)}).by(
        readings, output_cols
    )
