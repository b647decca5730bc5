WITH simulated AS (
    SELECT DISTINCT ON (h3_index) h3_index, sim_coverage_radius_km, sim_pop_reach, sim_interference_delta
    FROM $current_snapshots WHERE feature_date <= DATE '2025-02-24' ORDER BY feature_date DESC
)
SELECT h3_index, DATE '2025-02-24' AS feature_date, market_id, h3_resolution,
       dist_nearest_tower_km, dist_nearest_competitor_km, dist_nearest_road_km, dist_nearest_residential_km,
       dist_nearest_fiber_km,
       pop_density_per_km2, subscriber_density_per_km2, building_density_per_km2, tower_density_5km,
       competitor_density_5km,
       rsrp_median_dbm, rsrp_p10_dbm, rsrp_p90_dbm, sinr_median_db, sinr_p10_db, cqi_median, weak_signal_pct,
       dropped_call_rate, throughput_degradation_ratio,
       revenue_per_km2, churn_rate, complaint_rate_per_1k, nps_promoter_pct, nps_detractor_pct, arpu_tier,
       sim_coverage_radius_km, sim_pop_reach, sim_interference_delta,
       terrain_elevation_m, terrain_slope_deg, urban_clutter_index,
       is_regulatory_constrained, has_coverage_hole, coverage_gap_label, NULL::DOUBLE AS roi_label_usd
FROM grid_cells
LEFT JOIN $nearest_distances USING (h3_index)
LEFT JOIN $sites_within_radius USING (h3_index)
LEFT JOIN $area_densities USING (h3_index)
LEFT JOIN $rf_cell_features USING (h3_index)
LEFT JOIN $business_features USING (h3_index)
LEFT JOIN $terrain_features USING (h3_index)
LEFT JOIN $constraint_overlay USING (h3_index)
LEFT JOIN simulated USING (h3_index)
LEFT JOIN (FROM $lookahead_labels WHERE feature_date = DATE '2025-02-24') USING (h3_index)
