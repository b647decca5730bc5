-- The five scenarios of each buildable cell of the input snapshot.
WITH options (intervention_type, capex_usd, towers_added, gain_db, weak_share_cut) AS (
    VALUES (0, 0, 0, NULL, NULL), (1, 350000, 1, 10, 0.6), (2, 45000, 0.5, 6, 0.4), (3, 80000, 0, 3, 0.2),
           (4, 120000, 0, NULL, NULL)
)
SELECT h3_index, market_id, feature_date AS scenario_date, intervention_type::BIGINT AS intervention_type,
       capex_usd::DOUBLE AS capex_usd,
       cell.* EXCLUDE (h3_index, market_id, feature_date, h3_resolution, coverage_gap_label, roi_label_usd) REPLACE (
           CASE WHEN dist_nearest_tower_km IS NULL OR (intervention_type = 1 AND sim_coverage_radius_km IS NULL)
                THEN NULL
                WHEN intervention_type = 1 THEN greatest(dist_nearest_tower_km - sim_coverage_radius_km, 0.1)
                WHEN intervention_type = 2 THEN greatest(dist_nearest_tower_km - 0.3, 0.05)
                ELSE dist_nearest_tower_km END AS dist_nearest_tower_km,
           CASE WHEN intervention_type = 4 AND dist_nearest_fiber_km IS NOT NULL
                THEN greatest(dist_nearest_fiber_km - 1, 0.1)
                ELSE dist_nearest_fiber_km END AS dist_nearest_fiber_km,
           tower_density_5km + towers_added AS tower_density_5km,
           if(gain_db IS NULL, rsrp_median_dbm, coalesce(rsrp_median_dbm, -115) + gain_db) AS rsrp_median_dbm,
           if(weak_share_cut IS NULL, weak_signal_pct, greatest(coalesce(weak_signal_pct, 1) - weak_share_cut, 0))
               AS weak_signal_pct
       )
FROM $input cell JOIN options ON NOT is_regulatory_constrained
