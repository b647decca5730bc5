WITH sites AS (
    SELECT 'tower' AS layer, tower_id AS site, latitude, longitude FROM $inventory_daily_upsert WHERE status = 'active'
    UNION SELECT layer, geo_id::VARCHAR, latitude, longitude FROM geo_layers
    WHERE layer IN ('competitor', 'road', 'residential', 'fiber')
),
around AS (
    SELECT h3_index,
           min(distance_km) FILTER (layer = 'tower') AS dist_nearest_tower_km,
           min(distance_km) FILTER (layer = 'competitor') AS dist_nearest_competitor_km,
           min(distance_km) FILTER (layer = 'road') AS dist_nearest_road_km,
           min(distance_km) FILTER (layer = 'residential') AS dist_nearest_residential_km,
           min(distance_km) FILTER (layer = 'fiber') AS dist_nearest_fiber_km,
           count(DISTINCT site) FILTER (layer = 'tower' AND distance_km <= 5) AS towers,
           count(DISTINCT site) FILTER (layer = 'competitor' AND distance_km <= 5) AS rivals
    FROM sites JOIN $cell_distances USING (latitude, longitude) GROUP BY ALL
),
inside AS (
    SELECT h3_index, sum(residents) FILTER (layer = 'population') AS people,
           count(*) FILTER (layer = 'building') AS buildings,
           median(terrain.elevation_m) FILTER (layer = 'terrain') AS terrain_elevation_m,
           avg(terrain.slope_deg) FILTER (layer = 'terrain') AS terrain_slope_deg,
           avg(terrain.clutter) FILTER (layer = 'terrain') AS urban_clutter_index
    FROM $placed_map_records GROUP BY ALL
),
tails AS (
    SELECT h3_index, list(sinr_db ORDER BY sinr_db)[count(sinr_db) * 90 // 100 + 1] AS sinr_p90_db,
           list(cqi ORDER BY cqi)[count(cqi) * 10 // 100 + 1] AS cqi_p10,
           list(cqi ORDER BY cqi)[count(cqi) * 90 // 100 + 1] AS cqi_p90
    FROM $curated_samples GROUP BY h3_index
),
customers AS (
    SELECT * EXCLUDE (market_id), subscribers - churned_subscribers AS active, round(monthly_revenue_usd, 2) AS revenue
    FROM $customer_ingest_job
),
simulated AS (
    SELECT DISTINCT ON (h3_index) h3_index, sim_coverage_radius_km, sim_pop_reach, sim_interference_delta
    FROM $current_snapshots WHERE feature_date <= DATE '2025-03-11' ORDER BY feature_date DESC
)
SELECT h3_index, DATE '2025-03-11' AS feature_date, market_id, h3_resolution,
       dist_nearest_tower_km, dist_nearest_competitor_km, dist_nearest_road_km, dist_nearest_residential_km,
       dist_nearest_fiber_km,
       coalesce(people, 0) / area_km2 AS pop_density_per_km2,
       coalesce(active, 0) / area_km2 AS subscriber_density_per_km2,
       coalesce(buildings, 0) / area_km2 AS building_density_per_km2,
       coalesce(towers, 0)::DOUBLE AS tower_density_5km, coalesce(rivals, 0)::DOUBLE AS competitor_density_5km,
       rsrp_median_dbm, rsrp_p10_dbm, rsrp_p90_dbm, sinr_median_db, sinr_p10_db, cqi_median, weak_signal_pct,
       dropped_call_rate, throughput_degradation_ratio,
       revenue / area_km2 AS revenue_per_km2, churned_subscribers / subscribers AS churn_rate,
       1000 * complaints / subscribers AS complaint_rate_per_1k,
       promoters / nullif(nps_answers, 0) AS nps_promoter_pct, detractors / nullif(nps_answers, 0) AS nps_detractor_pct,
       CASE WHEN active > 0 THEN if(revenue / active < 40, 1, if(revenue / active < 60, 2, 3)) END::BIGINT AS arpu_tier,
       sim_coverage_radius_km, sim_pop_reach, sim_interference_delta,
       terrain_elevation_m, terrain_slope_deg, urban_clutter_index,
       is_regulatory_constrained, coalesce(dist_nearest_tower_km > 3, true) AS has_coverage_hole,
       sinr_p90_db, cqi_p10, cqi_p90
FROM grid_cells
LEFT JOIN around USING (h3_index)
LEFT JOIN inside USING (h3_index)
LEFT JOIN $radio_kpis(curated_samples) USING (h3_index)
LEFT JOIN tails USING (h3_index)
LEFT JOIN customers USING (h3_index)
LEFT JOIN $constraint_overlay USING (h3_index)
LEFT JOIN simulated USING (h3_index)
