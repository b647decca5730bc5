SELECT h3_index, feature_date, market_id,
       list(feature_name || ' is required but null' ORDER BY feature_name) AS errors, count(*) AS error_count
FROM $current_feature_values
WHERE value IS NULL AND feature_name IN ('dist_nearest_tower_km', 'pop_density_per_km2', 'rsrp_median_dbm')
GROUP BY ALL
