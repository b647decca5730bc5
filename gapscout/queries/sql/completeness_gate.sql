SELECT feature_date, count(created_at) AS total_rows, total_rows - count(h3_index) AS null_h3,
       total_rows - count(rsrp_median_dbm) AS null_rsrp, total_rows - count(pop_density_per_km2) AS null_pop_density,
       count(rsrp_median_dbm) / nullif(total_rows, 0) AS rsrp_completeness,
       count(pop_density_per_km2) / nullif(total_rows, 0) AS pop_completeness,
       coalesce(rsrp_completeness >= 0.95 AND pop_completeness >= 0.95, false) AS passed
FROM feature_snapshots FULL JOIN (SELECT DATE '2025-03-17' AS feature_date) USING (feature_date)
GROUP BY feature_date
