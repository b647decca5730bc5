-- The current values of the monitored features.
SELECT * FROM $current_feature_values
WHERE feature_name IN ('rsrp_median_dbm', 'weak_signal_pct', 'pop_density_per_km2', 'churn_rate', 'revenue_per_km2')
