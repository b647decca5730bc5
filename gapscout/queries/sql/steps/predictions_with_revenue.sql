-- The current predictions with their cell's revenue on the same date.
SELECT p.*, s.revenue_per_km2
FROM $current_predictions p JOIN $current_snapshots s ON s.h3_index = p.h3_index AND s.feature_date = p.scenario_date
