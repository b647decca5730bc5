-- The cells with a baseline score on 2025-03-03, with some of their features of that date.
SELECT p.h3_index, p.market_id, predicted_gap_score, churn_rate, pop_density_per_km2
FROM $current_predictions p
LEFT JOIN $current_snapshots s ON s.h3_index = p.h3_index AND s.feature_date = p.scenario_date
WHERE scenario_date = DATE '2025-03-03' AND intervention_type = 0 AND predicted_gap_score IS NOT NULL
