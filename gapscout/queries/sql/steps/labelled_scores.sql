-- Each past baseline score with its cell's label of the same date.
SELECT p.scenario_date, coalesce(density_tier, 'unknown') AS density_tier, p.predicted_gap_score AS score,
       s.coverage_gap_label = 1 AS is_gap
FROM $current_predictions p
JOIN $current_snapshots s ON s.h3_index = p.h3_index AND s.feature_date = p.scenario_date
LEFT JOIN markets m ON m.market_id = p.market_id
WHERE intervention_type = 0 AND score IS NOT NULL AND is_gap IS NOT NULL
