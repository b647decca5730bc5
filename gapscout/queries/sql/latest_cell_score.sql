SELECT DISTINCT ON (h3_index) h3_index, market_id, scenario_date,
       round(predicted_gap_score * 100, 1) AS coverage_opportunity_score,
       strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS scored_at
FROM $current_predictions WHERE intervention_type = 0 AND predicted_gap_score IS NOT NULL
ORDER BY scenario_date DESC
