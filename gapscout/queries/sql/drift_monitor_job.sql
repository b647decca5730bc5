WITH metrics (metric, label_name, label_value, metric_value) AS (
    SELECT unnest(['score_mean', 'n_scored_cells', 'score_drift']), 'market_id', market_id,
           unnest([mean_score, n_cells, score_drift]) FROM $score_drift
    UNION ALL SELECT 'score_p50', 'market_id', market_id, sorted_values[(n_cells + 1) // 2]
    FROM $macro_tower_scores WHERE scenario_date = DATE '2025-03-03'
    UNION ALL SELECT 'feature_mean/' || feature_name, 'run_date', '2025-03-03', mean_value
    FROM $feature_stats WHERE feature_date = DATE '2025-03-03'
)
SELECT * FROM metrics WHERE metric_value IS NOT NULL
