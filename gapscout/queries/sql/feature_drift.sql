WITH figures AS (
    SELECT feature_date, market_id, feature_name, avg(value) AS mean,
           count(*) FILTER (value IS NULL) / count(*) AS nulls,
           CASE WHEN count(DISTINCT value) > 1 THEN stddev_samp(value) END AS spread
    FROM $monitored_values GROUP BY ALL
)
SELECT market_id, feature_name, run.mean AS mean_value, base.mean AS baseline_mean,
       (run.mean - base.mean) / base.spread AS standardized_shift,
       run.nulls AS null_share, base.nulls AS baseline_null_share, run.nulls > base.nulls AS missing_rose
FROM (FROM figures WHERE feature_date = DATE '2025-03-03') run
LEFT JOIN (FROM figures WHERE feature_date = DATE '2025-02-03') base USING (market_id, feature_name)
