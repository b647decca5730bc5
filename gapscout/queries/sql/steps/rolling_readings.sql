-- Per weekly date and cell, the exact figures and the sorted readings that percentiles are taken from.
WITH dated AS (
    SELECT *, DATE '2025-01-27' + 7 * week::INTEGER AS feature_date
    FROM (SELECT *, unnest(range(7)) AS week FROM $archived_samples WHERE rsrp_dbm IS NOT NULL)
)
SELECT feature_date, h3_index, count(*) AS sample_count, avg((rsrp_dbm < -110)::INTEGER) AS weak_signal_pct,
       list(rsrp_dbm ORDER BY rsrp_dbm) AS sorted_values
FROM dated WHERE feature_date - (event_time AT TIME ZONE 'UTC')::DATE BETWEEN 1 AND 90
GROUP BY ALL
