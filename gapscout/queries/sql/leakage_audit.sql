WITH timed (table_name, effective_at, ingested_at) AS (
    SELECT 'rf_samples', event_time, ingested_at FROM rf_samples
    UNION ALL SELECT 'subscriber_records', updated_at, ingested_at FROM subscriber_records
    UNION ALL SELECT 'network_inventory', ingested_at, ingested_at FROM network_inventory
    -- A row without times for each table, so that an empty one is reported too.
    UNION ALL SELECT unnest(['rf_samples', 'subscriber_records', 'network_inventory']), NULL, NULL
),
aged AS (
    SELECT *, feature_date - (effective_at AT TIME ZONE 'UTC')::DATE AS age
    FROM (SELECT *, unnest((SELECT list(feature_date) FROM $feature_dates)) AS feature_date FROM timed)
)
SELECT feature_date, table_name, count(*) FILTER (age > 90) AS older_rows,
       count(*) FILTER (age BETWEEN 1 AND 90) AS lookback_rows, count(*) FILTER (age < 1) AS future_rows,
       count(*) FILTER (age BETWEEN 1 AND 90 AND (ingested_at AT TIME ZONE 'UTC')::DATE >= feature_date) AS late_rows
FROM aged GROUP BY ALL
