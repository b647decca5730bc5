WITH deliveries AS (
    SELECT 'network_inventory' AS domain, ingested_at AS time FROM network_inventory
    UNION ALL SELECT 'rf_performance', event_time FROM rf_samples
    UNION ALL SELECT 'customer_commercial', ingested_at FROM subscriber_records
    UNION ALL SELECT 'geospatial_external', ingested_at FROM geo_layers
),
rules AS (
    SELECT *, unnest([DATE '2025-03-10', DATE '2025-03-17']) AS as_of_date
    FROM (VALUES ('network_inventory', 2), ('rf_performance', 1),
                 ('customer_commercial', 7), ('geospatial_external', 30))
        AS rule (domain, max_age_days)
)
SELECT as_of_date, domain, max_age_days::BIGINT AS max_age_days,
       count(*) FILTER (day >= as_of_date - max_age_days) AS fresh_rows,
       max(day) AS latest_date, fresh_rows > 0 AS passed
FROM rules LEFT JOIN (SELECT domain, (time AT TIME ZONE 'UTC')::DATE AS day FROM deliveries) USING (domain)
GROUP BY as_of_date, domain, max_age_days
