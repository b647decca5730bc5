WITH fields (table_name, ingested_at, field_name, is_null) AS (
    SELECT 'network_inventory', ingested_at, unnest(['spectrum_band', 'market_id', 'status']),
           unnest([spectrum_band IS NULL, market_id IS NULL, status IS NULL]) FROM network_inventory
    UNION ALL SELECT 'rf_samples', ingested_at, unnest(['sector_id', 'h3_index', 'rsrp_dbm']),
           unnest([sector_id IS NULL, h3_index IS NULL, rsrp_dbm IS NULL]) FROM rf_samples
    UNION ALL SELECT 'subscriber_records', ingested_at, unnest(['latitude', 'longitude', 'monthly_revenue_usd']),
           unnest([latitude IS NULL, longitude IS NULL, monthly_revenue_usd IS NULL]) FROM subscriber_records
    UNION ALL SELECT 'geo_layers', ingested_at, unnest(['latitude', 'longitude']),
           unnest([latitude IS NULL, longitude IS NULL]) FROM geo_layers
)
SELECT table_name, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, field_name, count(*) AS total_rows,
       count(*) FILTER (NOT is_null) AS filled_rows,
       filled_rows / total_rows AS completeness, completeness > 0.95 AS passed
FROM fields GROUP BY table_name, ingest_date, field_name
