WITH counts (domain, source_records, accepted_records) AS (
    SELECT 'network_inventory', count(*), count(*) FILTER (error IS NULL) FROM $checked_inventory
    UNION ALL SELECT 'rf_performance', count(*), count(*) FILTER (reason IS NULL) FROM $checked_messages
    UNION ALL SELECT 'customer_commercial', count(DISTINCT subscriber_id),
        (SELECT coalesce(sum(subscribers), 0)::BIGINT FROM $customer_ingest_job) FROM subscriber_records
    UNION ALL SELECT 'geospatial_external', count(DISTINCT geo_id),
        (SELECT count(*) FROM $geospatial_ingest_job) FROM geo_layers
)
SELECT *, source_records - accepted_records AS rejected_records,
       rejected_records / nullif(source_records, 0) AS loss_share, coalesce(loss_share <= 0.02, false) AS passed
FROM counts
