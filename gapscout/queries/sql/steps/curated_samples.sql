-- The archived and the streamed samples of the 90 days before 2025-03-11.
SELECT *, h3_index AS kpi_group FROM (FROM $archived_samples UNION ALL BY NAME FROM $rf_archive_stream)
WHERE event_time >= '2024-12-11 00:00:00+00' AND event_time < '2025-03-11 00:00:00+00'
