-- The samples of the 90 days before the date that is rebuilt.
SELECT *, h3_index AS kpi_group FROM $archived_samples
WHERE event_time >= '2024-11-26 00:00:00+00' AND event_time < '2025-02-24 00:00:00+00'
