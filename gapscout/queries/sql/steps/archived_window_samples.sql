-- The archived samples, once for each sliding window that holds them.
SELECT *, struct_pack(sector_id, window_start) AS kpi_group FROM $in_windows(archived_samples)
