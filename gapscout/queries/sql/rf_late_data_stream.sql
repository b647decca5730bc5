WITH timed AS (
    SELECT *, arrived_at < window_start + INTERVAL 7 MINUTES AS on_time
    FROM $in_windows(rf_archive_stream) JOIN $checked_messages USING (message_id)
)
SELECT sector_id, window_start, count(*) FILTER (on_time) AS on_time_messages,
       count(*) FILTER (NOT on_time) AS late_messages, count(rsrp_dbm) FILTER (on_time) AS sample_count,
       median(rsrp_dbm) FILTER (on_time) AS rsrp_median_dbm,
       avg((rsrp_dbm < -110)::INTEGER) FILTER (on_time) AS weak_signal_pct
FROM timed GROUP BY ALL
