-- Hourly market health with the sectors counted exactly rather than estimated.
SELECT coalesce(market_id, 'unmapped') AS market_id, date_trunc('hour', event_time) AS hour_start, count(*) AS messages,
       avg((rsrp_dbm < -110)::INTEGER) AS weak_signal_pct, avg((sinr_db < -3)::INTEGER) AS poor_sinr_pct,
       CASE WHEN sum(call_attempts) > 0 THEN coalesce(sum(dropped_calls), 0) / sum(call_attempts) END
           AS dropped_call_rate,
       count(DISTINCT sector_id) AS reporting_sectors
FROM $rf_archive_stream LEFT JOIN grid_cells USING (h3_index)
GROUP BY ALL
