SELECT coalesce(i.market_id, 'unknown') AS market_id, coalesce(i.spectrum_band, 'unknown') AS spectrum_band,
       count(*) AS samples, count(DISTINCT s.sector_id) AS sectors, median(rsrp_dbm) AS rsrp_median_dbm,
       avg((rsrp_dbm < -110)::INTEGER) AS weak_signal_pct,
       CASE WHEN sum(call_attempts) > 0 THEN coalesce(sum(dropped_calls), 0) / sum(call_attempts) END
           AS dropped_call_rate
FROM $archived_samples s
ASOF LEFT JOIN network_inventory i ON s.sector_id = i.sector_id AND s.event_time >= i.ingested_at
GROUP BY ALL
