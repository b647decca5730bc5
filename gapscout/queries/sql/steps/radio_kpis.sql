-- The radio KPIs of each `kpi_group` of samples.
SELECT kpi_group,
       last(h3_index ORDER BY event_time, h3_index) AS h3_index,
       median(rsrp_dbm) AS rsrp_median_dbm,
       list(rsrp_dbm ORDER BY rsrp_dbm)[count(rsrp_dbm) * 10 // 100 + 1] AS rsrp_p10_dbm,
       list(rsrp_dbm ORDER BY rsrp_dbm)[count(rsrp_dbm) * 90 // 100 + 1] AS rsrp_p90_dbm,
       median(sinr_db) AS sinr_median_db,
       list(sinr_db ORDER BY sinr_db)[count(sinr_db) * 10 // 100 + 1] AS sinr_p10_db,
       median(cqi) AS cqi_median,
       avg((rsrp_dbm < -110)::INTEGER) AS weak_signal_pct,
       CASE WHEN sum(call_attempts) > 0 THEN coalesce(sum(dropped_calls), 0) / sum(call_attempts) END
           AS dropped_call_rate,
       median(throughput_mbps) FILTER (throughput_mbps <> 0 AND is_peak_hour)
           / nullif(median(throughput_mbps) FILTER (throughput_mbps <> 0 AND is_peak_hour IS NOT TRUE), 0)
           AS throughput_degradation_ratio,
       count(rsrp_dbm) AS sample_count
FROM $input GROUP BY kpi_group
