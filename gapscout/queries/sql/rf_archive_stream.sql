WITH readings AS (
    SELECT *, (body ->> 'rsrp_dbm')::DOUBLE AS rsrp, (body ->> 'sinr_db')::DOUBLE AS sinr,
           (body ->> 'cqi')::DOUBLE AS quality
    FROM $checked_messages WHERE reason IS NULL
)
SELECT message_id, publish_time AS event_time, body ->> 'sector_id' AS sector_id, body ->> 'h3_index' AS h3_index,
       CASE WHEN rsrp BETWEEN -140 AND -44 THEN rsrp END AS rsrp_dbm,
       CASE WHEN sinr BETWEEN -20 AND 30 THEN sinr END AS sinr_db,
       CASE WHEN quality BETWEEN 0 AND 15 THEN quality END AS cqi,
       (body ->> 'throughput_mbps')::DOUBLE AS throughput_mbps,
       (body ->> 'is_peak_hour')::BOOLEAN AS is_peak_hour,
       (body ->> 'call_attempts')::BIGINT AS call_attempts,
       (body ->> 'dropped_calls')::BIGINT AS dropped_calls,
       coalesce(rsrp NOT BETWEEN -140 AND -44, false) AS rsrp_clipped
FROM readings
