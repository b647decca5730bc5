WITH readings AS (
    SELECT tower_id, h3_index, commissioned_date, rsrp_dbm,
           (event_time AT TIME ZONE 'UTC')::DATE - commissioned_date AS day
    FROM $placed_towers JOIN $archived_samples USING (h3_index)
    WHERE rsrp_dbm IS NOT NULL AND day BETWEEN -90 AND 89
)
SELECT tower_id, h3_index, commissioned_date,
       count(*) FILTER (day < 0) AS samples_before, count(*) FILTER (day >= 0) AS samples_after,
       median(rsrp_dbm) FILTER (day < 0) AS rsrp_median_before, median(rsrp_dbm) FILTER (day >= 0) AS rsrp_median_after,
       avg((rsrp_dbm < -110)::INTEGER) FILTER (day < 0) AS weak_pct_before,
       avg((rsrp_dbm < -110)::INTEGER) FILTER (day >= 0) AS weak_pct_after,
       round(rsrp_median_after - rsrp_median_before, 2) AS rsrp_gain_db
FROM readings GROUP BY tower_id, h3_index, commissioned_date HAVING samples_before > 0 AND samples_after > 0
