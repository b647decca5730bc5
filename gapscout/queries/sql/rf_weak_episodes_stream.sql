WITH weak AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY sector_id ORDER BY event_time) + INTERVAL 5 MINUTES AS is_new
    FROM $rf_archive_stream WHERE rsrp_dbm < -110
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sector_id ORDER BY event_time) AS episode FROM weak)
SELECT sector_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS weak_samples,
       min(rsrp_dbm) AS min_rsrp_dbm, count(DISTINCT h3_index) AS cells
FROM numbered GROUP BY sector_id, episode HAVING count(*) >= 3
