WITH sectors AS (
    SELECT market_id, sector_id, count(*) AS sinr_samples, count(*) FILTER (sinr_db < -3) / count(*) AS poor_sinr_pct,
           list(sinr_db ORDER BY sinr_db)[count(*) // 10 + 1] AS sinr_p10_db
    FROM $archived_samples JOIN grid_cells USING (h3_index)
    WHERE sinr_db IS NOT NULL AND event_time >= '2024-12-10 00:00:00+00' AND event_time < '2025-03-10 00:00:00+00'
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT market_id,
       row_number() OVER (PARTITION BY market_id ORDER BY poor_sinr_pct DESC, sinr_samples DESC, sector_id)
           AS list_position,
       * EXCLUDE (market_id)
FROM sectors QUALIFY list_position <= 10
