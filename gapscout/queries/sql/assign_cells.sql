SELECT DISTINCT subscriber_id, updated_at,
       CASE WHEN h3_index IS NOT NULL THEN 'assigned'
            WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'off_grid'
            ELSE 'invalid' END AS status,
       h3_index, market_id, block_id, distance_km
FROM subscriber_records LEFT JOIN $position_cells USING (latitude, longitude) LEFT JOIN $cell_blocks USING (h3_index)
