-- Each tower that stands in a cell, as its newest inventory row describes it.
SELECT tower_id, latitude, longitude, status, commissioned_date, h3_index, cell.market_id
FROM (SELECT DISTINCT ON (tower_id) * FROM network_inventory ORDER BY ingested_at DESC, sector_id)
JOIN $position_cells cell USING (latitude, longitude)
