-- The live sectors and map points within 25 km of each cell.
WITH sectors AS (
    SELECT DISTINCT ON (sector_id) * FROM network_inventory WHERE ingested_at < '2025-02-24 00:00:00+00'
    ORDER BY ingested_at DESC
),
points AS (
    SELECT 'tower' AS layer, tower_id AS site, latitude, longitude FROM sectors WHERE status = 'active'
    UNION SELECT layer, geo_id::VARCHAR, latitude, longitude FROM geo_layers
    WHERE layer IN ('competitor', 'road', 'residential', 'fiber')
)
SELECT h3_index, layer, site, distance_km FROM points JOIN $cell_distances USING (latitude, longitude)
