-- Active towers, competitor sites, residents and road points per hexagon of each zoom level.
WITH towers AS (
    SELECT DISTINCT ON (tower_id) latitude, longitude
    FROM (SELECT DISTINCT ON (sector_id) * FROM network_inventory ORDER BY ingested_at DESC)
    WHERE status = 'active' ORDER BY ingested_at DESC, sector_id
),
points AS (
    SELECT h3_index, layer, residents FROM $placed_map_records WHERE layer IN ('competitor', 'population', 'road')
    UNION ALL
    SELECT h3_index, 'tower', NULL FROM towers JOIN $position_cells USING (latitude, longitude)
)
SELECT resolution AS zoom_resolution, parent_index,
       count(*) FILTER (layer = 'tower') AS towers,
       count(*) FILTER (layer = 'competitor') AS competitor_sites,
       coalesce(sum(residents) FILTER (layer = 'population'), 0) AS residents,
       count(*) FILTER (layer = 'road') AS road_points
FROM points JOIN $cell_parents USING (h3_index)
GROUP BY resolution, parent_index
