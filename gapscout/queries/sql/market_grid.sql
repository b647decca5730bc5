WITH spaced AS (
    SELECT *, sqrt(2 * if(density_tier = 'urban', 0.74, 5.16)::DOUBLE / sqrt(3)) AS spacing FROM markets
),
grid_rows AS (SELECT *, unnest(range(((max_lat - min_lat) * 150 + 2)::BIGINT)) AS grid_row FROM spaced),
centres AS (SELECT *, unnest(range(((max_lon - min_lon) * 150 + 2)::BIGINT)) AS grid_col FROM grid_rows)
SELECT market_id, grid_row, grid_col, if(density_tier = 'urban', 8, 7)::BIGINT AS h3_resolution,
       min_lat + grid_row * spacing * sqrt(3) / 2 / 111.195 AS latitude,
       min_lon + (grid_col + (grid_row % 2) / 2) * spacing / (111.195 * cos(radians((min_lat + max_lat) / 2)))
           AS longitude
FROM centres WHERE latitude <= max_lat AND longitude <= max_lon
