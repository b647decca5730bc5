SELECT h3_index, count(*) AS terrain_points, median(terrain.elevation_m) AS terrain_elevation_m,
       avg(terrain.slope_deg) AS terrain_slope_deg, avg(terrain.clutter) AS urban_clutter_index
FROM $placed_map_records WHERE layer = 'terrain' GROUP BY ALL
