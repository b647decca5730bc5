SELECT h3_index,
       min(distance_km) FILTER (layer = 'tower') AS dist_nearest_tower_km,
       min(distance_km) FILTER (layer = 'competitor') AS dist_nearest_competitor_km,
       min(distance_km) FILTER (layer = 'road') AS dist_nearest_road_km,
       min(distance_km) FILTER (layer = 'residential') AS dist_nearest_residential_km,
       min(distance_km) FILTER (layer = 'fiber') AS dist_nearest_fiber_km
FROM grid_cells LEFT JOIN $surroundings USING (h3_index)
GROUP BY ALL
