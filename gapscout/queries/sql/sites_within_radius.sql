SELECT h3_index,
       count(DISTINCT site) FILTER (layer = 'tower' AND distance_km <= 5)::DOUBLE AS tower_density_5km,
       count(DISTINCT site) FILTER (layer = 'competitor' AND distance_km <= 5)::DOUBLE AS competitor_density_5km,
       count(*) FILTER (layer = 'tower' AND distance_km <= 3) = 0 AS has_coverage_hole
FROM grid_cells LEFT JOIN $surroundings USING (h3_index)
GROUP BY ALL
