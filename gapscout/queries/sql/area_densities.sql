WITH mapped AS (
    SELECT h3_index, sum(residents) FILTER (layer = 'population') AS people,
           count(*) FILTER (layer = 'building') AS buildings
    FROM $placed_map_records GROUP BY ALL
),
active AS (SELECT h3_index, count(*) AS subscribers FROM $placed_accounts WHERE churned IS NOT TRUE GROUP BY ALL)
SELECT h3_index, coalesce(people, 0) / area_km2 AS pop_density_per_km2,
       coalesce(subscribers, 0) / area_km2 AS subscriber_density_per_km2,
       coalesce(buildings, 0) / area_km2 AS building_density_per_km2
FROM grid_cells LEFT JOIN mapped USING (h3_index) LEFT JOIN active USING (h3_index)
