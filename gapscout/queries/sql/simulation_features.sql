WITH towers AS (
    SELECT h3_index, latitude, longitude,
           CASE density_tier WHEN 'suburban' THEN 9.8 WHEN 'rural' THEN 28.3 ELSE 0 END::DOUBLE AS gain,
           10 ** ((-103 + gain + 110) / 35.2) AS radius
    FROM grid_cells LEFT JOIN markets USING (market_id)
),
sectors AS (
    SELECT * FROM (
        SELECT DISTINCT ON (sector_id) * FROM network_inventory WHERE ingested_at < '2025-02-24 00:00:00+00'
        ORDER BY ingested_at DESC
    ) WHERE status = 'active' AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
homes AS (
    SELECT geo_id, p.latitude, p.longitude, residents,
           min(2 * 6371.0088 * asin(sqrt(
               sin(radians(s.latitude - p.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ** 2
           ))) AS sector_km
    FROM $map_records p LEFT JOIN sectors s ON s.latitude BETWEEN p.latitude - 0.1 AND p.latitude + 0.1
    WHERE layer = 'population' GROUP BY ALL
),
reach AS (
    SELECT h3_index, sum(residents) AS people
    FROM homes JOIN $cell_distances USING (latitude, longitude) JOIN towers USING (h3_index)
    WHERE distance_km <= radius AND coalesce(sector_km > radius, true) GROUP BY ALL
),
heard AS (
    SELECT t.h3_index, centre.h3_index AS listener,
           10 ** ((-103 - 35.2 * log10(greatest(own.distance_km, 0.1)) + t.gain) / 10) AS added,
           sum(10 ** ((-103 - 35.2 * log10(greatest(other.distance_km, 0.1)) + t.gain) / 10)) AS present
    FROM towers t
    JOIN $cell_distances own ON own.h3_index = t.h3_index AND own.distance_km <= t.radius
    JOIN grid_cells centre ON centre.latitude = own.latitude AND centre.longitude = own.longitude
    JOIN (FROM sectors JOIN $cell_distances USING (latitude, longitude) WHERE distance_km <= 5) other
      ON other.h3_index = centre.h3_index
    GROUP BY ALL
),
rises AS (SELECT h3_index, avg(10 * log10(1 + added / present)) AS sim_interference_delta FROM heard GROUP BY ALL)
SELECT h3_index, radius AS sim_coverage_radius_km, coalesce(people, 0) AS sim_pop_reach, sim_interference_delta
FROM towers LEFT JOIN reach USING (h3_index) LEFT JOIN rises USING (h3_index)
