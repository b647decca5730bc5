WITH cells AS (SELECT *, sqrt(area_km2 / pi()) AS reach, 111.195 * cos(radians(latitude)) AS east FROM grid_cells),
zones AS (SELECT * FROM $map_records WHERE layer = 'zone' AND abs(latitude) <= 90 AND abs(longitude) <= 180),
circles AS (
    SELECT h3_index, geo_id
    FROM zones z JOIN cells c ON abs(c.latitude - z.latitude) * 111 <= radius_km + reach
    WHERE NOT is_polygon AND radius_km > 0 AND radius_km + reach >= 2 * 6371.0088 * asin(sqrt(
        sin(radians(c.latitude - z.latitude) / 2) ** 2
        + cos(radians(z.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - z.longitude) / 2) ** 2
    ))
),
edges AS (
    SELECT geo_id, unnest(outline) AS a, unnest(outline[2:] || outline[1:1]) AS b FROM zones WHERE is_polygon
),
planar AS (
    SELECT h3_index, geo_id, reach,
           (a.longitude - c.longitude) * east AS ax, (a.latitude - c.latitude) * 111.195 AS ay,
           (b.longitude - c.longitude) * east AS bx, (b.latitude - c.latitude) * 111.195 AS b_y,
           bx - ax AS dx, b_y - ay AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE greatest(0, least(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) END AS t
    FROM edges JOIN cells c
      ON c.latitude + reach / 100 >= least(a.latitude, b.latitude)
     AND c.latitude - reach / 100 <= greatest(a.latitude, b.latitude)
),
polygons AS (
    SELECT h3_index, geo_id FROM planar GROUP BY ALL
    HAVING count(*) FILTER ((ay > 0) <> (b_y > 0) AND ax - ay * dx / dy > 0) % 2 = 1
        OR bool_or(sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2) <= reach)
)
SELECT h3_index, count(geo_id) AS zones, count(geo_id) > 0 AS is_regulatory_constrained
FROM cells LEFT JOIN (FROM circles UNION ALL FROM polygons) USING (h3_index)
GROUP BY ALL
