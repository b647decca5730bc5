-- Every position used in any table, with each grid cell whose centre is within 25 km of it.
WITH positions AS (
    SELECT latitude, longitude FROM geo_layers
    UNION SELECT latitude, longitude FROM subscriber_records
    UNION SELECT latitude, longitude FROM network_inventory
    UNION SELECT latitude, longitude FROM scenario_requests
    UNION SELECT latitude, longitude FROM grid_cells
)
SELECT p.latitude, p.longitude, c.h3_index,
       2 * 6371.0088 * asin(sqrt(
           sin(radians(c.latitude - p.latitude) / 2) ** 2
           + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - p.longitude) / 2) ** 2
       )) AS distance_km
FROM positions p JOIN grid_cells c ON c.latitude BETWEEN p.latitude - 0.23 AND p.latitude + 0.23
WHERE abs(p.latitude) <= 90 AND abs(p.longitude) <= 180 AND distance_km <= 25
