SELECT geo_id, layer, latitude, longitude, h3_index, market_id
FROM $map_records LEFT JOIN $position_cells USING (latitude, longitude)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (layer <> 'zone' OR radius_km > 0 OR is_polygon)
