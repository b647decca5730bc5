-- The cell of every position that has one.
WITH nearest AS (
    SELECT * FROM $cell_distances WHERE distance_km <= 1.5
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, h3_index) = 1
)
SELECT nearest.*, market_id, area_km2 FROM nearest JOIN grid_cells USING (h3_index)
