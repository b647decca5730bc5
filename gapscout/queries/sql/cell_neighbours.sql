SELECT cell.h3_index, other.h3_index AS neighbour_index, cell.market_id, distance_km,
       cell.block_id = other.block_id AS same_block
FROM (FROM grid_cells JOIN $cell_blocks USING (h3_index)) cell
JOIN $cell_distances near USING (latitude, longitude)
JOIN (FROM grid_cells JOIN $cell_blocks USING (h3_index)) other ON other.h3_index = near.h3_index
WHERE other.h3_index <> cell.h3_index AND other.market_id = cell.market_id AND other.h3_resolution = cell.h3_resolution
  AND distance_km <= CASE cell.h3_resolution WHEN 8 THEN 1.2 WHEN 7 THEN 3.2 END
