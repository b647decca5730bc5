-- The map records that lie in a cell.
SELECT * FROM $map_records JOIN $position_cells USING (latitude, longitude)
