-- The block of every known cell id.
SELECT h3_index, parent_index AS block_id FROM $cell_parents WHERE resolution = 5
