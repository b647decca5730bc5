-- The current snapshot rows that have a label, with their block.
SELECT * FROM $current_snapshots JOIN $cell_blocks USING (h3_index) WHERE coverage_gap_label IS NOT NULL
