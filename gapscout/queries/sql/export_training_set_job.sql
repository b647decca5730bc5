SELECT * FROM $labelled_cells WHERE feature_date = DATE '2025-03-10'
