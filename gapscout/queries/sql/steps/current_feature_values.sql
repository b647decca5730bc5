-- The current snapshot rows with one row per feature.
SELECT * FROM $stored_feature_values SEMI JOIN $current_snapshots USING (h3_index, feature_date, created_at)
