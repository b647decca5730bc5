-- The current rows of the newest snapshot.
SELECT * EXCLUDE (created_at) FROM $current_snapshots WHERE feature_date = DATE '2025-03-10'
