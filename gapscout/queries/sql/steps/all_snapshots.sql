-- The current rows of every snapshot.
SELECT * EXCLUDE (created_at) FROM $current_snapshots
