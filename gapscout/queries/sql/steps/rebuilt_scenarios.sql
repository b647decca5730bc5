-- The scenarios of the rebuilt snapshot.
SELECT * FROM $scenarios(feature_snapshot_job)
