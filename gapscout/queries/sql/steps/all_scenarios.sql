-- The scenarios of every snapshot.
SELECT * FROM $scenarios(all_snapshots)
