SELECT * FROM $scenarios(newest_snapshot)
