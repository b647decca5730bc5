-- The return of each scenario of the newest snapshot.
SELECT * FROM $priced(newest_predictions)
