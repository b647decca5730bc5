-- The return of each scenario of the two newest runs.
SELECT * FROM $priced(published_predictions)
