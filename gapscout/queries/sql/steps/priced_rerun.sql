-- The predictions that stand after one market's rerun, priced.
SELECT * FROM $priced(rerun_predictions)
